"""The dense features that toxicity is scored from, computed on Arrow batches inside tasks."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.word_lists import INSULTS, SECOND_PERSON
from tillwise.llm.words import Words

# A lexicon's terms are whole words, which end in this sign, and the starts of words.
WORD_END = " "
STEM_LENGTHS = (4, 5, 6, 7)
# A term's strength is the smoothed share of its uses that were in toxic texts.
STRENGTH_THRESHOLDS = {"suspect": 0.5, "likely": 0.65, "certain": 0.8}
PROXIMITY_WORDS = 4
PASSAGE_WORDS = 100
FEATURES = (
    *(
        f"{tier}_{measure}"
        for tier in STRENGTH_THRESHOLDS
        for measure in ("density", "peak")
    ),
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…"
# Signs that writers put for letters to get past filters, and the letters that they stand for.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^[1$@]\pL\pL|^(\pL[._*-]){3}"


def extract_text_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """One row of `FEATURES` per text. All are 0 for a text without words."""
    words = Words.of(texts)
    written = words.vocabulary
    trimmed = pc.utf8_trim(written, _EDGE_PUNCTUATION)
    plain, is_disguised = _deobfuscate(pc.utf8_lower(trimmed))
    is_insult = _is_in(plain, INSULTS)
    is_address = _is_in(plain, SECOND_PERSON)
    strength = np.where(is_insult, 1.0, _lookup_strengths(plain, lexicon))
    sizes = np.maximum(words.counts, 1)

    def rate(flags: pa.Array | np.ndarray) -> np.ndarray:
        return (
            np.diff(_find_flagged_positions(words, flags).searchsorted(words.bounds))
            / sizes
        )

    columns = []
    for least in STRENGTH_THRESHOLDS.values():
        columns += [
            rate(strength >= least),
            _max_passage_counts(words, strength >= least),
        ]
    columns += [
        rate(is_insult),
        rate(is_address),
        _count_nearby_matches(
            words, strength >= STRENGTH_THRESHOLDS["likely"], is_address
        ),
        rate(
            pc.and_(pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1))
        ),
        rate(pc.ends_with(written, "!")),
        rate(pc.not_equal(written, trimmed)),
        rate(is_disguised),
    ]
    return np.column_stack(columns).astype(np.float64)


def distinct_words(texts: pa.Array) -> pa.ListArray:
    """Each text's different words, in the form in which the lexicon is looked up."""
    words = Words.of(texts)
    plain, _ = _deobfuscate(
        pc.utf8_lower(pc.utf8_trim(words.vocabulary, _EDGE_PUNCTUATION))
    )
    forms = plain.dictionary_encode()
    codes = forms.indices.to_numpy()[words.codes]
    found = [np.unique(part) for part in np.split(codes, words.bounds[1:-1])]
    bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        bounds, forms.dictionary.take(np.concatenate(found))
    )


def _deobfuscate(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    has_signs = pc.invert(pc.utf8_is_alpha(words))
    looks_disguised = pc.match_substring_regex(
        words.filter(has_signs), _OBFUSCATION_PATTERN
    )
    is_disguised = pc.replace_with_mask(has_signs, has_signs, looks_disguised)
    restored = [
        word.translate(_DEOBFUSCATION_TABLE)
        for word in words.filter(is_disguised).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_disguised, pa.array(restored, words.type)),
        is_disguised,
    )


def _is_in(words: pa.Array, listed: frozenset[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(list(listed), words.type)))


def _lookup_strengths(words: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """The strength of each word's strongest term."""
    terms = pa.array(list(lexicon), words.type)
    strengths = np.array([*lexicon.values(), 0.0])
    ended = pc.binary_join_element_wise(words, *pa.array([WORD_END, ""], words.type))
    forms = [
        ended,
        *(pc.utf8_slice_codeunits(ended, 0, length) for length in STEM_LENGTHS),
    ]
    found = [
        pc.index_in(form, terms).fill_null(len(terms)).to_numpy() for form in forms
    ]
    return strengths[np.array(found)].max(axis=0)


def _find_flagged_positions(words: Words, flags: pa.Array | np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.asarray(flags)[words.codes])


def _find_padded_positions(
    words: Words, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The text of each flagged word, and its position with wide gaps put between the texts."""
    positions = _find_flagged_positions(words, flags)
    owners = words.bounds.searchsorted(positions, side="right") - 1
    return owners, positions + owners * PASSAGE_WORDS


def _max_passage_counts(words: Words, flags: np.ndarray) -> np.ndarray:
    """The most flagged words in any one passage, which a long harmless text cannot dilute."""
    owners, positions = _find_padded_positions(words, flags)
    following = positions.searchsorted(positions + PASSAGE_WORDS) - np.arange(
        len(positions)
    )
    peaks = np.zeros(len(words.counts), np.int64)
    np.maximum.at(peaks, owners, following)
    return peaks


def _count_nearby_matches(
    words: Words, flags: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """How many flagged words have one of the ``others`` within a few words."""
    owners, positions = _find_padded_positions(words, flags)
    _, anchors = _find_padded_positions(words, others)
    before = anchors.searchsorted(positions - PROXIMITY_WORDS)
    is_near = anchors.searchsorted(positions + PROXIMITY_WORDS, side="right") > before
    return np.bincount(owners[is_near], minlength=len(words.counts))
