"""Streaming Viterbi segmentation of normalized text into the pieces of a SentencePiece model."""

import math
from array import array
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
MAX_CACHE_ENTRIES = 600_000
MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """The pieces that text can match. ``byte_ids`` is empty if the model has no byte fallback."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: tuple[int, ...]
    unknown_id: int
    is_bpe: bool


class Segmenter:
    """Finds the best path through the lattice of pieces, one character at a time.

    A boundary stays active only while the text after it is a prefix of some piece, so the number of
    active boundaries never exceeds the maximum piece length. Once the backpointers of all active
    boundaries converge, the pieces before that point are final and are committed.

    In a unigram model, a path's score is the sum of its piece scores. In a BPE model, scores are
    merge priorities, and a transition is allowed only if applying BPE to the concatenation of two
    adjacent pieces reproduces those pieces. This leaves exactly one path, the BPE tokenization
    (Berglund and van der Merwe, "Formalizing BPE Tokenization").

    Ids are returned as packed 32-bit integers, which are cheap to cache and concatenate.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {p[:end] for p in vocabulary.ids for end in range(1, len(p))}
        self._reach = 2 * max(map(len, vocabulary.ids))
        self._may_follow = _BoundedCache(self._survives_merging)
        self._piece_ids = _BoundedCache(self._ids_of)
        self._after_reading = _BoundedCache(self._advance)
        self._at_end = _BoundedCache(self._finish)

    def encode_word(self, word: str) -> bytes:
        """Encode ``word`` as packed token ids.

        Segmentation after a commit depends only on the uncommitted characters, so the result for
        each such window is memoized.
        """
        if len(word) > MAX_CACHED_WORD_LENGTH:
            return self._finish(word)
        ids = b""
        window = ""
        transition_cache = self._after_reading
        for character in word:
            window += character
            if transition := transition_cache[window]:
                committed, window = transition
                ids += committed
        return ids + self._at_end[window]

    def commits(self, text: str, is_complete: bool = True) -> Iterator[list[str]]:
        """Yield the pieces of ``text`` as they become final.

        If ``is_complete`` is false, pieces that further input could change are not emitted.
        """
        committed = _Path(0, 0.0, "", None)
        active_paths = [committed]
        for end in range(1, len(text) + 1):
            best = self._best_path(active_paths, text, end)
            active_paths = [
                path for path in active_paths if text[path.end : end] in self._prefixes
            ]
            active_paths.append(best)
            # Limit the lookback for a common ancestor so the cost per step stays bounded when paths
            # are slow to converge, such as over a run of one repeated character.
            ancestor = _find_common_ancestor(active_paths, end - self._reach)
            if end == len(text) and is_complete:
                ancestor = best
            if ancestor is not None and ancestor is not committed:
                yield ancestor.cut_off()
                committed = ancestor

    def _best_path(self, active_paths: list["_Path"], text: str, end: int) -> "_Path":
        scores, best = self._vocabulary.scores, None
        for path in active_paths:
            piece = text[path.end : end]
            if piece not in scores and len(piece) > 1:
                continue
            if not self._vocabulary.is_bpe:
                score = path.score + scores.get(piece, self._unknown_score)
                if best is None or score > best.score:
                    best = _Path(end, score, piece, path)
            elif self._may_follow[path.piece, piece]:
                return _Path(end, 0.0, piece, path)
        return best

    def _advance(self, window: str) -> tuple[bytes, str] | None:
        """Return the committed ids and the remaining window, or None if no piece is final yet."""
        pieces = list(chain.from_iterable(self.commits(window, is_complete=False)))
        return (self._join(pieces), window[sum(map(len, pieces)) :]) if pieces else None

    def _finish(self, text: str) -> bytes:
        return self._join(chain.from_iterable(self.commits(text)))

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        get_score = self._vocabulary.scores.get
        symbols = list(left + right)
        while len(symbols) > 1:
            priorities = [
                get_score(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def _ids_of(self, piece: str) -> bytes:
        vocabulary = self._vocabulary
        if piece not in vocabulary.ids and vocabulary.byte_ids:
            return array(
                "i", [vocabulary.byte_ids[byte] for byte in piece.encode()]
            ).tobytes()
        return array("i", [vocabulary.ids.get(piece, vocabulary.unknown_id)]).tobytes()

    def _join(self, pieces: Iterable[str]) -> bytes:
        return b"".join([self._piece_ids[piece] for piece in pieces])


@dataclass(eq=False, slots=True)
class _Path:
    """The best path to the boundary ``end``, stored as its last ``piece`` and a backpointer."""

    end: int
    score: float
    piece: str
    previous: "_Path | None"

    def cut_off(self) -> list[str]:
        """Return the pieces since the last commit and clear their backpointers."""
        pieces, path = [], self
        while path.previous is not None:
            pieces.append(path.piece)
            path.previous, path = None, path.previous
        return pieces[::-1]


def _find_common_ancestor(paths: list[_Path], min_end: int) -> _Path | None:
    """Return the latest common ancestor of ``paths``, or None if it ends before ``min_end``."""
    ancestor = paths[-1]
    for path in paths:
        while path is not ancestor:
            if path.end > ancestor.end:
                path = path.previous
            else:
                ancestor = ancestor.previous
            if ancestor.end < min_end:
                return None
    return ancestor


class _BoundedCache(dict):
    """Memoizes ``compute`` by argument, evicting all entries when the cache is full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._compute(key)
        return result
