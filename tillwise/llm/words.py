"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
# 2^64 divided by the golden ratio: an odd multiplier whose bits have no pattern.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The same texts in slices of about ``limit`` bytes, which bounds a task's working memory.

    No text is cut: a slice ends with the text that crosses the limit.
    """
    for texts in batches:
        ends = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(texts):
            stop = (
                int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit))
                + 1
            )
            yield texts[start:stop]
            start = stop


@dataclass(frozen=True)
class Words:
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets = parts.offsets.to_numpy()
        bounds = offsets - empty.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(codes, empty), bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def totals(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a number or flag given per vocabulary entry."""
        running = np.zeros(len(self.codes) + 1, np.int64)
        np.cumsum(np.asarray(values)[self.codes], out=running[1:])
        return np.diff(running[self.bounds])

    def shingles(self, width: int) -> Iterator[np.ndarray]:
        """For each text, a 64-bit hash of every ``width`` consecutive words, in order.

        A text with fewer words has one hash for all of them, and one without words has none.
        """
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        entry_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )
        gap = width - 1
        padded = np.insert(entry_hashes[self.codes], np.repeat(self.bounds[1:], gap), 0)
        hashes = np.zeros(max(len(padded) - gap, 0), np.uint64)
        for offset in range(width):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        starts = self.bounds[:-1] + gap * np.arange(len(self.counts))
        for start, count in zip(starts.tolist(), self.counts.tolist()):
            yield hashes[start : start + max(count - gap, min(count, 1))]
