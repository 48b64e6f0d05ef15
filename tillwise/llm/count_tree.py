"""An R-tree over count vectors for finding pairs of similar sets within a single task.

Each set's shingles are hashed into buckets, and the per-bucket counts form a vector. Two sets share
at most the smaller count in each bucket, so the sum of the element-wise minima is an upper bound on
their overlap. The same sum over the upper corners of two bounding boxes bounds the overlap for all
vectors inside them (Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using
Tree Structure Indexes").
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FANOUT = 4
# The bound is tight when each group (hash bucket) has few shingles, so larger sets get more groups.
SHINGLES_PER_GROUP = 2
MAX_GROUPS = 1024
PAIR_BATCH_SIZE = 2048
BITMAP_CHUNK_BITS = 1 << 14


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        summed_sizes - overlap
    )


@dataclass(frozen=True)
class _Level:
    """The bounding boxes at one tree level: their upper ``corners`` and min and max set sizes."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        offsets = np.arange(0, len(self.corners), FANOUT)
        return _Level(
            np.maximum.reduceat(self.corners, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.largest, offsets),
        )

    def surviving(self, pairs: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the pairs of bounding boxes that may contain similar sets, pruning the rest."""
        candidate_batches = [pairs[:0]]
        for start in range(0, len(pairs), PAIR_BATCH_SIZE):
            batch = pairs[start : start + PAIR_BATCH_SIZE]
            left, right = batch.T
            minima_sum = np.minimum(self.corners[left], self.corners[right]).sum(
                axis=1, dtype=np.int32
            )
            bound = np.minimum(
                minima_sum, np.minimum(self.largest[left], self.largest[right])
            )
            candidate_batches.append(
                batch[
                    meets_jaccard_threshold(
                        bound, self.smallest[left] + self.smallest[right], threshold
                    )
                ]
            )
        return np.concatenate(candidate_batches)


class CountTree:
    """A bulk-loaded R-tree over non-empty sets of 64-bit hashes."""

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(shingles) for shingles in sets])
        n_groups = int(min(sizes.max() // SHINGLES_PER_GROUP + 1, MAX_GROUPS))
        counts = [
            np.bincount((shingles >> 24) % n_groups, minlength=n_groups)
            for shingles in sets
        ]
        vectors = np.array(counts, np.min_scalar_type(np.max(counts)))
        self._order = _order_for_bulk_load(vectors, np.arange(len(sets)))
        self._levels = [
            _Level(vectors[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[-1].corners) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(self, threshold: Fraction) -> np.ndarray:
        """Traverse node pairs top-down and return the set pairs not pruned by the overlap bound."""
        child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, -1).T
        pairs = np.zeros((1, 2), np.int64)
        for level in reversed(self._levels[:-1]):
            pairs = (pairs[:, None] * FANOUT + child_offsets).reshape(-1, 2)
            pairs = pairs[
                (pairs[:, 0] <= pairs[:, 1]) & (pairs[:, 1] < len(level.corners))
            ]
            pairs = level.surviving(pairs, threshold)
        return self._order[pairs[pairs[:, 0] < pairs[:, 1]]]


def verify_candidate_pairs(
    sets: Sequence[np.ndarray], pairs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the ``pairs`` whose exact Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = np.zeros(len(pairs), np.int64)
    for bitmaps in _iter_bitmap_chunks(sets, np.unique(pairs)):
        for start in range(0, len(pairs), PAIR_BATCH_SIZE):
            left, right = pairs[start : start + PAIR_BATCH_SIZE].T
            popcounts = np.bitwise_count(bitmaps[left] & bitmaps[right])
            overlaps[start : start + PAIR_BATCH_SIZE] += popcounts.sum(
                axis=1, dtype=np.int64
            )
    return pairs[
        meets_jaccard_threshold(
            overlaps, sizes[pairs[:, 0]] + sizes[pairs[:, 1]], threshold
        )
    ]


def _iter_bitmap_chunks(
    sets: Sequence[np.ndarray], set_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column chunks of a bitmap: a row per set, a bit per shingle in multiple selected sets."""
    if not len(set_indices):
        return
    selected_sets = [sets[index] for index in set_indices]
    _, shingle_ids, counts = np.unique(
        np.concatenate(selected_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    row_indices = np.repeat(set_indices, [len(shingles) for shingles in selected_sets])[
        is_shared
    ]
    bit_indices = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    for start in range(0, np.count_nonzero(counts > 1), BITMAP_CHUNK_BITS):
        in_chunk = (bit_indices >= start) & (bit_indices < start + BITMAP_CHUNK_BITS)
        col_indices = bit_indices[in_chunk] - start
        bit_matrix = np.zeros((len(sets), (col_indices.max() // 64 + 1) * 64), bool)
        bit_matrix[row_indices[in_chunk], col_indices] = True
        yield np.packbits(bit_matrix, axis=1).view(np.uint64)


def _order_for_bulk_load(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` so each node's vectors are contiguous, splitting on the widest dimension."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = np.ptp(vectors[indices], axis=0).argmax()
    indices = indices[np.argsort(vectors[indices, split_dim], kind="stable")]
    capacity = FANOUT
    while capacity * FANOUT < len(indices):
        capacity *= FANOUT
    partitions = np.split(indices, range(capacity, len(indices), capacity))
    return np.concatenate(
        [_order_for_bulk_load(vectors, partition) for partition in partitions]
    )
