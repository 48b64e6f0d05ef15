"""Build the shingle set of each distinct text and select its rarest shared shingles as probes.

This is prefix filtering: with shingles in a global order, rarest first, two sets with a Jaccard
similarity of ``t`` share a shingle within the first ``1 - t`` fraction of each (Chaudhuri, Ganti
and Kaushik, "A Primitive Operator for Similarity Joins"). Only texts that share one of these probes
need to be compared.

Every shingle of every text is counted. Texts are hash-partitioned into blocks and shingles into
buckets, both of bounded size. Each block sends one packed row of partial counts to each bucket, so
even a very frequent shingle is shuffled only once per block. The block then receives the global
counts of its non-unique shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import text_digest
from tillwise.llm.words import Words, iter_text_slices
from tillwise.runtime.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
_PACKED_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"
_SHINGLE_SETS_SCHEMA = "digest binary, copies long, n_shingles long, shingles array<long>, probes array<long>"


def build_shingle_sets(
    docs_df: DataFrame, digests_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``digest``, number of ``copies`` and ``n_shingles`` of each distinct text.

    ``shingles`` and ``probes`` are populated for texts that could be similar to another, and are
    null otherwise. ``digests_df`` holds the ``doc_id``, ``digest`` and ``bytes`` of every document.
    """
    n_partitions = get_shuffle_partitions(docs_df.sparkSession)
    n_blocks = max(
        n_partitions, (digests_df.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES
    )
    counter = _ShingleCounter(width, threshold, bucket_bits=(n_blocks - 1).bit_length())
    texts_df = _partition_distinct_texts(docs_df, digests_df, n_blocks, n_partitions)
    totals_df = (
        texts_df.groupBy("block")
        .applyInArrow(lambda block: counter.count_block(block), _PACKED_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: counter.total_bucket(bucket), _PACKED_COUNTS_SCHEMA
        )
    )
    cogrouped = texts_df.groupBy("block").cogroup(totals_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, shared_counts: counter.choose_probes(block, shared_counts),
        _SHINGLE_SETS_SCHEMA,
    )


def _partition_distinct_texts(
    docs_df: DataFrame, digests_df: DataFrame, n_blocks: int, n_partitions: int
) -> DataFrame:
    """Deduplicate texts and partition them into blocks, in one shuffle reused by both passes.

    At most ``n_blocks`` duplicate groups can exceed the average block size. To avoid skew, the
    largest groups are broadcast and only the first document of each is shuffled.
    """
    largest_groups_df = (
        digests_df.groupBy("digest")
        .agg(
            F.count("*").alias("known_copies"),
            F.min("doc_id").alias("first_id"),
            F.sum(F.col("bytes") + 1).alias("bytes"),
        )
        .filter("known_copies > 1")
        .orderBy(F.desc("bytes"), "digest")
        .limit(n_blocks)
    )
    block_id = F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).cast("int")
    return (
        docs_df.select("doc_id", "text", text_digest("text").alias("digest"))
        .join(F.broadcast(largest_groups_df), "digest", "left")
        .filter(
            F.isnull("known_copies") | F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
        .select(block_id.alias("block"), "digest", "text", "known_copies")
        .repartition(n_partitions, "block")
        .groupBy("block", "digest")
        .agg(
            F.first("text").alias("text"),
            F.coalesce(F.max("known_copies"), F.count("*")).alias("copies"),
        )
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """The three executor-side steps: count per block, sum per bucket and select probes.

    Shingles are counted by a key made of the bucket id and the next 32 bits of the hash. Key
    collisions overestimate frequency, which can add comparisons but never causes a missed link.
    """

    width: int
    threshold: Fraction
    bucket_bits: int

    def count_block(self, block: pa.Table) -> pa.Table:
        shingles = np.concatenate([*self._sets(block)])
        keys, counts = np.unique(self._keys(shingles), return_counts=True)
        bucket_ids, columns = _pack_counts(keys >> 32, keys, counts)
        block_ids = np.full(len(bucket_ids), block["block"][0].as_py(), np.int32)
        return pa.table({"block": block_ids, "bucket": bucket_ids, **columns})

    def total_bucket(self, bucket: pa.Table) -> pa.Table:
        source_blocks, keys, counts = _unpack_counts(bucket, "block")
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.minimum(np.bincount(codes, counts), 2**32 - 1)[codes]
        shared_indices = np.flatnonzero(totals > 1)
        block_ids, columns = _pack_counts(
            source_blocks[shared_indices], keys[shared_indices], totals[shared_indices]
        )
        bucket_ids = np.full(len(block_ids), bucket["bucket"][0].as_py(), np.int32)
        return pa.table({"block": block_ids, "bucket": bucket_ids, **columns})

    def choose_probes(self, block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        bucket_ids, low_bits, totals = _unpack_counts(
            shared_counts.sort_by("bucket"), "bucket"
        )
        shared_keys = np.append(
            bucket_ids.astype(np.uint64) << 32 | low_bits, np.uint64(2**64 - 1)
        )
        totals = np.append(totals, 1)
        sizes, shingle_sets, probes = [], [], []
        for shingles in self._sets(block):
            keys = self._keys(shingles)
            positions = shared_keys.searchsorted(keys)
            is_shared = shared_keys[positions] == keys
            # Unique shingles sort first, so they count against the prefix length.
            n_probes = is_shared.sum() - math.ceil(self.threshold * len(shingles)) + 1
            sizes.append(len(shingles))
            if n_probes > 0 and len(shingles):
                rarest_indices = np.argsort(
                    totals[positions[is_shared]], kind="stable"
                )[:n_probes]
                shingle_sets.append(shingles.view(np.int64))
                probes.append(shingles[is_shared][rarest_indices].view(np.int64))
            else:
                shingle_sets.append(None)
                probes.append(None)
        return pa.table(
            {
                "digest": block["digest"],
                "copies": block["copies"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                "probes": pa.array(probes, pa.list_(pa.int64())),
            }
        )

    def _sets(self, block: pa.Table) -> Iterator[np.ndarray]:
        for texts in iter_text_slices(block["text"].chunks, 2 * BLOCK_BYTES):
            for hashes in Words.of(pc.ascii_lower(texts)).shingles(self.width):
                sorted_hashes = np.sort(hashes)
                yield np.append(
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(32 - self.bucket_bits)


def _pack_counts(
    target_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Pack keys and counts as 32-bit integers, with one row per run of equal ``target_ids``."""
    target_ids = target_ids.astype(np.int32)
    run_starts = np.flatnonzero(np.diff(target_ids, prepend=-1))
    offsets = pa.py_buffer(4 * np.append(run_starts, len(target_ids)).astype(np.int32))

    def pack_column(values: np.ndarray) -> pa.Array:
        data = pa.py_buffer(values.astype(np.uint32))
        return pa.Array.from_buffers(
            pa.binary(), len(run_starts), [None, offsets, data]
        )

    return target_ids[run_starts], {
        "keys": pack_column(keys),
        "counts": pack_column(counts),
    }


def _unpack_counts(
    table: pa.Table, source_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = (
        np.frombuffer(b"".join(table[name].to_pylist()), np.uint32)
        for name in ("keys", "counts")
    )
    lengths = pc.binary_length(table["keys"]).to_numpy() // 4
    return np.repeat(table[source_col].to_numpy(), lengths), keys, counts
