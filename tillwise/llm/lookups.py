"""A salted join for skewed keys."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import unique_column_name, with_struct_fields
from tillwise.runtime.session import get_shuffle_partitions

ROWS_PER_SHARD = 256


def skew_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    spread: Column,
    key_counts: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` on ``key`` to the first column of ``lookup``, adding its other columns.

    Rows with a hot key are salted into shards by the hash of ``spread``, and the matching
    ``lookup`` rows are replicated to each shard. ``key_counts`` holds each key and its row count;
    pass it if already available to avoid a scan of ``df``. All keys must have the same data type.
    """
    key_col, shard_col, payload_col = (
        unique_column_name(df, stem) for stem in ("key", "shard", "found")
    )
    keyed = df.withColumn(key_col, key)
    counts = (
        keyed.groupBy(key_col).count()
        if key_counts is None
        else key_counts.toDF(key_col, "count")
    )
    n_shards = _shard_count(counts, key_col)
    lookup_key, *value_cols = lookup.columns
    replicated = lookup.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(payload_col)
    ).withColumn(shard_col, F.explode(F.sequence(F.lit(0), n_shards - 1)))
    salted = keyed.withColumn(shard_col, F.pmod(F.hash(spread), n_shards))
    joined = salted.join(replicated, [key_col, shard_col], how).drop(key_col, shard_col)
    return with_struct_fields(joined, F.col(payload_col)).drop(payload_col)


def _shard_count(key_counts: DataFrame, key_col: str) -> Column:
    """Return each key's shard count: a power of two for hot keys, and 1 for the rest.

    The count is capped at the number of shuffle partitions. At most that many keys can exceed the
    average partition size, so no more than that are collected to the driver.
    """
    n_partitions = get_shuffle_partitions(key_counts.sparkSession)
    hot_keys = key_counts.filter(F.col("count") > ROWS_PER_SHARD).select(
        F.xxhash64(key_col), "count"
    )
    tiers = defaultdict(list)
    for key_hash, count in hot_keys.orderBy(F.desc("count")).take(n_partitions):
        tiers[min(1 << (count // ROWS_PER_SHARD).bit_length(), n_partitions)].append(
            key_hash
        )
    cases = (
        F.when(F.xxhash64(key_col).isin(hashes), n_shards)
        for n_shards, hashes in tiers.items()
    )
    return F.coalesce(*cases, F.lit(1))
