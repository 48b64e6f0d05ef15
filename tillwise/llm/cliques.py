"""Find cliques of near-duplicate texts without pairwise comparisons.

For any set ``C``, sets ``A`` and ``B`` share at least ``|A & C| + |B & C| - |C|`` shingles. Both this
lower bound and the overlap required for a similarity edge are sums of one term per set. So sets
whose bound meets the threshold when paired with themselves also meet it with each other. They form
a clique, whose edges can be counted without enumerating them.

``C`` is the core of an oversized ``home`` bucket: the shingles found in a majority of a sample of
its texts. No choice of core produces false positives; a poor one only leaves more pairs for the
count trees to check.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.count_tree import meets_jaccard_threshold
from tillwise.llm.lookups import skew_join
from tillwise.runtime.scratch import materialize
from tillwise.runtime.session import create_empty_dataframe

LINKS_SCHEMA = "text_id long, root long, n_links long"
# Approximate number of texts sampled per bucket to compute its core.
CORE_SAMPLE_SIZE = 16


def find_cliques(
    texts_df: DataFrame,
    buckets_df: DataFrame,
    threshold: Fraction,
    max_bucket_size: int,
) -> DataFrame:
    """Return the texts close to the core of each bucket with more than ``max_bucket_size`` texts.

    Each row has a ``text_id``, the minimum text ID in its clique as ``root``, and ``n_links``, its
    number of edges to copies of the clique's other texts. Each bucket takes linear time, and the
    work is distributed across tasks.
    """
    bucket_sizes_df = materialize(
        buckets_df.groupBy("home").count().filter(F.col("count") > max_bucket_size)
    )
    if bucket_sizes_df.isEmpty():
        return create_empty_dataframe(texts_df.sparkSession, LINKS_SCHEMA)

    def join_on_bucket(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return skew_join(
            df, F.col("home"), lookup_df, F.col("text_id"), bucket_sizes_df, "inner"
        )

    oversized_df = materialize(
        join_on_bucket(buckets_df.select("text_id", "home"), bucket_sizes_df)
    )
    bucket_texts_df = materialize(
        oversized_df.join(texts_df.select("text_id", "copies", "shingles"), "text_id")
    )
    core_overlap = F.size(F.array_intersect("shingles", "core")).cast("long")
    in_clique = meets_jaccard_threshold(
        2 * core_overlap - F.size("core"),
        2 * F.size("shingles").cast("long"),
        threshold,
    )
    with_core_df = join_on_bucket(
        bucket_texts_df, materialize(_compute_cores(bucket_texts_df))
    )
    clique_texts_df = materialize(
        with_core_df.filter(in_clique).select("text_id", "home", "copies")
    )
    totals_df = clique_texts_df.groupBy("home").agg(
        F.min("text_id").alias("root"), F.sum("copies").alias("all")
    )
    n_links = F.col("all") - F.col("copies")
    return materialize(
        join_on_bucket(clique_texts_df, totals_df).select(
            "text_id", "root", n_links.alias("n_links")
        )
    )


def _compute_cores(bucket_texts_df: DataFrame) -> DataFrame:
    """Compute each bucket's ``core``, which is at most twice the mean size of the sampled sets."""
    return (
        bucket_texts_df.filter(
            F.pmod(F.xxhash64("text_id"), "count") < CORE_SAMPLE_SIZE
        )
        .withColumn("voters", F.count("*").over(Window.partitionBy("home")))
        .select("home", "voters", F.explode("shingles").alias("shingle"))
        .groupBy("home", "voters", "shingle")
        .count()
        .filter("2 * count > voters")
        .groupBy("home")
        .agg(F.collect_list("shingle").alias("core"))
    )
