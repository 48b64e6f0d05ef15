"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed into one weighted text. Each text's rarest shingles (`shingle_sets`)
determine which index pages it probes (`paged_index`). Within a page, count-vector R-trees bound the
overlaps, and the remaining candidate pairs are verified on their full sets (`count_tree`). Only in
very large near-duplicate clusters are links counted without being enumerated (`cliques`).
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import ConfigurationError
from tillwise.llm.columns import (
    coalesce_empty,
    row_digest,
    unique_column_name,
    text_digest,
)
from tillwise.llm.lookups import skew_join
from tillwise.llm.paged_index import SETS_PER_PAGE, PagedIndex, with_component_roots
from tillwise.llm.shingle_sets import build_shingle_sets
from tillwise.runtime.scratch import materialize

SIMILARITY_THRESHOLD = Fraction(3, 4)
SHINGLE_WIDTH = 5


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
    page_sets: int = SETS_PER_PAGE,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with similarity >= ``threshold``.

    A document's shingles are its distinct sequences of ``width`` words, with A to Z lowercased, as
    64-bit hashes. A shorter text has one shingle. Null and empty texts have no shingles or links.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its cluster), ``n_links`` (the number of other rows linked to it), the text's ``digest``, and
    ``is_representative`` (true for one id and text pair per cluster). Duplicate rows link to each
    other. Null ids link normally, but ``component_id`` is null only if all ids in the cluster are.

    Counting the links among n very similar texts takes O(n) time, but clusters in which only some
    pairs meet the threshold need all-pairs comparison. Disabling ``count_links`` omits ``n_links``
    and finds the same clusters while skipping pairs that are already known to be connected.
    """
    threshold = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or page_sets < 1 or not 0 < threshold <= 1:
        raise ConfigurationError(
            "width and page_sets must be positive, and threshold in (0, 1]"
        )
    doc_digests = materialize(
        docs.select(
            "doc_id",
            text_digest("text").alias("digest"),
            F.octet_length(coalesce_empty("text")).alias("bytes"),
        )
    )
    shingle_sets = build_shingle_sets(docs, doc_digests, width, threshold)
    texts = materialize(
        shingle_sets.withColumn("text_id", F.monotonically_increasing_id())
    )
    index = PagedIndex(texts.filter(F.isnotnull("probes")), threshold, page_sets)
    if count_links:
        return _assign_clusters(doc_digests, texts, index.all_links())
    return _assign_clusters(doc_digests, texts, index.connecting_links()).drop(
        "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster from `cluster_near_duplicates`.

    Documents without words are not clustered and are kept. Rows with the same id and text are
    deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    clusters = cluster_near_duplicates(docs, width, threshold, count_links=False)
    representatives = clusters.filter("is_representative").select(
        F.struct("doc_id", "digest").alias(key_col)
    )
    doc_key = F.struct("doc_id", text_digest("text").alias("digest"))
    return (
        docs.withColumns({key_col: doc_key, rank_col: row_digest()})
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(representatives.distinct(), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _assign_clusters(
    doc_digests: DataFrame, texts: DataFrame, links: DataFrame
) -> DataFrame:
    degrees = links.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    has_words = F.col("n_shingles") > 0
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    text_clusters = (
        with_component_roots(texts, links)
        .join(degrees, "text_id", "left")
        .select(
            "digest",
            "n_shingles",
            F.when(has_words, n_links).otherwise(0).alias("n_links"),
            "root",
        )
    )
    key_counts = texts.select("digest", "copies")
    doc_clusters = materialize(
        skew_join(
            doc_digests, F.col("digest"), text_clusters, F.col("doc_id"), key_counts
        )
    )

    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "digest")
    clusters = materialize(
        doc_clusters.groupBy("root")
        .agg(
            F.min(F.when(has_words, sort_key)).alias("first"),
            F.count("*").alias("count"),
        )
        .filter("count > 1")
    )
    lookup = clusters.drop("count")
    key_counts = clusters.drop("first")
    representative = F.coalesce("first", sort_key)
    return skew_join(
        doc_clusters, F.col("root"), lookup, F.col("doc_id"), key_counts
    ).select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        "n_links",
        "digest",
        (representative == sort_key).alias("is_representative"),
    )
