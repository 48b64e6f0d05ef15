"""Distributed similarity index that builds count-vector R-trees over pages of texts.

A single tree over the whole corpus does not scale: in high dimensions the bounding boxes of
unrelated texts all overlap and the search becomes quadratic. Instead, texts that share rare
shingles are assigned to the same page, and one tree is built per page and per pair of pages that
share a rare shingle.

A large cluster of near-duplicates spans many pages, whose trees run in different tasks. Each task
returns per-text link counts and a spanning forest, so links are never materialized as rows. Texts
in the same ``group`` are already known to be linked or connected and need not be compared.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.graphs.components import find_component_roots
from tillwise.llm.cliques import LINKS_SCHEMA, find_cliques
from tillwise.llm.columns import integer_divide
from tillwise.llm.count_tree import CountTree, verify_candidate_pairs
from tillwise.llm.lookups import skew_join
from tillwise.operators.ranking import with_running_totals
from tillwise.runtime.scratch import materialize
from tillwise.runtime.session import get_shuffle_partitions

SETS_PER_PAGE = 256
# A larger set counts as several toward page capacity, which bounds memory as well as pair count.
SHINGLES_PER_SET = 1024


@dataclass(frozen=True)
class PagedIndex:
    """Index of materialized ``texts`` from `build_shingle_sets`, with probes and a ``text_id``.

    A search returns a text's ``n_links`` and local ``root`` once per tree in which it has links.
    """

    texts: DataFrame
    threshold: Fraction
    page_sets: int = SETS_PER_PAGE

    def all_links(self) -> DataFrame:
        """Count every link exactly once.

        When near-duplicates span more than one page, the most similar ones form a clique whose
        internal links are counted in linear time. The tree search finds all remaining links,
        including those with one endpoint in a clique.
        """
        homes_df = materialize(self._homes())
        cliques_df = find_cliques(self.texts, homes_df, self.threshold, self.page_sets)
        groups_df = cliques_df.select("text_id", F.col("root").alias("group"))
        return cliques_df.unionByName(
            self._search_between(homes_df.join(groups_df, "text_id", "left"))
        )

    def connecting_links(self) -> DataFrame:
        """Find enough links to build the connected components. Link counts are not meaningful.

        A first pass over adjacent pages connects most of a near-duplicate cluster. Its members are
        then compared only with texts outside the cluster, so the cost is linear in cluster size.
        """
        homes_df = materialize(self._homes())
        paged_df = self._paged(homes_df).withColumn("group", F.lit(None).cast("long"))
        home_pages_df = paged_df.select("home", "page").distinct()
        adjacent_pages = F.sequence(F.col("page") - 1, F.col("page") + 1)
        adjacent_df = home_pages_df.withColumn("other", F.explode(adjacent_pages))
        local_links_df = self._search(
            paged_df,
            adjacent_df.join(home_pages_df.toDF("home", "other"), ["home", "other"]),
        )

        components_df = materialize(with_component_roots(homes_df, local_links_df))
        grouped_df = _with_mode(components_df, "home", "root").withColumn(
            "group", F.when(F.col("root") == F.col("commonest"), F.col("root"))
        )
        return local_links_df.union(
            self._search_between(grouped_df.drop("root", "commonest"))
        )

    def _search_between(self, grouped_df: DataFrame) -> DataFrame:
        """Find all links except those within the same ``group``. A null group means ungrouped."""
        paged_df = self._paged(grouped_df)
        probes_df = self._probes(paged_df)
        is_outlier = F.isnull("group") | (F.col("group") != F.col("commonest"))
        outliers_df = materialize(
            _with_mode(probes_df, "probe", "group").filter(is_outlier)
        )
        return self._search(
            paged_df,
            _find_candidate_page_pairs(probes_df, outliers_df).union(
                _find_candidate_page_pairs(outliers_df, probes_df)
            ),
        )

    def _homes(self) -> DataFrame:
        """Compute each text's ``home``: the smallest ``text_id`` that shares a probe with it.

        Near-duplicates get the same ``home``.
        """
        postings_df = self.texts.select(
            "text_id", "n_shingles", F.explode("probes").alias("probe")
        )
        probes_df = materialize(
            postings_df.groupBy("probe")
            .agg(F.min("text_id").alias("home"), F.count("*").alias("count"))
            .filter("count > 1")
        )
        lookup_df = probes_df.drop("count")
        key_counts_df = probes_df.drop("home")
        return (
            skew_join(
                postings_df,
                F.col("probe"),
                lookup_df,
                F.col("text_id"),
                key_counts_df,
                "inner",
            )
            .groupBy(
                "text_id",
                F.greatest("n_shingles", F.lit(SHINGLES_PER_SET)).alias("room"),
            )
            .agg(F.min("home").alias("home"))
        )

    def _paged(self, homes_df: DataFrame) -> DataFrame:
        """Assign texts to pages, ordered by ``home`` and then by any columns after it."""
        key_cols = homes_df.drop("text_id", "room").columns
        sort_cols = [F.col(name) for name in (*key_cols, "room", "text_id")]
        totals_df = with_running_totals(homes_df, sort_cols, {"room": F.col("room")})
        page = integer_divide(
            F.col("running_room") - F.col("room"), self.page_sets * SHINGLES_PER_SET
        )
        return materialize(totals_df.select("text_id", *key_cols, page.alias("page")))

    def _probes(self, paged_df: DataFrame) -> DataFrame:
        """Return the distinct probes for each ``home`` within a page."""
        probes_df = paged_df.join(self.texts.select("text_id", "probes"), "text_id")
        postings_df = probes_df.withColumn("probe", F.explode("probes")).drop(
            "text_id", "probes"
        )
        return materialize(postings_df.distinct())

    def _search(self, paged_df: DataFrame, page_pairs_df: DataFrame) -> DataFrame:
        """Search one tree per (``page``, ``other``) pair, routing texts to it by home and page."""
        threshold = self.threshold
        tree_keys = ["low_page", "high_page"]
        assignments_df = paged_df.join(
            page_pairs_df.distinct(), ["home", "page"]
        ).select(
            "text_id",
            "page",
            "group",
            F.least("page", "other").alias("low_page"),
            F.greatest("page", "other").alias("high_page"),
        )
        return materialize(
            assignments_df.join(
                self.texts.select("text_id", "copies", "shingles"), "text_id"
            )
            .repartition(get_shuffle_partitions(paged_df.sparkSession), *tree_keys)
            .groupBy(*tree_keys)
            .applyInArrow(lambda table: _find_links(table, threshold), LINKS_SCHEMA)
        )


def with_component_roots(texts_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each text's connected component, given the links from a search."""
    edges_df = (
        links_df.filter("root < text_id")
        .select("root", "text_id")
        .distinct()
        .toDF("low", "high")
    )
    roots_df = find_component_roots(edges_df).withColumnRenamed("node", "text_id")
    return texts_df.join(roots_df, "text_id", "left").withColumn(
        "root", F.coalesce("root", "text_id")
    )


def _find_candidate_page_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    pages_df = right_df.select("probe", F.col("page").alias("other")).distinct()
    return left_df.join(pages_df, "probe").select("home", "page", "other")


def _with_mode(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add ``commonest``, the most frequent non-null value for each row's key."""
    mode = F.max_by(value_col, F.struct("uses", value_col)).alias("commonest")
    modes_df = materialize(
        df.groupBy(key_col, value_col)
        .agg(F.count(value_col).alias("uses"), F.count("*").alias("count"))
        .groupBy(key_col)
        .agg(mode, F.sum("count").alias("count"))
    )
    salt_source = F.struct(*df.columns)
    return skew_join(
        df,
        F.col(key_col),
        modes_df.drop("count"),
        salt_source,
        modes_df.drop("commonest"),
    )


def _find_links(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Find links within one page or between two. Same-page pairs belong to that page's own tree."""
    table = table.sort_by("text_id")
    ids, pages, copies = (
        table[name].to_numpy() for name in ("text_id", "page", "copies")
    )
    shingle_sets = [shingles.values.to_numpy() for shingles in table["shingles"]]
    pairs = CountTree(shingle_sets).candidates(threshold)
    if table["low_page"][0] != table["high_page"][0]:
        pairs = pairs[pages[pairs[:, 0]] != pages[pairs[:, 1]]]
    groups = table["group"].fill_null(-1).to_numpy()[pairs]
    pairs = verify_candidate_pairs(
        shingle_sets,
        pairs[(groups[:, 0] < 0) | (groups[:, 0] != groups[:, 1])],
        threshold,
    )

    src, dst = pairs.ravel(), pairs[:, ::-1].ravel()
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    np.add.at(n_links, src, copies[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table({"text_id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )
