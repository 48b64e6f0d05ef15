"""Basket aggregation and item pair generation.

A basket is the lines of one order on one day and channel. Its k distinct items produce k(k-1)/2
pairs, all of which are kept. Regular baskets are expanded within their partition. Rare oversized
baskets, such as a wholesale order or a default order number, are detected first and split into
blocks, so that no single task has to collect or pair all of their items.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_online
from tillwise.operators.aggregates import union_by_name
from tillwise.operators.filters import drop_nulls
from tillwise.operators.sizing import DAY_KEYS, Days
from tillwise.runtime.scratch import materialize
from tillwise.runtime.session import get_shuffle_partitions

BASKET_KEYS = ["date", "is_online", "order_id"]
BLOCK_SIZE = 256


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null date, order id and product id, and add ``is_online``."""
    return drop_nulls(lines, "date", "order_id", "product_id").withColumn(
        "is_online", is_online()
    )


def get_distinct_basket_items(
    lines: DataFrame, item_col: str = "product_id"
) -> DataFrame:
    """Deduplicate `filter_basket_lines` output to one row per basket and non-null ``item_col``."""
    return drop_nulls(lines, item_col).select(*BASKET_KEYS, item_col).distinct()


def estimate_daily_pair_counts(lines: DataFrame) -> Days:
    """Return the days in ``lines``, weighted by an upper bound on their item pair count."""
    sizes = drop_nulls(lines, "order_id").groupBy(*BASKET_KEYS).count()
    size = F.col("count")
    return Days.of(sizes, F.shiftright(size * (size - 1), 1))


@dataclass(frozen=True)
class BasketItems:
    """Arrays of distinct ``items``: one row per regular basket or block of an oversized basket."""

    whole: DataFrame
    blocks: DataFrame | None
    is_by_day: bool = False

    def stored(self) -> "BasketItems":
        """Return a materialized copy for reuse."""
        return replace(self, whole=materialize(self.whole))

    def count(self) -> int:
        """Return the number of baskets."""
        num_oversized = (
            0
            if self.blocks is None
            else self.blocks.select(*BASKET_KEYS).distinct().count()
        )
        return self.whole.count() + num_oversized

    def items(self) -> DataFrame:
        """Return one row per basket and ``item``."""
        arrays = union_by_name(df for df in (self.whole, self.blocks) if df is not None)
        return arrays.select(*BASKET_KEYS, F.explode("items").alias("item"))

    def pairs(self) -> DataFrame:
        """Return one row per basket and pair ``item_1 < item_2``."""
        pairs = _generate_pairs_locally(self.whole)
        return (
            pairs
            if self.blocks is None
            else pairs.unionByName(_generate_pairs_by_tile(self.blocks))
        )

    def pair_count(self) -> int:
        """Return the row count of `pairs` without generating the pairs."""
        return self._tiles().agg(F.sum(_pairs_per_tile())).first()[0] or 0

    def daily_pair_counts(self) -> DataFrame:
        """Count the baskets containing each pair ``item_1 < item_2``, per day and channel.

        Baskets are shuffled by day, and the far more numerous pairs are counted within each
        partition. Only skewed days shuffle their pairs, to distribute them across all tasks.
        """
        keys = [*DAY_KEYS, "item_1", "item_2"]
        if self.is_by_day:
            return self.pairs().groupBy(*keys).count()
        tiles = self._tiles()
        days = Days.of(tiles, _pairs_per_tile())
        later_items = F.slice("items", F.col("position") + 2, F.size("items"))
        dfs = [
            days.gather(tiles)
            .select("*", F.posexplode("items").alias("position", "a"))
            .select(
                *DAY_KEYS, "a", F.explode(F.coalesce("others", later_items)).alias("b")
            )
            .withColumns({"item_1": F.least("a", "b"), "item_2": F.greatest("a", "b")})
        ]
        if days.crowded:
            dfs.append(self.pairs().filter(days.is_crowded))
        return union_by_name(pairs.groupBy(*keys).count() for pairs in dfs)

    def _tiles(self) -> DataFrame:
        """Return ``items`` arrays to pair with ``others``, or with themselves if it is null."""
        dfs = [self.whole.filter(F.size("items") > 1).withColumn("others", F.lit(None))]
        if self.blocks is not None:
            other_items = F.when(F.col("block") != F.col("other"), F.col("others"))
            dfs.append(_join_block_pairs(self.blocks).withColumn("others", other_items))
        array_type = self.whole.schema.toNullable()["items"].dataType
        return union_by_name(
            df.select(*DAY_KEYS, "items", F.col("others").cast(array_type))
            for df in dfs
        )


@dataclass(frozen=True)
class Baskets:
    """Regular baskets with a set per item column (``ordinary``); oversized as lines (``huge``)."""

    ordinary: DataFrame
    huge: DataFrame | None
    block_size: int
    is_by_day: bool = False

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        item_cols: Sequence[str] = ("product_id",),
        block_size: int = BLOCK_SIZE,
    ) -> "Baskets":
        """Collect all ``item_cols`` of `filter_basket_lines` output by basket in one shuffle.

        Baskets with more than ``block_size`` lines are treated as oversized.
        """
        sizes = lines.groupBy(*BASKET_KEYS).count()
        oversized_keys = materialize(
            sizes.filter(F.col("count") > block_size).select(*BASKET_KEYS)
        )
        lines = lines.select(*BASKET_KEYS, *item_cols)
        oversized = None
        if not oversized_keys.isEmpty():
            oversized = materialize(
                lines.join(oversized_keys, BASKET_KEYS, "left_semi").distinct()
            )
            lines = lines.join(oversized_keys, BASKET_KEYS, "left_anti")
        # The remaining baskets are small, so raw rows are cheaper to shuffle than partial sets.
        return cls(
            _collect_item_sets(lines.repartition(*BASKET_KEYS), item_cols),
            oversized,
            block_size,
        )

    @classmethod
    def by_day(cls, lines: DataFrame, item_cols: Sequence[str]) -> "Baskets":
        """Build baskets without a shuffle from lines partitioned via `estimate_daily_pair_counts`.

        Each such day can be paired in a single task, so no basket is split into blocks.
        """
        return cls(
            _collect_item_sets(drop_nulls(lines, "order_id"), item_cols),
            None,
            BLOCK_SIZE,
            is_by_day=True,
        )

    def stored(self) -> "Baskets":
        """Return a materialized copy for reuse."""
        return replace(self, ordinary=materialize(self.ordinary))

    def gather(self, item_col: str = "product_id") -> BasketItems:
        """Collect the distinct non-null ``item_col`` values per basket, skipping empty baskets."""
        regular = self.ordinary.filter(F.size(item_col) > 0).select(
            *BASKET_KEYS, F.col(item_col).alias("items")
        )
        if self.huge is None:
            return BasketItems(regular, None, self.is_by_day)
        oversized_items = get_distinct_basket_items(self.huge, item_col)
        num_blocks = F.ceil(F.count("*") / self.block_size).alias("blocks")
        blocks = (
            oversized_items.join(
                oversized_items.groupBy(*BASKET_KEYS).agg(num_blocks), BASKET_KEYS
            )
            .groupBy(
                *BASKET_KEYS,
                "blocks",
                F.pmod(F.xxhash64(item_col), F.col("blocks")).alias("block")
            )
            .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
        )
        return BasketItems(regular, materialize(blocks))


def _collect_item_sets(lines: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    collected = F.collect_list(F.struct(*item_cols))
    nulls = F.array(F.lit(None))
    item_sets = (
        F.sort_array(F.array_except(collected[name], nulls)).alias(name)
        for name in item_cols
    )
    return lines.groupBy(*BASKET_KEYS).agg(*item_sets)


def _generate_pairs_locally(baskets: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        baskets.filter(F.size("items") > 1)
        .select(
            *BASKET_KEYS, "items", F.posexplode("items").alias("position", "item_1")
        )
        .select(*BASKET_KEYS, "item_1", F.explode(later_items).alias("item_2"))
    )


def _pairs_per_tile() -> Column:
    size = F.size("items").cast("long")
    return F.coalesce(size * F.array_size("others"), F.shiftright(size * (size - 1), 1))


def _join_block_pairs(blocks: DataFrame) -> DataFrame:
    other_blocks = blocks.select(
        *BASKET_KEYS, F.col("block").alias("other"), F.col("items").alias("others")
    )
    other_block_id = F.explode(F.sequence("block", F.col("blocks") - 1))
    return blocks.withColumn("other", other_block_id).join(
        other_blocks, [*BASKET_KEYS, "other"]
    )


def _generate_pairs_by_tile(blocks: DataFrame) -> DataFrame:
    """Generate item pairs by distributing bounded-size tiles (pairs of blocks) across tasks."""
    return (
        _join_block_pairs(blocks)
        .repartition(
            get_shuffle_partitions(blocks.sparkSession), *BASKET_KEYS, "block", "other"
        )
        .withColumn("a", F.explode("items"))
        .withColumn("b", F.explode("others"))
        .filter((F.col("block") != F.col("other")) | (F.col("a") < F.col("b")))
        .select(
            *BASKET_KEYS,
            F.least("a", "b").alias("item_1"),
            F.greatest("a", "b").alias("item_2")
        )
    )
