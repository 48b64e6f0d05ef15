"""Sales and co-purchase counts per product dimension, and the four product groups."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.channels import is_online
from tillwise.functions.dates import in_year_ending, year_before
from tillwise.functions.growth import (
    GROWTH_FACTOR,
    PERIOD_DAYS,
    is_growing,
    period_sales,
)
from tillwise.functions.money import TOTAL_TYPE, sum_or_zero
from tillwise.operators.aggregates import (
    get_latest_date,
    aggregate_line_totals,
    union_by_name,
)
from tillwise.operators.baskets import BASKET_KEYS, Baskets, estimate_daily_pair_counts
from tillwise.operators.catalog import id_column, with_weighted_attributes
from tillwise.operators.filters import drop_nulls
from tillwise.operators.ranking import in_top_fraction, with_rank
from tillwise.operators.sizing import DAY_KEYS, Days
from tillwise.runtime.scratch import persist_to_disk, materialize

# Published labels of the product groups, in order of precedence.
NOT_PURCHASED = "未購買"
HOT = "熱銷"
GROWING = "成長"
NICHE = "小眾"

HOT_FRACTION = Fraction(1, 5)

# Estimated pairs per order line, used to size partitions. Does not affect results.
PAIRS_PER_LINE = 8


@dataclass(frozen=True)
class GroupRules:
    """Thresholds for classifying sold products as hot or growing."""

    hot_fraction: Fraction = HOT_FRACTION
    growth_factor: Fraction = GROWTH_FACTOR
    period_days: int = PERIOD_DAYS


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Return the order lines with a non-null product id and date."""
    return drop_nulls(lines, "product_id", "date")


def build_item_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add every dimension id to `filter_product_lines`, weighting by catalog row count."""
    return with_weighted_attributes(filter_product_lines(lines), catalog)


def item_sales(lines: DataFrame, item: str) -> DataFrame:
    """Aggregate sales, distinct orders and distinct buyers per day, channel and ``item``.

    ``lines`` is the output of `build_item_lines`.
    """
    return build_item_sales_tables(lines, [item])[item]


def build_item_sales_tables(
    lines: DataFrame, items: Sequence[str]
) -> dict[str, DataFrame]:
    """Compute `item_sales` for each of ``items`` with a single shuffle of the lines.

    Lines are partitioned by day and aggregated within each partition. Skewed days are
    distributed by order and buyer instead.
    """
    channel_lines = lines.withColumn("is_online", is_online())
    partitioning = Days.of(channel_lines, F.lit(2 * len(items)))
    item_ids = F.posexplode(F.array(*map(id_column, items))).alias("item", "item_id")
    totals = union_by_name(
        aggregate_line_totals(
            drop_nulls(subset.select("*", item_ids), "item_id"),
            *DAY_KEYS,
            "item",
            "item_id",
        )
        for subset in partitioning.split(channel_lines)
    )
    if len(items) > 1:
        totals = materialize(totals)
    return {
        item: totals.filter(F.col("item") == index)
        .drop("item")
        .withColumnRenamed("item_id", id_column(item))
        for index, item in enumerate(items)
    }


def item_concurrent(baskets: Baskets, item: str) -> DataFrame:
    """Count the orders containing each pair of ``item`` values, per day and channel."""
    return (
        baskets.gather(id_column(item))
        .daily_pair_counts()
        .withColumnsRenamed(
            {"item_1": f"{item}_1", "item_2": f"{item}_2", "count": "orders"}
        )
    )


@dataclass(frozen=True)
class DailyLines:
    """Item lines partitioned by day, shared by the sales and pair counts of every dimension.

    ``paired`` has the same rows as ``lines``, repartitioned only if pair counting needs more tasks.
    Skewed days, with too many lines or pairs for one task, are excluded from both and kept in
    ``crowded``.
    """

    lines: DataFrame
    paired: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(cls, lines: DataFrame, catalog: DataFrame) -> "DailyLines":
        """Join the lines to the catalog, partition them by day and persist them to disk."""
        channel_lines = filter_product_lines(lines).withColumn("is_online", is_online())
        line_partitioning = Days.of(channel_lines, F.lit(PAIRS_PER_LINE))
        joined = _build_item_lines_by_day(
            channel_lines.drop("website_name"), catalog, line_partitioning
        )
        # Sort by basket so that values repeated across its lines compress well.
        persisted = persist_to_disk(joined.sortWithinPartitions(*BASKET_KEYS))
        pair_partitioning = estimate_daily_pair_counts(persisted)
        non_skewed = persisted.filter(~pair_partitioning.is_crowded)
        partitioning = replace(
            line_partitioning,
            crowded=line_partitioning.crowded + pair_partitioning.crowded,
        )
        return cls(
            non_skewed,
            (
                pair_partitioning.gather(persisted)
                if pair_partitioning.work > line_partitioning.work
                else non_skewed
            ),
            (
                build_item_lines(lines.filter(partitioning.is_crowded), catalog)
                if partitioning.crowded
                else None
            ),
        )

    def sales(self, item: str) -> DataFrame:
        """Compute `item_sales` for the non-skewed days."""
        return aggregate_line_totals(
            drop_nulls(self.lines, id_column(item)), *DAY_KEYS, id_column(item)
        )

    def concurrent(self, item: str) -> DataFrame:
        """Compute `item_concurrent` for the non-skewed days."""
        return item_concurrent(Baskets.by_day(self.paired, [id_column(item)]), item)


def product_group(
    lines: DataFrame, catalog: DataFrame, rules: GroupRules = GroupRules()
) -> DataFrame:
    """Label each catalog row by trailing-year sales: not purchased, hot, growing or niche."""
    return with_product_group(
        catalog.select("product_id"), classify_sold_products(lines, catalog, rules)
    )


def with_product_group(
    products: DataFrame, sold_groups: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``group`` and ``extra_columns`` from the output of `classify_sold_products`.

    Unmatched products are labelled as not purchased.
    """
    return products.join(sold_groups, products.columns, "left").select(
        *products.columns,
        F.coalesce("group", F.lit(NOT_PURCHASED)).alias("group"),
        *extra_columns,
    )


def classify_sold_products(
    lines: DataFrame,
    catalog: DataFrame,
    rules: GroupRules = GroupRules(),
    as_of_dates: Sequence[Column] = (),
) -> DataFrame:
    """Rank sold products by weighted trailing-year sales and assign each a ``group``.

    Products missing from the catalog are also ranked and count towards the hot fraction.
    """
    yearly_sales = compute_weighted_trailing_year_sales(
        lines, catalog, rules.period_days, as_of_dates
    )
    group = (
        F.when(in_top_fraction(rules.hot_fraction), HOT)
        .when(is_growing(rules.growth_factor), GROWING)
        .otherwise(NICHE)
    )
    return with_rank(yearly_sales, sales_rank_order(), within=["as_of"]).withColumn(
        "group", group
    )


def compute_weighted_trailing_year_sales(
    lines: DataFrame,
    catalog: DataFrame,
    period_days: int = PERIOD_DAYS,
    as_of_dates: Sequence[Column] = (),
) -> DataFrame:
    """Weight `compute_trailing_year_sales` by catalog row count, as in all product metrics."""
    return with_weighted_attributes(
        compute_trailing_year_sales(lines, period_days, as_of_dates),
        catalog.select("product_id"),
        amounts=("sales", "previous_sales", "current_sales"),
    )


def compute_trailing_year_sales(
    lines: DataFrame, period_days: int = PERIOD_DAYS, as_of_dates: Sequence[Column] = ()
) -> DataFrame:
    """Sum each product's ``sales`` for the year ending on ``as_of`` and for its last two periods.

    All ``as_of_dates`` are computed in one pass. The default is the date of the latest sale.
    """
    product_lines = filter_product_lines(lines)
    end_dates = F.array(*(as_of_dates or [get_latest_date(product_lines)]))
    as_of = F.col("as_of")
    # Unlike the exact filter below, this predicate is pushed down to the scan to skip older files.
    recent_lines = product_lines.filter(
        F.col("date") > year_before(F.array_min(end_dates))
    )
    return (
        recent_lines.withColumn("as_of", F.explode(end_dates))
        .filter(in_year_ending(as_of))
        .groupBy("as_of", "product_id")
        .agg(sum_or_zero("sales").alias("sales"), *period_sales(as_of, period_days))
    )


def sales_rank_order() -> list[Column]:
    """Return the ranking order: sales descending, then product id as a deterministic tiebreaker."""
    return [F.desc("sales"), F.asc("product_id")]


def _build_item_lines_by_day(
    lines: DataFrame, catalog: DataFrame, partitioning: Days
) -> DataFrame:
    """Compute `build_item_lines` for the non-skewed days, shuffling the lines only by day.

    A product's catalog entries are replicated to each day on which it was sold. They are attached
    to its lines with a window, because a join would shuffle both sides again by product.
    """
    dates = (
        F.collect_set(F.when(F.col("is_online") == online, F.col("date")))
        for online in (False, True)
    )
    sold_products = lines.groupBy("product_id").agg(
        F.map_from_arrays(F.lit([False, True]), F.array(*dates)).alias("days"),
        F.lit(1).alias("weight"),
    )
    entry = F.struct(*catalog.drop("product_id").columns, "weight").alias("entry")
    entries = (
        with_weighted_attributes(sold_products, catalog, amounts=["weight"])
        .select("product_id", entry, F.explode("days").alias("is_online", "dates"))
        .select("product_id", "entry", "is_online", F.explode("dates").alias("date"))
    )
    product_day_window = Window.partitionBy(*DAY_KEYS, "product_id")
    return (
        partitioning.gather(
            union_by_name(
                [
                    lines.select(*BASKET_KEYS, "member_id", "product_id", "sales"),
                    entries,
                ]
            )
        )
        .withColumn("entries", F.collect_list("entry").over(product_day_window))
        .filter(F.isnull("entry"))
        .select(*lines.columns, F.inline("entries"))
        .withColumn("sales", (F.col("sales") * F.col("weight")).cast(TOTAL_TYPE))
        .drop("weight")
    )
