"""Product rankings, trends and repeat purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.channels import is_online
from tillwise.functions.dates import in_days_ending, month_start
from tillwise.functions.growth import (
    PERIOD_DAYS,
    growth_ratio,
    is_growing,
    period_sales,
)
from tillwise.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    share_of_total,
    sum_or_zero,
)
from tillwise.metrics.products import (
    HOT_FRACTION,
    GroupRules,
    sales_rank_order,
    filter_product_lines,
    compute_trailing_year_sales,
    classify_sold_products,
    with_product_group,
)
from tillwise.operators.aggregates import (
    union_and_sum,
    get_latest_date,
    aggregate_line_totals,
)
from tillwise.operators.catalog import unpivot_items, with_weighted_attributes
from tillwise.operators.filters import drop_nulls
from tillwise.operators.histograms import with_cumulative_counts, quantile
from tillwise.operators.ranking import (
    in_top_fraction,
    with_running_totals,
    top_n_per_group,
)

# Grouping columns for each level of the product hierarchy.
HIERARCHY_LEVELS = {
    "total": [],
    "business": ["business_id"],
    "category": ["business_id", "category_id"],
    "brand": ["business_id", "category_id", "brand_id"],
}


def product_pareto(lines: DataFrame) -> DataFrame:
    """Rank products sold in the trailing year, with cumulative sales and a top-20% flag."""
    sales = compute_trailing_year_sales(lines).select("product_id", "sales")
    amounts = {"rows": F.lit(1), "sales": F.col("sales")}
    return (
        with_running_totals(sales, sales_rank_order(), amounts)
        .withColumnRenamed("running_rows", "rank")
        .select(
            "product_id",
            "sales",
            "rank",
            F.col("running_sales").cast(TOTAL_TYPE).alias("cumulative_sales"),
            share_of_total("running_sales", "total_sales").alias("cumulative_share"),
            in_top_fraction(HOT_FRACTION).alias("in_top_fifth"),
        )
    )


def item_growth(
    lines: DataFrame, catalog: DataFrame, items: Sequence[str], days: int = PERIOD_DAYS
) -> DataFrame:
    """Compare sales in the last ``days`` days with the prior period, per value of ``items``."""
    periods = ("previous_sales", "current_sales")
    product_lines = filter_product_lines(lines)
    latest_date = get_latest_date(product_lines)
    per_product = (
        product_lines.filter(in_days_ending(latest_date, 2 * days))
        .groupBy("product_id")
        .agg(*period_sales(latest_date, days))
    )
    return (
        unpivot_items(with_weighted_attributes(per_product, catalog, periods), items)
        .groupBy("item", "item_id")
        .agg(*(F.sum(period).cast(TOTAL_TYPE).alias(period) for period in periods))
        .withColumns({"ratio": growth_ratio(), "is_growing": is_growing()})
    )


def item_returns(
    lines: DataFrame, catalog: DataFrame, items: Sequence[str]
) -> DataFrame:
    """Sum gross sales and refunds per value of ``items``; the sales tables only hold net sales."""
    sales = F.col("sales")
    per_product = (
        filter_product_lines(lines)
        .groupBy("product_id")
        .agg(
            F.count_if(sales > 0).alias("sold_lines"),
            F.count_if(sales < 0).alias("returned_lines"),
            sum_or_zero(sales, sales > 0).alias("gross_sales"),
            sum_or_zero(-sales, sales < 0).alias("refunds"),
        )
    )
    weighted = with_weighted_attributes(per_product, catalog, per_product.columns[1:])
    totals = union_and_sum([unpivot_items(weighted, items)], ["item", "item_id"])
    return totals.withColumn("return_rate", safe_divide("refunds", "gross_sales"))


def top_items(
    lines: DataFrame, catalog: DataFrame, items: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the top sellers per dimension, month and channel, with their share of sales."""
    keys = ["item", "month", "is_online"]
    per_product = (
        filter_product_lines(lines)
        .groupBy(month_start(), is_online(), "product_id")
        .agg(sum_or_zero("sales").alias("sales"))
    )
    sales = (
        unpivot_items(with_weighted_attributes(per_product, catalog), items)
        .groupingSets([[*keys, "item_id"], keys], *keys, "item_id")
        .agg(sum_or_zero("sales").alias("sales"))
    )
    # The row with a null item_id is the group total. Rank it first so the top-N filter keeps it.
    sort_order = [F.isnotnull("item_id"), F.desc("sales"), F.asc("item_id")]
    total_sales = F.first("sales").over(Window.partitionBy(*keys).orderBy("rank"))
    ranked = top_n_per_group(sales, keys, sort_order, limit + 1).withColumn(
        "share", share_of_total("sales", total_sales)
    )
    return drop_nulls(ranked, "item_id").select(
        *keys, (F.col("rank") - 1).alias("rank"), "item_id", "sales", "share"
    )


def hierarchy_sales(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up monthly sales, distinct orders and buyers to brand, category, business and total.

    Null IDs form their own group; ``level`` distinguishes them from the nulls in subtotal rows.
    """
    hierarchy = HIERARCHY_LEVELS["brand"]

    def build_grouping_key(level: str) -> Column:
        ids = (
            F.when(F.lit(name in HIERARCHY_LEVELS[level]), F.col(name)).alias(name)
            for name in hierarchy
        )
        return F.struct(F.lit(level).alias("level"), *ids)

    exploded = with_weighted_attributes(drop_nulls(lines, "date"), catalog).select(
        month_start(),
        F.inline(F.array(*map(build_grouping_key, HIERARCHY_LEVELS))),
        "order_id",
        "member_id",
        "sales",
    )
    return aggregate_line_totals(exploded, "month", "level", *hierarchy)


def product_group_history(
    lines: DataFrame,
    catalog: DataFrame,
    periods: int = 4,
    rules: GroupRules = GroupRules(),
) -> DataFrame:
    """Return each catalog product's group and prior group at the last ``periods`` period ends."""
    latest_date = get_latest_date(filter_product_lines(lines))
    period_ends = [
        F.date_sub(latest_date, period * rules.period_days) for period in range(periods)
    ]
    product_ids = drop_nulls(catalog, "product_id").select("product_id").distinct()
    snapshots = product_ids.withColumn("as_of", F.explode(F.array(*period_ends)))
    groups = classify_sold_products(lines, catalog, rules, period_ends)
    previous_group = F.lag("group").over(
        Window.partitionBy("product_id").orderBy("as_of")
    )
    return with_product_group(drop_nulls(snapshots, "as_of"), groups).withColumn(
        "previous_group", previous_group
    )


def product_repurchase(lines: DataFrame) -> DataFrame:
    """Compute buyers, repeat buyers (on a later day) and median repurchase interval per product."""
    purchase_keys = ["product_id", "member_id", "date"]
    purchase_window = Window.partitionBy("product_id", "member_id").orderBy("date")
    histogram = (
        drop_nulls(lines, *purchase_keys)
        .select(*purchase_keys)
        .distinct()
        .withColumn("gap", F.datediff("date", F.lag("date").over(purchase_window)))
        .withColumn("number", F.row_number().over(purchase_window))
        .groupBy("product_id", "gap")
        .agg(
            F.count_if(F.col("number") == 1).alias("buyers"),
            F.count_if(F.col("number") == 2).alias("repeat_buyers"),
            F.count("gap").alias("gaps"),
        )
    )
    return (
        with_cumulative_counts(histogram, ["product_id"], "gap", "gaps")
        .groupBy("product_id")
        .agg(
            F.sum("buyers").alias("buyers"),
            F.sum("repeat_buyers").alias("repeat_buyers"),
            safe_divide(F.sum("repeat_buyers"), F.sum("buyers")).alias("repeat_rate"),
            F.sum("gaps").alias("gaps"),
            quantile("gap", 50).alias("median_gap_days"),
        )
    )
