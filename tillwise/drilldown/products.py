"""Drill-down views of the intermediate steps from order lines to the product tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import in_year_ending, year_before
from tillwise.functions.growth import (
    PERIOD_DAYS,
    in_current_period,
    in_previous_period,
    is_growing,
)
from tillwise.metrics import products
from tillwise.operators.aggregates import get_latest_date
from tillwise.operators.baskets import (
    BASKET_KEYS,
    Baskets,
    get_distinct_basket_items,
    filter_basket_lines,
)
from tillwise.operators.catalog import id_column
from tillwise.operators.ranking import in_top_fraction, with_rank
from tillwise.operators.rosters import build_id_lists
from tillwise.sources.dataset import DatasetLike, load


def dimension_sales(
    spark: SparkSession, tables: DatasetLike, item: str = "brand"
) -> DataFrame:
    """Aggregate daily sales, distinct orders and distinct buyers by a dimension, configured or not."""
    dataset = load(spark, tables)
    return products.item_sales(
        products.build_item_lines(dataset.lines, dataset.catalog), item
    )


def dimension_pairs(
    spark: SparkSession, tables: DatasetLike, item: str = "category"
) -> DataFrame:
    """Count daily orders per pair of co-occurring values of a dimension, configured or not."""
    dataset = load(spark, tables)
    lines_df = filter_basket_lines(
        products.build_item_lines(dataset.lines, dataset.catalog)
    )
    return products.item_concurrent(Baskets.of(lines_df, [id_column(item)]), item)


def basket_products(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the list and count of distinct products in each basket."""
    items_df = get_distinct_basket_items(
        filter_basket_lines(load(spark, tables).lines)
    ).withColumn("once", F.lit(1))
    product_lists_df = build_id_lists(
        items_df, BASKET_KEYS, "product_id", {"products": "once"}
    )
    return product_lists_df.withColumn("size", F.json_array_length("products"))


def multi_product_baskets(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the baskets with at least two distinct products; only these produce pairs."""
    items_df = get_distinct_basket_items(filter_basket_lines(load(spark, tables).lines))
    return (
        items_df.groupBy(*BASKET_KEYS)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )


def basket_pairs(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the co-occurring product pairs in each basket."""
    return Baskets.of(filter_basket_lines(load(spark, tables).lines)).gather().pairs()


def latest_sale(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the latest sale date, which is the end date of the product group periods."""
    return products.filter_product_lines(load(spark, tables).lines).agg(
        F.max("date").alias("date")
    )


def period_limits(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the exclusive lower bounds of the trailing year and both growth periods per sale date."""
    sale_dates_df = (
        products.filter_product_lines(load(spark, tables).lines)
        .select("date")
        .distinct()
    )
    return sale_dates_df.withColumns(
        {
            "before_year": year_before("date"),
            "before_current": F.date_sub("date", PERIOD_DAYS),
            "before_previous": F.date_sub("date", 2 * PERIOD_DAYS),
        }
    )


def last_year_lines(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the trailing-year lines used for product groups, labelled with their growth ``period``."""
    lines_df = products.filter_product_lines(load(spark, tables).lines)
    end_date = get_latest_date(lines_df)
    period = F.when(in_current_period(end_date), "current").when(
        in_previous_period(end_date), "previous"
    )
    return lines_df.filter(in_year_ending(end_date)).withColumn("period", period)


def sold_products(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the distinct products sold in the trailing year, including any not in the catalog."""
    return last_year_lines(spark, tables).select("product_id").distinct()


def unsold_products(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the catalog rows whose product was not sold in the trailing year."""
    dataset = load(spark, tables)
    return dataset.catalog.join(
        sold_products(spark, dataset), "product_id", "left_anti"
    )


def yearly_product_sales(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return each product's trailing-year sales, weighted by its number of catalog rows."""
    dataset = load(spark, tables)
    return products.compute_weighted_trailing_year_sales(
        dataset.lines, dataset.catalog
    ).select("product_id", "sales")


def best_selling_fifth(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the top 20% of products by trailing-year sales, with their ranks."""
    ranked_df = with_rank(
        yearly_product_sales(spark, tables), products.sales_rank_order()
    )
    return ranked_df.filter(in_top_fraction(products.HOT_FRACTION)).drop("total_rows")


def product_period_sales(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return previous and current period sales for each product sold in either period."""
    dataset = load(spark, tables)
    sales_df = products.compute_weighted_trailing_year_sales(
        dataset.lines, dataset.catalog
    )
    period_cols = ["previous_sales", "current_sales"]
    return sales_df.select("product_id", *period_cols).dropna(
        how="all", subset=period_cols
    )


def growing_products(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the products with period-over-period sales growth of at least 50%."""
    return product_period_sales(spark, tables).filter(is_growing())


def product_group_reasons(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return each catalog row's product group with the rank and sales that determined it."""
    dataset = load(spark, tables)
    groups_df = products.classify_sold_products(dataset.lines, dataset.catalog)
    metric_cols = ["rank", "sales", "previous_sales", "current_sales"]
    return products.with_product_group(
        dataset.catalog.select("product_id"), groups_df, metric_cols
    )
