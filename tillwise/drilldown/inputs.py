"""Drill-down queries that expose the inputs to the metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.metrics import queries as metrics
from tillwise.metrics.revenue import SITE_DAY_KEYS
from tillwise.operators.catalog import ITEM_DIMENSIONS, unpivot_items, with_attributes
from tillwise.quality.corrections import with_typed_date
from tillwise.sources.dataset import DatasetLike, load


def source_orders(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return all orders, validated and cast to the order schema."""
    return load(spark, tables).orders


def source_members(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the current members with their registration dates."""
    return load(spark, tables).members


def source_purchases(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return all order lines with the brand, category and business line of each catalog match."""
    return load(spark, tables).purchases


def catalog_matches(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Left join order lines to the catalog, flagging matches with ``is_catalogued``."""
    data = load(spark, tables)
    flagged_catalog = data.catalog.withColumn("is_catalogued", F.lit(True))
    return with_attributes(data.lines, flagged_catalog).fillna({"is_catalogued": False})


def catalog_products(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the product ID of every catalog row."""
    return load(spark, tables).catalog.select("product_id")


def configured_dimensions(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return each configured product dimension with its validity and distinct catalog ID count."""
    data = load(spark, tables)
    id_counts = (
        unpivot_items(data.catalog, ITEM_DIMENSIONS)
        .groupBy("item")
        .agg(F.count_distinct("item_id").alias("ids"))
    )
    dimensions = data.table("product_item").distinct().join(id_counts, "item", "left")
    flagged_dimensions = dimensions.select(
        "item", F.col("item").isin(*ITEM_DIMENSIONS).alias("is_valid"), "ids"
    )
    return flagged_dimensions.fillna({"is_valid": False, "ids": 0})


def order_change_dates(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return each order change's raw date string and parsed date (null if unparseable)."""
    changes = load(spark, tables).table("order_change")
    return with_typed_date(
        changes.select("change_id", F.col("date").alias("date_text"), "date")
    )


def published_member_counts(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return member counts per day and site, read back from a newly published revenue overview."""
    return metrics.revenue_overview(spark, tables).select(
        *SITE_DAY_KEYS, "member_count"
    )
