"""Standalone metric jobs: validate the sources, overwrite the metric's table and read it back.

``results`` is the output sink. If omitted, the table is written to scratch storage and lasts for
the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.metrics import members
from tillwise.operators.aggregates import union_by_name
from tillwise.plans.refresh import item_table_name, refresh
from tillwise.runtime.session import create_empty_dataframe
from tillwise.sinks.base import Sink
from tillwise.sinks.folder import FolderSink
from tillwise.sources.dataset import DatasetLike, load


def revenue_overview(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return daily member and non-member revenue and orders per site, with new and total members."""
    return _refresh_and_read(spark, tables, results, "revenue_overview")


def region_revenue(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return daily member revenue and orders by shipping address and by home address."""
    return _refresh_and_read(spark, tables, results, "region_revenue")


def source_revenue(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return daily online member revenue by traffic source, and store revenue by membership."""
    return _refresh_and_read(spark, tables, results, "source_revenue")


def store_revenue(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return daily revenue per physical store."""
    return _refresh_and_read(spark, tables, results, "store_revenue")


def hourly_revenue_store(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return revenue per day and hour across all physical stores."""
    return _refresh_and_read(spark, tables, results, "hourly_revenue_store")


def hourly_revenue(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return member revenue and orders per day, site and hour."""
    return _refresh_and_read(spark, tables, results, "hourly_revenue")


def member_revenue_info(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return daily spend per member and channel, with gender, age band and new-member flag."""
    return _refresh_and_read(spark, tables, results, "member_revenue_info")


def member_order_interval(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return the days since each member's previous order, overall and on the same site."""
    return _refresh_and_read(spark, tables, results, "member_order_interval")


def daily_members(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return the lists of members who registered and who purchased, per day and site."""
    return _refresh_and_read(spark, tables, results, "daily_members")


def daily_member_activity(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the daily member lists as one row per member, for lists too large for one field."""
    dataset = load(spark, tables)
    return members.daily_member_activity(dataset.orders, dataset.members)


def product_group(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Classify each catalog product as not purchased, hot, growing or niche."""
    return _refresh_and_read(spark, tables, results, "product_group")


def item_sales(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return the union of all ``<item>_sales`` tables: daily sales, orders and buyers per channel."""
    measures = "item_id bigint, sales decimal(28,2), orders bigint, buyers_count bigint"
    return _refresh_and_read_per_item(spark, tables, results, "item_sales", measures)


def item_concurrent(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Return the union of all ``<item>_concurrent`` tables: daily orders per item pair and channel."""
    measures = "item_1 bigint, item_2 bigint, orders bigint"
    return _refresh_and_read_per_item(
        spark, tables, results, "item_concurrent", measures
    )


def _refresh_and_read(
    spark: SparkSession, tables: DatasetLike, results: Sink | None, metric: str
) -> DataFrame:
    results = results or FolderSink.temporary(spark)
    refresh(load(spark, tables), results, [metric])
    return results.read(metric)


def _refresh_and_read_per_item(
    spark: SparkSession,
    tables: DatasetLike,
    results: Sink | None,
    metric: str,
    measures: str,
) -> DataFrame:
    dataset, results = load(spark, tables), results or FolderSink.temporary(spark)
    refresh(dataset, results, [metric])
    empty_df = create_empty_dataframe(
        spark, f"item string, date date, is_online boolean, {measures}"
    )
    item_tables = [
        results.read(item_table_name(metric, item))
        .select(F.lit(item), "*")
        .toDF(*empty_df.columns)
        for item in dataset.items
    ]
    return union_by_name(item_tables or [empty_df])
