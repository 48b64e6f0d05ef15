"""Approximate queries over a folder of Parquet tables or an existing `Dataset`."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sinks.base import Sink
from tillwise.sinks.folder import FolderSink
from tillwise.sketches import buyers, pairs, quantiles
from tillwise.sources.dataset import DatasetLike, load


def approx_item_buyers(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct buyers per category and period."""
    dataset = load(spark, tables)
    results = results or FolderSink.temporary(spark)
    sketches = buyers.daily_buyer_sketches(dataset.lines, dataset.catalog)
    results.replace_tables({buyers.DAILY_SKETCHES_TABLE: sketches})
    return buyers.buyers_per_period(results.read(buyers.DAILY_SKETCHES_TABLE))


def approx_store_overlap(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Estimate the number of members shared by each pair of stores or sites."""
    return buyers.estimate_outlet_overlap(load(spark, tables).orders)


def approx_order_value_quantiles(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and channel."""
    return quantiles.estimate_order_value_quantiles(load(spark, tables).orders)


def approx_hot_products(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Flag roughly the top 20% of products by sales, using a threshold instead of a ranking."""
    return quantiles.flag_hot_products(load(spark, tables).lines)


def approx_frequent_pairs(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Find the product pairs that appear in roughly 0.1% of baskets or more."""
    return pairs.find_frequent_pairs(load(spark, tables).lines)
