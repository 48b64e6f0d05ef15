"""Basket mining queries over a directory of Parquet tables or a loaded dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.mining import patterns
from tillwise.sources.dataset import DatasetLike, load


def frequent_itemsets(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Find sets of two or more categories that frequently occur in the same basket."""
    dataset = load(spark, tables)
    return patterns.frequent_itemsets(dataset.lines, dataset.catalog)


def category_sequences(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Find frequent category sequences in buyers' purchase histories."""
    dataset = load(spark, tables)
    return patterns.category_sequences(dataset.lines, dataset.catalog)
