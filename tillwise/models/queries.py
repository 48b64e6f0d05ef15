"""Entry points that run the models on a directory of Parquet tables or an open dataset.

Every model except segmentation logs its scores alongside those of a simple baseline.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import (
    categories,
    members,
    missions,
    recommendations,
    segments,
    stores,
    switching,
)
from tillwise.sources.dataset import DatasetLike, load


def member_segments(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Cluster purchasing members into five segments by recency, frequency, spend and channel."""
    return segments.member_segments(load(spark, tables).orders)


def member_churn(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Predict each member's probability of no orders in 90 days, backtested on the last 90 days."""
    return members.member_churn(load(spark, tables).orders).predictions


def member_value_forecast(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Forecast each member's 90-day revenue, backtested on the last 90 days."""
    return members.member_value_forecast(load(spark, tables).orders).predictions


def store_revenue_forecast(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Forecast each store's daily revenue four weeks ahead, backtested on the last four weeks."""
    return stores.store_revenue_forecast(load(spark, tables).orders).predictions


def product_recommendations(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Recommend ten unpurchased products to each buyer, backtested on the last 90 days."""
    data = load(spark, tables)
    return recommendations.product_recommendations(data.lines, data.catalog).predictions


def product_category_suggestions(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Suggest a category for each uncategorized sold product, evaluated on held-out products."""
    data = load(spark, tables)
    return categories.product_category_suggestions(data.lines, data.catalog).predictions


def basket_missions(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Estimate each basket's mixture of shopping missions."""
    data = load(spark, tables)
    return missions.basket_missions(data.lines, data.catalog).predictions


def delivery_missions(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Estimate each home delivery's mixture of shopping missions."""
    data = load(spark, tables)
    return missions.delivery_missions(
        data.table("delivery_record"), data.catalog
    ).predictions


def delivery_substitutes(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Suggest substitutes for delivered products, backtested on switches in the last 90 days."""
    data = load(spark, tables)
    return switching.switching_substitutes(
        data.table("delivery_record"), data.catalog
    ).predictions
