"""Report entry points that accept a directory of Parquet tables or a loaded dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.metrics import queries as metrics
from tillwise.operators.catalog import ITEM_DIMENSIONS
from tillwise.reports import (
    activity,
    addresses,
    attribution,
    members,
    payments,
    products,
    revenue,
)
from tillwise.sources.dataset import DatasetLike, load


def revenue_rollup(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Aggregate revenue, orders and buyers by month and site, with subtotals."""
    return revenue.revenue_rollup(load(spark, tables).orders)


def revenue_trend(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return gap-filled daily revenue per site, with rolling totals and year-over-year growth."""
    return revenue.revenue_trend(load(spark, tables).orders)


def store_ranking(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Rank stores by monthly revenue."""
    return revenue.store_ranking(load(spark, tables).orders)


def weekday_hour_profile(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Summarize store and online revenue by weekday and hour."""
    return revenue.weekday_hour_profile(load(spark, tables).orders)


def store_revenue_anomalies(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Flag outliers in daily store revenue against each store's rolling baseline."""
    return revenue.store_revenue_anomalies(load(spark, tables).orders)


def acquisition_source_value(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Aggregate members' lifetime revenue by the source of their first order."""
    return attribution.acquisition_source_value(load(spark, tables).orders)


def online_to_store(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Attribute store purchases to the buyer's last online order source in the preceding week."""
    return attribution.online_to_store(load(spark, tables).orders)


def member_history(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Build the SCD Type 2 history of each member's status, gender and address."""
    return addresses.member_history(load(spark, tables).table("member_change"))


def region_flows(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Aggregate member orders by home region and shipping region."""
    data = load(spark, tables)
    return addresses.region_flows(data.orders, data.members)


def region_revenue_as_of(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Aggregate monthly member revenue by the buyer's address as of the order date."""
    data = load(spark, tables)
    return addresses.region_revenue_as_of(
        data.orders, data.members, data.table("member_change")
    )


def monthly_active_members(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Count monthly buyers and new members per site from recomputed daily member lists."""
    return activity.monthly_active_members(metrics.daily_members(spark, tables))


def rolling_active_members(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Count distinct buying members over the trailing day, week, month and quarter."""
    return activity.rolling_active_members(load(spark, tables).orders)


def repurchase_intervals(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Compute the distribution of days between a member's orders, per month and site."""
    return activity.repurchase_intervals(load(spark, tables).orders)


def member_lifecycle(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Count first-time, retained, reactivated and lapsed members per month."""
    return activity.member_lifecycle(load(spark, tables).orders)


def member_channel_mix(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Summarize members' year-over-year transitions between buying in stores, online or both."""
    return activity.member_channel_mix(load(spark, tables).orders)


def demographic_cube(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Cube revenue and member counts by channel, gender, age band and new-member status."""
    data = load(spark, tables)
    return members.demographic_cube(data.orders, data.members)


def cohort_retention(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Compute monthly retention for each registration-month cohort."""
    data = load(spark, tables)
    return members.cohort_retention(data.orders, data.members)


def registration_conversion(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Compute the conversion funnel from registration to first and repeat purchase."""
    data = load(spark, tables)
    return members.registration_conversion(data.orders, data.members)


def member_rfm(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Score each buying member on recency, frequency and monetary value (RFM)."""
    return members.member_rfm(load(spark, tables).orders)


def product_pareto(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Rank products by trailing-year sales, with their cumulative share."""
    return products.product_pareto(load(spark, tables).lines)


def item_growth(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Compare sales in the last 90 days with the prior 90 for each product dimension."""
    data = load(spark, tables)
    return products.item_growth(data.lines, data.catalog, data.items)


def item_returns(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Compute gross sales, refunds and return rate for each product dimension."""
    data = load(spark, tables)
    return products.item_returns(data.lines, data.catalog, ITEM_DIMENSIONS)


def top_items(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the top ten sellers per product dimension, month and channel."""
    data = load(spark, tables)
    return products.top_items(data.lines, data.catalog, data.items)


def hierarchy_sales(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Roll up monthly sales over the business, category and brand hierarchy."""
    data = load(spark, tables)
    return products.hierarchy_sales(data.lines, data.catalog)


def product_group_history(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Track product transitions between the four groups over the last four quarters."""
    data = load(spark, tables)
    return products.product_group_history(data.lines, data.catalog)


def product_repurchase(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Compute the repeat purchase rate and median repurchase interval per product."""
    return products.product_repurchase(load(spark, tables).lines)


def match_returns(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Match each refund to its original purchase, if any."""
    return payments.match_returns(load(spark, tables).lines)


def allocate_order_revenue(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Allocate each order's paid revenue to its products, exact to the cent."""
    data = load(spark, tables)
    return payments.allocate_order_revenue(data.orders, data.lines)
