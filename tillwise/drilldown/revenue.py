"""Drill-down views of the intermediate steps from orders to the revenue tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.channels import is_online
from tillwise.functions.dates import hour_of_day
from tillwise.functions.members import membership_label
from tillwise.functions.money import amount_or_zero
from tillwise.metrics import revenue
from tillwise.metrics.revenue import SITE_DAY_KEYS
from tillwise.operators.aggregates import (
    union_and_sum,
    aggregate_revenue_and_orders,
    aggregate_revenue,
    union_by_name,
)
from tillwise.operators.filters import filter_by_channel, filter_by_membership
from tillwise.sources.dataset import DatasetLike, load


def orders_by_membership(
    spark: SparkSession, tables: DatasetLike, is_member: bool = True
) -> DataFrame:
    """Return either member or non-member orders."""
    return filter_by_membership(load(spark, tables).orders, is_member)


def orders_by_channel(
    spark: SparkSession, tables: DatasetLike, online: bool = True
) -> DataFrame:
    """Return either online or in-store orders."""
    return filter_by_channel(load(spark, tables).orders, online)


def order_channels(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return all orders with ``website_name`` replaced by the ``is_online`` flag."""
    return load(spark, tables).orders.select("*", is_online()).drop("website_name")


def order_hours(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return each order's time and hour of day; the hour is null if the time is invalid."""
    return load(spark, tables).orders.select("order_id", "time", hour_of_day())


def order_membership_labels(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return each order's membership flag and its published label."""
    label = membership_label().alias("label")
    return load(spark, tables).orders.select("order_id", "is_member", label)


def order_amounts(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return each order's raw revenue and the value used in totals, where null becomes 0."""
    counted_revenue = amount_or_zero("revenue").alias("counted_revenue")
    return load(spark, tables).orders.select("order_id", "revenue", counted_revenue)


def shipping_addresses(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return each order's shipping city and region."""
    addresses_df = load(spark, tables).orders.select(
        "order_id", "date", "city", "region"
    )
    return addresses_df.withColumnsRenamed(
        {"city": "shipping_city", "region": "shipping_region"}
    )


def site_revenue(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Aggregate revenue and orders by day and site, regardless of membership."""
    return aggregate_revenue_and_orders(load(spark, tables).orders, *SITE_DAY_KEYS)


def revenue_per_source(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Aggregate revenue by day and traffic source or store, regardless of membership."""
    return aggregate_revenue(load(spark, tables).orders, "date", "source")


def overview_increments(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the contribution of each order and registration to the revenue overview."""
    dataset = load(spark, tables)
    return union_by_name(
        [
            revenue.order_increments(dataset.orders),
            revenue.registration_increments(dataset.members),
        ]
    )


def membership_split(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return member and non-member totals for each day and site that has either."""
    return union_and_sum(
        [revenue.order_increments(load(spark, tables).orders)], SITE_DAY_KEYS
    )


def daily_registrations(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Count new members per day and site."""
    return union_and_sum(
        [revenue.registration_increments(load(spark, tables).members)], SITE_DAY_KEYS
    )


def running_member_count(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Count new members per day and site, with a running total per site."""
    return revenue.with_member_count(daily_registrations(spark, tables))


def site_day_totals(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return revenue and registration totals for each day and site that has either."""
    dataset = load(spark, tables)
    return revenue.aggregate_site_days(dataset.orders, dataset.members)


def shipping_revenue(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the rows of the region table that attribute revenue by shipping address."""
    return revenue.revenue_by_shipping_address(load(spark, tables).orders)


def member_days_at_home(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Join each member's daily spend to every matching home address, with its match count."""
    dataset = load(spark, tables)
    return revenue.with_home_address(
        revenue.aggregate_member_days(dataset.orders), dataset.members
    )
