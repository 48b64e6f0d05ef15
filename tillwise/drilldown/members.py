"""Drill-down views of the intermediate steps from orders and profiles to the member tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.members import (
    age_band,
    age_on,
    days_since_registration,
    is_new_member,
)
from tillwise.metrics import members
from tillwise.metrics.revenue import (
    SITE_DAY_KEYS,
    aggregate_member_days,
    revenue_overview,
)
from tillwise.operators.aggregates import count_copies, summed_order_measures
from tillwise.operators.filters import drop_nulls, member_orders
from tillwise.operators.rosters import build_id_lists
from tillwise.sources.dataset import DatasetLike, load

_MEMBER_DAY_KEYS = ["member_id", "date", "is_online"]


def member_day_profiles(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Left join each member's daily spend to all matching profiles."""
    dataset = load(spark, tables)
    return members.with_profile(aggregate_member_days(dataset.orders), dataset.members)


def days_registered(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the signed number of days from registration to each order date."""
    days = days_since_registration().alias("days_registered")
    return member_day_profiles(spark, tables).select(
        *_MEMBER_DAY_KEYS, "register_date", days
    )


def new_member_days(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Flag whether the member was new on each order date."""
    is_new = is_new_member(F.col("days_registered"))
    return days_registered(spark, tables).withColumn("is_new_member", is_new)


def member_ages(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the member's age on each order date."""
    age = age_on().alias("age")
    return member_day_profiles(spark, tables).select(
        *_MEMBER_DAY_KEYS, "birth_date", age
    )


def member_age_bands(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the member's age and age band on each order date."""
    return member_ages(spark, tables).withColumn("age_group", age_band(F.col("age")))


def age_band_revenue(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Aggregate daily member revenue by age band; missing or invalid ages go in the null band."""
    dataset = load(spark, tables)
    member_revenue_df = members.member_revenue_info(dataset.orders, dataset.members)
    return member_revenue_df.groupBy("date", "age_group").agg(*summed_order_measures())


def previous_order_dates(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the previous order date for each member's first order per day and site."""
    return members.compute_order_day_gaps(load(spark, tables).orders).drop(
        "previous_site_date"
    )


def previous_site_order_dates(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the previous order date on the same site for each member, site and order date."""
    return members.compute_order_day_gaps(load(spark, tables).orders).drop(
        "previous_date"
    )


def order_intervals_by_date(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the order intervals sorted by date and member, nulls last."""
    intervals_df = members.member_order_interval(load(spark, tables).orders)
    return intervals_df.orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("member_id"))


def buyer_lists(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """List the purchasing members per day and site, with one entry per order."""
    keys = [*SITE_DAY_KEYS, "member_id"]
    order_counts_df = count_copies(
        drop_nulls(member_orders(load(spark, tables).orders), *keys), *keys
    )
    return build_id_lists(
        order_counts_df, SITE_DAY_KEYS, "member_id", {"consumed_members": "copies"}
    )


def registrant_lists(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """List newly registered members for each day and site with member activity; ``[]`` if none."""
    dataset = load(spark, tables)
    activity_df = members.daily_member_activity(dataset.orders, dataset.members)
    return build_id_lists(
        activity_df, SITE_DAY_KEYS, "member_id", {"registered_members": "registrations"}
    )


def roster_sizes(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the member count and the registrant and buyer list lengths per day and site."""
    dataset = load(spark, tables)
    overview_df = revenue_overview(dataset.orders, dataset.members)
    return members.daily_members(dataset.orders, dataset.members, overview_df).select(
        *SITE_DAY_KEYS,
        "member_count",
        F.json_array_length("registered_members").alias("listed_registrations"),
        F.json_array_length("consumed_members").alias("listed_orders"),
    )
