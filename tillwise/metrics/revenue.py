"""Daily revenue by site, region, traffic source, store and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_online, is_store
from tillwise.functions.dates import hour_of_day
from tillwise.functions.members import membership_label
from tillwise.operators.aggregates import (
    union_and_sum,
    count_copies,
    order_measures,
    aggregate_revenue_and_orders,
    aggregate_revenue,
    union_by_name,
    summed_order_measures,
)
from tillwise.operators.filters import filter_by_channel, drop_nulls, member_orders
from tillwise.operators.windows import cumulative_window

SITE_DAY_KEYS = ["date", "website_name"]
REGION_DAY_KEYS = ["date", "is_online", "city", "region"]


def revenue_overview(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Return daily member and non-member revenue and orders per site, with new and total members."""
    return with_member_count(aggregate_site_days(orders, members))


def aggregate_site_days(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the overview's additive measures in a single aggregation, to support streaming."""
    return union_and_sum(
        [order_increments(orders), registration_increments(members)], SITE_DAY_KEYS
    )


def order_increments(orders: DataFrame) -> DataFrame:
    """Return each order's contribution to the overview, dropping orders with null membership."""
    is_member = F.col("is_member")
    order_count = F.col("order_id").isNotNull().cast("long")
    return drop_nulls(orders, *SITE_DAY_KEYS, "is_member").select(
        *SITE_DAY_KEYS,
        F.when(is_member, F.col("revenue")).alias("member_revenue"),
        F.when(is_member, order_count).alias("member_orders"),
        F.when(~is_member, F.col("revenue")).alias("not_member_revenue"),
        F.when(~is_member, order_count).alias("not_member_orders"),
    )


def registration_increments(members: DataFrame) -> DataFrame:
    """Return each registration's contribution to the overview."""
    member_count = F.col("member_id").isNotNull().cast("long")
    return drop_nulls(members, *SITE_DAY_KEYS).select(
        *SITE_DAY_KEYS, member_count.alias("new_member_count")
    )


def with_member_count(site_days: DataFrame) -> DataFrame:
    """Add ``member_count``: the site's registrations up to and including each day."""
    running_total = F.sum("new_member_count").over(
        cumulative_window(["website_name"], "date")
    )
    return site_days.withColumn("member_count", running_total)


def region_revenue(
    orders: DataFrame, members: DataFrame, site_days: DataFrame | None = None
) -> DataFrame:
    """Return daily member revenue and orders by shipping address and by the buyer's home address.

    ``type`` distinguishes the two breakdowns; summing across it double-counts orders.
    """
    home_revenue = revenue_by_home_address(orders, members, site_days)
    return union_by_name([revenue_by_shipping_address(orders), home_revenue])


def revenue_by_shipping_address(orders: DataFrame) -> DataFrame:
    """Compute the rows of `region_revenue` with type ``shipping``."""
    channel_orders = member_orders(orders).withColumn("is_online", is_online())
    return aggregate_revenue_and_orders(channel_orders, *REGION_DAY_KEYS).withColumn(
        "type", F.lit("shipping")
    )


def revenue_by_home_address(
    orders: DataFrame, members: DataFrame, site_days: DataFrame | None = None
) -> DataFrame:
    """Compute the rows of `region_revenue` with type ``member``, excluding former members' orders."""
    return (
        with_home_address(aggregate_member_days(orders, site_days), members)
        .groupBy(*REGION_DAY_KEYS)
        .agg(*summed_order_measures(F.col("copies")))
        .withColumn("type", F.lit("member"))
    )


def aggregate_member_site_days(
    orders: DataFrame, with_measures: bool = True
) -> DataFrame:
    """Aggregate member revenue, orders, ``order_rows`` and ``first_order`` per buyer, day and site.

    Groups with null keys are retained. Member-level metrics accept the result as ``site_days``;
    once it is partitioned by ``member_id``, they need no further shuffle of the orders by member.
    """
    row_count = F.count("*").alias("order_rows")
    first_order = F.min("order_id").alias("first_order")
    measures = order_measures() if with_measures else []
    return (
        member_orders(orders)
        .groupBy("member_id", *SITE_DAY_KEYS)
        .agg(row_count, first_order, *measures)
    )


def aggregate_member_days(
    orders: DataFrame, site_days: DataFrame | None = None
) -> DataFrame:
    """Aggregate member revenue and orders per buyer, day and channel, treating null ids as one buyer.

    The result has at most two rows per member per day, so joins and windows by member start from
    it to limit skew. If ``site_days`` from `aggregate_member_site_days` is given, it is rolled up
    instead of ``orders``.
    """
    keys = ["member_id", "date", is_online()]
    if site_days is not None:
        return (
            drop_nulls(site_days, "date").groupBy(*keys).agg(*summed_order_measures())
        )
    return (
        drop_nulls(member_orders(orders), "date").groupBy(*keys).agg(*order_measures())
    )


def get_home_addresses(members: DataFrame) -> DataFrame:
    """Return distinct non-null addresses per member (``resident``), with row counts in ``copies``."""
    addresses = count_copies(
        drop_nulls(members, "city", "region"), "member_id", "city", "region"
    )
    return addresses.withColumnRenamed("member_id", "resident")


def with_home_address(df: DataFrame, members: DataFrame) -> DataFrame:
    """Join each row to every home address of its member. Null member ids match each other."""
    addresses = get_home_addresses(members)
    member_id = F.col("member_id")
    resident_id = F.col("resident")
    # Join null keys separately: a null-safe join would shuffle rows already partitioned by member.
    null_key_matches = df.filter(member_id.isNull()).join(
        addresses.filter(resident_id.isNull()), member_id.eqNullSafe(resident_id)
    )
    return (
        df.join(addresses, member_id == resident_id)
        .union(null_key_matches)
        .drop("resident")
    )


def source_revenue(orders: DataFrame) -> DataFrame:
    """Return daily online member revenue by traffic source, and store revenue by membership."""
    source = F.when(is_store(), membership_label()).when(
        F.col("is_member"), F.col("source")
    )
    orders_with_source = orders.withColumns(
        {"is_online": is_online(), "source": source}
    )
    return aggregate_revenue(orders_with_source, "date", "is_online", "source")


def filter_store_orders(orders: DataFrame) -> DataFrame:
    """Return store orders with a non-null date and store, renaming ``source`` to ``store_id``."""
    store_orders = drop_nulls(filter_by_channel(orders, online=False), "date", "source")
    return store_orders.withColumnRenamed("source", "store_id")


def store_revenue(orders: DataFrame) -> DataFrame:
    """Return daily revenue per physical store, from all customers."""
    return aggregate_revenue(filter_store_orders(orders), "date", "store_id")


def hourly_revenue_store(orders: DataFrame) -> DataFrame:
    """Return revenue per day and hour across all physical stores, from all customers."""
    orders_with_hour = filter_by_channel(orders, online=False).withColumn(
        "hour", hour_of_day()
    )
    return aggregate_revenue(orders_with_hour, "date", "hour")


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Return member revenue and orders per day, site and hour."""
    orders_with_hour = member_orders(orders).withColumn("hour", hour_of_day())
    return aggregate_revenue_and_orders(orders_with_hour, *SITE_DAY_KEYS, "hour")
