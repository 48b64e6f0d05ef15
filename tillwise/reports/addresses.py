"""Member address history and revenue by home and shipping region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.money import safe_divide
from tillwise.metrics.revenue import get_home_addresses
from tillwise.operators.aggregates import (
    aggregate_revenue_and_orders,
    union_by_name,
    summed_order_measures,
)
from tillwise.operators.changes import is_upsert, last_changes, usable_changes
from tillwise.operators.filters import (
    drop_nulls,
    member_orders,
    filter_identified_member_orders,
)
from tillwise.operators.windows import cumulative_window, with_next, with_previous
from tillwise.runtime.scratch import materialize

TRACKED_COLUMNS = ["is_member", "gender", "city", "region"]


def member_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each member's status, gender and address.

    Updates that change no tracked column are ignored. A delete closes the current version
    without opening a new one.
    """
    valid_changes = usable_changes(changes, "member_id").select(
        "member_id",
        "changed_at",
        "change_id",
        F.when(is_upsert(), F.struct(*TRACKED_COLUMNS)).alias("profile"),
    )
    deduplicated = materialize(
        last_changes(valid_changes, ["member_id", "changed_at"]).drop("change_id")
    )
    lagged = with_previous(
        deduplicated, "member_id", "changed_at", F.col("profile"), "before"
    )
    profile_changes = materialize(
        lagged.filter(~F.col("profile").eqNullSafe(F.col("before"))).drop("before")
    )
    versions = with_next(
        profile_changes, "member_id", "changed_at", F.col("changed_at"), "valid_to"
    )
    return drop_nulls(versions, "profile").select(
        "member_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "profile.*",
        F.isnull("valid_to").alias("is_current"),
    )


def region_revenue_as_of(
    orders: DataFrame, members: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate monthly member revenue by the buyer's address as of the start of the order date.

    The address in ``members`` applies until a member's first change. The as-of join unions order
    days with each day's last change, then forward-fills the address for each member.
    """
    address = F.when(is_upsert() & F.col("is_member"), F.struct("city", "region"))
    address_changes = usable_changes(changes, "member_id").select(
        "member_id",
        F.date_add(F.to_date("changed_at"), 1).alias("date"),
        "changed_at",
        "change_id",
        F.struct(address.alias("address")).alias("edit"),
    )
    timeline = union_by_name(
        [
            aggregate_revenue_and_orders(
                filter_identified_member_orders(orders), "member_id", "date"
            ),
            last_changes(address_changes, ["member_id", "date"]).select(
                "member_id", "date", "edit"
            ),
        ]
    )
    changes_first_window = cumulative_window(["member_id"], "date", F.isnull("edit"))
    effective_change = F.last("edit", ignorenulls=True).over(changes_first_window)
    home_addresses = get_home_addresses(members).withColumn(
        "home", F.struct("city", "region")
    )
    fallback_condition = (F.col("member_id") == F.col("resident")) & F.isnull("edit")
    orders_with_address = (
        drop_nulls(timeline.withColumn("edit", effective_change), "orders")
        .join(home_addresses, fallback_condition, "left")
        .withColumn("address", F.coalesce("edit.address", "home"))
        .select("member_id", "date", "address.*", "revenue", "orders", "copies")
        .fillna({"copies": 1})
    )
    return (
        drop_nulls(orders_with_address, "city", "region")
        .groupBy(month_start(), "city", "region")
        .agg(
            *summed_order_measures(F.col("copies")),
            F.count_distinct("member_id").alias("members")
        )
    )


def region_flows(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate member orders by home and shipping region, with shares within each home region."""
    home_regions = drop_nulls(members, "member_id", "region").select(
        "member_id", F.col("region").alias("home_region")
    )
    shipping_totals = aggregate_revenue_and_orders(
        member_orders(orders), "member_id", "region"
    )
    home_region_orders = F.sum("orders").over(Window.partitionBy("home_region"))
    return (
        shipping_totals.join(home_regions.distinct(), "member_id")
        .groupBy("home_region", F.col("region").alias("shipping_region"))
        .agg(*summed_order_measures(), F.count("*").alias("members"))
        .withColumn("share", safe_divide("orders", home_region_orders))
    )
