"""Revenue attribution by the buyer's traffic source or store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.channels import is_online, is_store
from tillwise.functions.dates import month_start
from tillwise.functions.money import sum_or_zero
from tillwise.operators.aggregates import summed_order_measures
from tillwise.operators.filters import filter_identified_member_orders

EARLY_DAYS = 90


def acquisition_source_value(orders: DataFrame) -> DataFrame:
    """Aggregate member counts, lifetime revenue and first-90-day revenue by first-order source."""
    # The isnull flags give nulls-last ordering on order ID and source within each day.
    sort_key = F.struct(
        F.isnull("order_id"), "order_id", is_online(), F.isnull("source"), "source"
    )
    order_days = (
        filter_identified_member_orders(orders)
        .groupBy("member_id", "date")
        .agg(
            F.min(sort_key).alias("first_order"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("first_date", F.min("date").over(Window.partitionBy("member_id")))
    )
    member_totals = order_days.groupBy("member_id").agg(
        F.min_by("first_order", "date").alias("first_order"),
        F.count("*").alias("order_days"),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("revenue", F.datediff("date", "first_date") < EARLY_DAYS).alias(
            "revenue_90d"
        ),
    )
    return member_totals.groupBy("first_order.is_online", "first_order.source").agg(
        F.count("*").alias("members"),
        F.count_if(F.col("order_days") > 1).alias("repeat_members"),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("revenue_90d").alias("revenue_90d"),
    )


def online_to_store(orders: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Attribute members' monthly store purchases to the source of their last online order.

    Purchases with no online order in the preceding ``lookback_days`` have a null source. The
    lookup uses a window over each member's order days to avoid a range join on the orders.
    """
    is_touchpoint = ~is_store() & F.col("source").isNotNull()
    order_days = (
        filter_identified_member_orders(orders)
        .groupBy("member_id", "date")
        .agg(
            F.max(F.when(is_touchpoint, F.struct("date", "order_id", "source"))).alias(
                "touch"
            ),
            F.some(is_store()).alias("in_store"),
            sum_or_zero("revenue", is_store()).alias("revenue"),
            F.count(F.when(is_store(), F.col("order_id"))).alias("orders"),
        )
    )
    member_window = Window.partitionBy("member_id").orderBy("date")
    preceding_window = member_window.rowsBetween(Window.unboundedPreceding, -1)
    source = F.when(
        F.datediff("date", "touch.date") <= lookback_days, F.col("touch.source")
    )
    return (
        order_days.withColumn(
            "touch", F.last("touch", ignorenulls=True).over(preceding_window)
        )
        .filter("in_store")
        .groupBy(month_start(), source.alias("source"))
        .agg(*summed_order_measures(), F.count_distinct("member_id").alias("members"))
    )
