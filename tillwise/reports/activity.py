"""Member activity, retention and churn reports.

Each member's history is reduced to distinct days or months before applying window functions, so a
loyalty card shared at checkout does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.channels import is_store
from tillwise.functions.dates import month_start
from tillwise.functions.lists import parse_list
from tillwise.functions.money import safe_divide, sum_or_zero
from tillwise.operators.aggregates import union_and_sum, count_copies, union_by_name
from tillwise.operators.expansion import build_date_spine
from tillwise.operators.filters import drop_nulls, filter_identified_member_orders
from tillwise.operators.histograms import with_cumulative_counts, quantile
from tillwise.operators.windows import previous_date, cumulative_window
from tillwise.runtime.scratch import materialize

CHANNELS = ["store", "online", "all"]


def monthly_active_members(daily_members: DataFrame) -> DataFrame:
    """Count distinct buyers, new members and new members who bought, per month and site.

    Uses the published ``daily_members`` table to avoid rescanning the orders.
    """
    keys = ["month", "website_name"]
    daily = daily_members.withColumn("month", month_start())
    member_events = union_by_name(
        daily.select(
            *keys,
            F.explode(parse_list(list_col)).alias("member"),
            F.lit(True).alias(flag),
        )
        for list_col, flag in (
            ("consumed_members", "bought"),
            ("registered_members", "registered"),
        )
    )
    counts = (
        member_events.groupBy(*keys, "member")
        .agg(F.max("bought").alias("bought"), F.max("registered").alias("registered"))
        .groupBy(*keys)
        .agg(
            F.count_if("bought").alias("active_members"),
            F.count_if("registered").alias("new_members"),
            F.count_if(F.col("bought") & F.col("registered")).alias(
                "new_active_members"
            ),
        )
    )
    month_end_counts = daily.groupBy(*keys).agg(
        F.max("member_count").alias("member_count")
    )
    monthly = union_and_sum([counts, month_end_counts], keys)
    return monthly.withColumn(
        "active_rate", safe_divide("active_members", "member_count")
    )


def rolling_active_members(
    orders: DataFrame, periods: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Return exact active member counts per day and channel for each trailing period, in days.

    A member is active from an order until the period expires or their next order starts a new
    interval. Each interval contributes +1 at its start and -1 at its end, so a running sum gives
    the count without exploding members into one row per day of the period.
    """
    names = {days: f"active_{days}d" for days in periods}
    order_channel = F.when(is_store(), "store").otherwise("online")
    order_days = (
        filter_identified_member_orders(orders)
        .select("member_id", "date", order_channel.alias("channel"))
        .distinct()
        .withColumn("channel", F.explode(F.array("channel", F.lit("all"))))
    )
    next_order_date = F.lead("date").over(
        Window.partitionBy("member_id", "channel").orderBy("date")
    )
    active_days = F.least(F.datediff(next_order_date, "date"), F.lit(max(periods)))
    intervals = materialize(
        count_copies(order_days.select("date", "channel", active_days.alias("reach")))
    )
    start_deltas = intervals.select(
        "date", "channel", *(F.col("copies").alias(n) for n in names.values())
    )
    end_deltas = [
        intervals.select(
            F.date_add("date", F.least("reach", F.lit(days))).alias("date"),
            "channel",
            (-F.col("copies")).alias(name),
        )
        for days, name in names.items()
    ]
    date_spine = build_date_spine(intervals).select(
        "date", F.explode(F.lit(CHANNELS)).alias("channel"), F.lit(1).alias("reported")
    )
    running_window = cumulative_window(["channel"], "date")
    return (
        union_and_sum([start_deltas, *end_deltas, date_spine], ["date", "channel"])
        .withColumns(
            {name: F.sum(name).over(running_window) for name in names.values()}
        )
        .filter(F.col("reported") > 0)
        .drop("reported")
    )


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Compute the exact distribution of days between a member's orders on each site, by month."""
    keys = ["month", "website_name"]
    site_orders = drop_nulls(filter_identified_member_orders(orders), "website_name")
    order_days = count_copies(
        site_orders, "member_id", "website_name", "date"
    ).withColumn(
        "since_last", F.datediff("date", previous_date("member_id", "website_name"))
    )
    interday_gap = F.struct(
        F.col("since_last").alias("gap"), F.lit(1).cast("long").alias("gaps")
    )
    same_day_gaps = F.struct(F.lit(0).alias("gap"), (F.col("copies") - 1).alias("gaps"))
    gap, gap_count = F.col("gap"), F.col("gaps")
    histogram = (
        order_days.select(
            month_start(),
            "website_name",
            F.inline(F.array(interday_gap, same_day_gaps)),
        )
        .filter(gap.isNotNull() & (gap_count > 0))
        .groupBy(*keys, "gap")
        .agg(F.sum(gap_count).alias("gaps"))
    )
    return (
        with_cumulative_counts(histogram, keys, "gap", "gaps")
        .groupBy(*keys)
        .agg(
            F.sum(gap_count).alias("gaps"),
            safe_divide(F.sum(gap * gap_count), F.sum(gap_count)).alias("mean_days"),
            quantile("gap", 25).alias("p25_days"),
            quantile("gap", 50).alias("median_days"),
            quantile("gap", 90).alias("p90_days"),
            F.sum(F.when(gap <= 30, gap_count).otherwise(0)).alias("within_30_days"),
        )
    )


def member_lifecycle(orders: DataFrame) -> DataFrame:
    """Count first-time, retained, reactivated and lapsed members per month."""
    member_months = filter_identified_member_orders(orders).select(
        "member_id", month_start().alias("date")
    )
    last_active = F.col("last_active")
    previous_month = F.add_months("date", -1)
    counts = materialize(
        member_months.distinct()
        .withColumn("last_active", previous_date("member_id"))
        .groupBy("date")
        .agg(
            F.count("*").alias("active"),
            F.count_if(last_active.isNull()).alias("first_time"),
            F.count_if(last_active == previous_month).alias("retained"),
            F.count_if(last_active < previous_month).alias("reactivated"),
        )
    )
    previous_counts = counts.select(
        F.add_months("date", 1).alias("date"), F.col("active").alias("before")
    )
    date_spine = build_date_spine(counts).select(
        month_start().alias("date"), F.lit(1).alias("reported")
    )
    return (
        union_and_sum([counts, previous_counts, date_spine], ["date"])
        .filter(F.col("reported") > 0)
        .select(*counts.columns, (F.col("before") - F.col("retained")).alias("lapsed"))
        .withColumnRenamed("date", "month")
    )


def member_channel_mix(orders: DataFrame) -> DataFrame:
    """Summarize members' year-over-year transitions between buying in stores, online or both."""
    member_years = (
        filter_identified_member_orders(orders)
        .groupBy("member_id", F.year("date").alias("year"))
        .agg(
            F.when(F.every(is_store()), "store")
            .when(F.some(is_store()), "both")
            .otherwise("online")
            .alias("mix"),
            sum_or_zero("revenue", is_store()).alias("store_revenue"),
            sum_or_zero("revenue", ~is_store()).alias("online_revenue"),
            F.count("order_id").alias("orders"),
        )
    )
    member_window = Window.partitionBy("member_id").orderBy("year")
    is_consecutive = F.lag("year").over(member_window) == F.col("year") - 1
    previous_mix = F.when(is_consecutive, F.lag("mix").over(member_window)).otherwise(
        "none"
    )
    return (
        member_years.withColumn("previous_mix", previous_mix)
        .groupBy("year", "previous_mix", "mix")
        .agg(
            F.count("*").alias("members"),
            sum_or_zero("store_revenue").alias("store_revenue"),
            sum_or_zero("online_revenue").alias("online_revenue"),
            F.sum("orders").alias("orders"),
        )
    )
