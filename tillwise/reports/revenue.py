"""Revenue reports by time period and store.

Each report first aggregates orders to one row per day or month and site or store, so window
partition sizes depend on the date range rather than the order volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.channels import is_store
from tillwise.functions.dates import hour_of_day, month_start
from tillwise.functions.money import (
    TOTAL_TYPE,
    amount_or_zero,
    safe_divide,
    share_of_total,
    sum_or_zero,
)
from tillwise.metrics.revenue import filter_store_orders, store_revenue
from tillwise.operators.aggregates import (
    get_latest_date,
    order_measures,
    aggregate_revenue,
    summed_order_measures,
)
from tillwise.operators.expansion import build_date_spine
from tillwise.operators.filters import drop_nulls
from tillwise.operators.windows import cumulative_window
from tillwise.runtime.scratch import materialize

# 52 weeks, so that a day is compared with the same weekday.
YEAR_AGO_DAYS = 364


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up revenue, orders and distinct buyers per site-month to month, year and grand total."""
    is_member = F.col("is_member")
    keys = ["year", "month", "website_name"]
    buyer_totals = (
        drop_nulls(orders, "date", "website_name", "is_member")
        .withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy(*keys, F.when(is_member, F.col("member_id")).alias("buyer"))
        .agg(
            *order_measures(), sum_or_zero("revenue", is_member).alias("member_revenue")
        )
    )
    level = F.get(
        F.lit(["site", "month", "year", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        buyer_totals.rollup(*keys)
        .agg(
            level.alias("level"),
            *summed_order_measures(),
            sum_or_zero("member_revenue").alias("member_revenue"),
            F.count_distinct("buyer").alias("buyers"),
        )
        .select("level", *keys, "revenue", "member_revenue", "orders", "buyers")
        .withColumn("average_order", safe_divide("revenue", "orders"))
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue since each site's first order, with rolling totals and YoY growth."""
    daily = materialize(aggregate_revenue(orders, "website_name", "date"))
    date_spine = build_date_spine(daily, ["website_name"], until=get_latest_date(daily))
    series = date_spine.join(daily, date_spine.columns, "left").withColumn(
        "revenue", amount_or_zero("revenue")
    )
    site_window = Window.partitionBy("website_name").orderBy("date")
    windows = {
        "revenue_7d": site_window.rowsBetween(-6, 0),
        "revenue_28d": site_window.rowsBetween(-27, 0),
        "month_to_date": cumulative_window(["website_name", "month"], "date"),
    }
    year_ago = F.col("revenue_year_ago")
    return (
        series.withColumn("month", month_start())
        .select(
            *series.columns,
            *(
                F.sum("revenue").over(window).cast(TOTAL_TYPE).alias(name)
                for name, window in windows.items()
            ),
            F.lag("revenue", YEAR_AGO_DAYS).over(site_window).alias("revenue_year_ago"),
        )
        .withColumn("growth", share_of_total(F.col("revenue") - year_ago, year_ago))
    )


def store_ranking(orders: DataFrame) -> DataFrame:
    """Rank stores by monthly revenue, with their revenue share and previous month's rank."""
    monthly = aggregate_revenue(
        filter_store_orders(orders).withColumn("month", month_start()),
        "month",
        "store_id",
    )
    month_window = Window.partitionBy("month")
    store_window = Window.partitionBy("store_id").orderBy("month")
    is_consecutive = F.lag("month").over(store_window) == F.add_months("month", -1)
    return monthly.withColumns(
        {
            "rank": F.rank().over(month_window.orderBy(F.desc("revenue"))),
            "share": share_of_total("revenue", F.sum("revenue").over(month_window)),
        }
    ).withColumns(
        {
            "previous_revenue": F.when(
                is_consecutive, F.lag("revenue").over(store_window)
            ),
            "previous_rank": F.when(is_consecutive, F.lag("rank").over(store_window)),
        }
    )


def weekday_hour_profile(orders: DataFrame) -> DataFrame:
    """Aggregate store and online revenue and orders for each of the week's 168 hours.

    Monday is weekday 1. The average covers every occurrence of the weekday in the data's date
    range, including days without orders.
    """
    valid_orders = drop_nulls(orders.withColumn("hour", hour_of_day()), "date", "hour")
    hourly = materialize(
        valid_orders.groupBy("date", "hour", is_store().alias("in_store")).agg(
            *order_measures()
        )
    )
    weekday = (F.weekday("date") + 1).alias("weekday")
    weekday_counts = (
        build_date_spine(hourly)
        .groupBy(weekday)
        .agg(F.count("*").cast("int").alias("days"))
    )
    hour_spine = orders.sparkSession.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    in_store = F.col("in_store")
    return (
        hour_spine.join(
            hourly.withColumn("weekday", weekday), ["weekday", "hour"], "left"
        )
        .groupBy("weekday", "hour")
        .agg(
            sum_or_zero("revenue", in_store).alias("store_revenue"),
            sum_or_zero("revenue", ~in_store).alias("online_revenue"),
            F.sum(F.when(in_store, F.col("orders")).otherwise(0)).alias("store_orders"),
            F.sum(F.when(~in_store, F.col("orders")).otherwise(0)).alias(
                "online_orders"
            ),
        )
        .join(weekday_counts, "weekday", "left")
        .fillna({"days": 0})
        .withColumn(
            "average_revenue",
            safe_divide(F.col("store_revenue") + F.col("online_revenue"), "days"),
        )
    )


def store_revenue_anomalies(
    orders: DataFrame, days: int = 28, z_threshold: float = 3
) -> DataFrame:
    """Flag daily store revenue more than ``z_threshold`` standard deviations from its baseline.

    The baseline is the mean of the preceding ``days`` days. Missing days count as 0, since the
    most common anomaly is a point-of-sale terminal that has stopped reporting.
    """
    daily = materialize(store_revenue(orders))
    series = (
        build_date_spine(daily, ["store_id"])
        .join(daily, ["store_id", "date"], "left")
        .withColumns(
            {
                "has_orders": F.col("revenue").isNotNull(),
                "revenue": amount_or_zero("revenue"),
            }
        )
    )
    baseline_window = (
        Window.partitionBy("store_id").orderBy("date").rowsBetween(-days, -1)
    )
    # Use decimal arithmetic so the deviation is exactly 0 when revenue equals a constant baseline.
    deviation = safe_divide(
        F.col("revenue") * days - F.col("recent_revenue"), F.lit(days)
    )
    threshold = F.col("spread") * z_threshold
    flag = (
        F.when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("normal")
    )
    return (
        series.withColumns(
            {
                "recent_days": F.count("*").over(baseline_window),
                "recent_revenue": F.sum("revenue").over(baseline_window),
                "spread": F.stddev_samp("revenue").over(baseline_window),
            }
        )
        .filter(F.col("recent_days") == days)
        .withColumns(
            {"baseline": safe_divide("recent_revenue", F.lit(days)), "flag": flag}
        )
        .select(
            "store_id", "date", "revenue", "baseline", "spread", "flag", "has_orders"
        )
    )
