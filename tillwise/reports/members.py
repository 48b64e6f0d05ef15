"""Member cohort, value and demographic reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start, calendar_months_between
from tillwise.functions.members import NEW_MEMBER_DAYS, days_since_registration
from tillwise.functions.money import TOTAL_TYPE, safe_divide, sum_or_zero
from tillwise.metrics.members import DEMOGRAPHICS, with_demographics
from tillwise.metrics.revenue import aggregate_member_days
from tillwise.operators.aggregates import (
    count_copies,
    order_measures,
    global_aggregate,
    aggregate_revenue,
    summed_order_measures,
)
from tillwise.operators.filters import drop_nulls, filter_identified_member_orders
from tillwise.operators.ranking import with_running_totals
from tillwise.operators.sizing import spread
from tillwise.operators.windows import cumulative_window
from tillwise.runtime.scratch import materialize

TOP_SCORE = 5


def demographic_cube(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Cube revenue, orders and distinct members by channel, gender, age and new-member status.

    ``rolled_up`` identifies each of the 16 grouping sets: its bits mark which dimensions, in that
    order, are rolled up. Each member is aggregated in one task, so no distinct count is needed.
    """
    dimensions = ["is_online", *DEMOGRAPHICS]
    row_count = orders.count()
    grouping_ids = list(range(2 ** len(dimensions)))
    grouping_cols = [
        F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name)).alias(name)
        for bit, name in enumerate(reversed(dimensions))
    ]
    daily = aggregate_member_days(spread(orders, row_count, "member_id", "date"))
    grouped = with_demographics(spread(daily, row_count, "member_id"), members).groupBy(
        "member_id", *dimensions
    )
    return (
        spread(
            grouped.agg(*summed_order_measures()),
            row_count * len(grouping_ids),
            "member_id",
        )
        .withColumn("rolled_up", F.explode(F.lit(grouping_ids)))
        .groupBy("member_id", "rolled_up", *grouping_cols)
        .agg(*summed_order_measures())
        .groupBy("rolled_up", *dimensions)
        .agg(*summed_order_measures(), F.count("member_id").alias("members"))
        .select("rolled_up", *dimensions, "revenue", "orders", "members")
    )


def cohort_retention(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each registration-month cohort."""
    cohorts = (
        drop_nulls(members, "member_id", "date")
        .groupBy("member_id")
        .agg(month_start(F.min("date")).alias("cohort"))
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    monthly = filter_identified_member_orders(orders).withColumn("month", month_start())
    cumulative = (
        F.sum("revenue")
        .over(cumulative_window(["cohort"], "months_since"))
        .cast(TOTAL_TYPE)
    )
    return (
        aggregate_revenue(monthly, "member_id", "month")
        .join(cohorts, "member_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy(
            "cohort", calendar_months_between("month", "cohort").alias("months_since")
        )
        .agg(
            F.count("*").alias("active_members"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .join(cohort_sizes, "cohort")
        .withColumn("retention", safe_divide("active_members", "cohort_size"))
        .select(
            "cohort",
            "months_since",
            "cohort_size",
            "active_members",
            "retention",
            "revenue",
        )
        .withColumn("cumulative_revenue", cumulative)
    )


def registration_conversion(
    orders: DataFrame, members: DataFrame, new_member_days: int = NEW_MEMBER_DAYS
) -> DataFrame:
    """Compute the funnel to first and repeat purchase, by registration month and site."""
    registrations = (
        drop_nulls(members, "member_id", "date", "website_name")
        .groupBy("member_id")
        .agg(
            F.min(F.struct(F.col("date").alias("register_date"), "website_name")).alias(
                "first"
            )
        )
        .select("member_id", "first.*")
    )
    order_days = (
        filter_identified_member_orders(orders).select("member_id", "date").distinct()
    )
    tenure_days = days_since_registration()
    member_funnels = (
        registrations.join(order_days, "member_id", "left")
        .groupBy("member_id", month_start("register_date"), "website_name")
        .agg(
            F.some(tenure_days < 0).alias("bought_before"),
            F.count_if(tenure_days.between(0, new_member_days)).alias("days_while_new"),
            F.min(F.when(tenure_days >= 0, tenure_days)).alias("days_to_first"),
        )
    )
    return member_funnels.groupBy("month", "website_name").agg(
        F.count("*").alias("members"),
        F.count_if("bought_before").alias("bought_before"),
        F.count_if(F.col("days_while_new") >= 1).alias("converted"),
        F.count_if(F.col("days_while_new") >= 2).alias("repeated"),
        F.count("days_to_first").alias("ever_converted"),
        F.avg("days_to_first").alias("mean_days_to_first"),
    )


def member_rfm(orders: DataFrame) -> DataFrame:
    """Score each buying member from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles based on the number of members ranked strictly lower, so ties get the
    same score. Only distinct values are ranked, yielding twelve exact thresholds that are applied
    to members without a join.
    """
    members = materialize(
        filter_identified_member_orders(orders)
        .groupBy("member_id")
        .agg(F.unix_date(F.max("date")).alias("last_day"), *order_measures())
    )
    measures = {"r_score": "last_day", "f_score": "orders", "m_score": "revenue"}
    histogram = count_copies(
        members.unpivot([], list(measures.values()), "measure", "value")
    )
    cumulative = with_running_totals(
        histogram, [F.asc("value")], {"members": F.col("copies")}, ["measure"]
    )
    thresholds = global_aggregate(
        cumulative,
        F.struct(*(_score_thresholds(name).alias(name) for name in measures.values())),
    )
    return members.withColumn("thresholds", thresholds).select(
        "member_id",
        (global_aggregate(members, F.max("last_day")) - F.col("last_day")).alias(
            "recency_days"
        ),
        "orders",
        "revenue",
        *(_score(measure).alias(name) for name, measure in measures.items()),
    )


def _score_thresholds(measure: str) -> Column:
    """Return an aggregate of the minimum value reaching each score above 1 (null if none does)."""
    lower_count = F.col("running_members") - F.col("copies")
    value = F.when(F.col("measure") == measure, F.col("value"))
    conditions = (
        lower_count * TOP_SCORE >= F.col("total_members") * step
        for step in range(1, TOP_SCORE)
    )
    return F.array(*(F.min(F.when(condition, value)) for condition in conditions))


def _score(measure: str) -> Column:
    thresholds_met = F.filter(
        F.col("thresholds")[measure], lambda threshold: F.col(measure) >= threshold
    )
    return F.size(thresholds_met) + 1
