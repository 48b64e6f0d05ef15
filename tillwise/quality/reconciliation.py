"""Reconcile order revenue against order lines and the revenue metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_store
from tillwise.functions.dates import is_valid_time
from tillwise.functions.money import TOTAL_TYPE, sum_or_zero
from tillwise.operators.aggregates import union_and_sum
from tillwise.operators.filters import all_not_null, drop_nulls


def order_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find order ids whose revenue differs from their line total, or that are missing from one table."""
    headers_df = drop_nulls(orders, "order_id").select(
        "order_id", F.lit(1).alias("order_rows"), "revenue"
    )
    details_df = drop_nulls(lines, "order_id").select(
        "order_id", F.lit(1).alias("line_rows"), "sales"
    )
    has_order = F.col("order_rows") > 0
    has_lines = F.col("line_rows") > 0
    difference = (F.col("revenue") - F.col("sales")).cast(TOTAL_TYPE)
    status = (
        F.when(~has_lines, "no_lines")
        .when(~has_order, "no_order")
        .when(difference != 0, "different")
    )
    comparison_df = union_and_sum([headers_df, details_df], ["order_id"]).select(
        "order_id",
        status.alias("status"),
        "order_rows",
        "line_rows",
        F.when(has_order, F.col("revenue")).alias("revenue"),
        F.when(has_lines, F.col("sales")).alias("sales"),
        difference.alias("difference"),
    )
    return drop_nulls(comparison_df, "status")


def metric_reconciliation(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Return source revenue, reported revenue and the ``gap`` between them, per day and revenue table.

    The tables differ because each drops orders with nulls in its grouping keys, and two of them
    count an order once per matching member profile. Their filters are duplicated here so that a
    single pass over the orders covers all seven.
    """
    is_member = F.col("is_member")
    order_filters = {
        "revenue_overview": all_not_null("website_name", "is_member"),
        "store_revenue": is_store() & all_not_null("source"),
        "source_revenue": F.when(is_store(), all_not_null("is_member")).otherwise(
            is_member & all_not_null("source")
        ),
        "hourly_revenue": is_member & all_not_null("website_name") & is_valid_time(),
        "region_shipping": is_member & all_not_null("city", "region"),
    }
    profile_filters = {
        "region_member": all_not_null("city", "region"),
        "member_revenue_info": all_not_null("member_id", "gender"),
    }
    daily_revenue_df = (
        drop_nulls(orders, "date")
        .groupBy("date", "member_id")
        .agg(
            sum_or_zero("revenue").alias("total_revenue"),
            sum_or_zero("revenue", is_member).alias("member_revenue"),
            *(
                sum_or_zero("revenue", condition).alias(name)
                for name, condition in order_filters.items()
            ),
        )
    )
    profile_counts_df = members.groupBy(F.col("member_id").alias("profile_id")).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in profile_filters.items()
        )
    )
    amount_columns = ["total_revenue", *order_filters, *profile_filters]
    return (
        daily_revenue_df.join(
            profile_counts_df,
            F.col("member_id").eqNullSafe(F.col("profile_id")),
            "left",
        )
        .withColumns(
            {name: F.col(name) * F.col("member_revenue") for name in profile_filters}
        )
        .groupBy("date")
        .agg(*(sum_or_zero(name).alias(name) for name in amount_columns))
        .unpivot(["date", "total_revenue"], None, "metric", "shown_revenue")
        .select("date", "metric", "total_revenue", "shown_revenue")
        .withColumn(
            "gap", (F.col("total_revenue") - F.col("shown_revenue")).cast(TOTAL_TYPE)
        )
    )
