"""Completeness, uniqueness and timeliness checks for the source tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_online
from tillwise.functions.dates import is_valid_time
from tillwise.functions.money import safe_divide, sum_or_zero
from tillwise.operators.aggregates import count_copies, global_aggregate, union_by_name
from tillwise.operators.filters import drop_nulls, member_orders
from tillwise.operators.histograms import with_cumulative_counts
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import DATE_TYPE, parse_date_columns


def dataset_profile(data: Dataset) -> DataFrame:
    """Return row and null counts for every column of the shared metric inputs."""
    inputs = {
        "orders": data.orders,
        "member_orders": member_orders(data.orders),
        "members": data.members,
        "purchases": data.purchases,
        "items": data.table("product_item"),
    }
    return union_by_name(_profile_table(name, df) for name, df in inputs.items())


def source_dates(data: Dataset) -> DataFrame:
    """Count rows per ``day``, and unparseable values, for each date column that the metrics use."""
    members = data.as_stored("member_info").filter(F.col("is_member"))
    date_sources = [
        ("order_record", "date", data.as_stored("order_record")),
        ("purchase_record", "date", data.as_stored("purchase_record")),
        ("member_info", "register_date", members),
        ("member_info", "birth_date", members),
    ]

    def count_by_day(table: str, column: str, df: DataFrame) -> DataFrame:
        value_counts_df = count_copies(df, column).withColumn("day", F.col(column))
        is_unparseable = F.isnotnull(column) & F.isnull("day")
        return (
            parse_date_columns(value_counts_df, {"day": DATE_TYPE})
            .groupBy(F.col("day").cast(DATE_TYPE).alias("day"))
            .agg(
                F.sum("copies").alias("row_count"),
                F.sum(F.when(is_unparseable, F.col("copies")).otherwise(0)).alias(
                    "unreadable_rows"
                ),
            )
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "*",
            )
        )

    return union_by_name(count_by_day(*source) for source in date_sources)


def source_audit(data: Dataset) -> DataFrame:
    """Count the rows that the metrics would silently drop or double-count, per table and check."""
    orders, lines, customers, catalog = (
        data.table(name, data.has_arrival(name))
        for name in ("order_record", "purchase_record", "member_info", "product_info")
    )
    date_checks = {"null_date": F.col("date").isNull()}
    order_checks = {
        "bad_time": ~is_valid_time(),
        "null_is_member": F.col("is_member").isNull(),
    }
    order_orphans = {
        "unknown_member": _count_orphans(
            member_orders(orders), "member_id", data.members
        )
    }
    line_orphans = {
        "unknown_order": _count_orphans(lines, "order_id", orders),
        "unknown_product": _count_orphans(lines, "product_id", catalog),
    }
    return union_by_name(
        [
            _audit_table(
                "order_record", orders, {**date_checks, **order_checks}, order_orphans
            ),
            _audit_table(
                "purchase_record", lines, date_checks, line_orphans, unique_id=False
            ),
            _audit_table("member_info", customers, {}, {}),
            _audit_table("product_info", catalog, {}, {}),
        ]
    )


def late_arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the row count, amount and cumulative share of rows per table, channel and delay in days.

    Use this to decide how long to wait for late data before treating a day's metrics as complete.
    """
    sources = {"order_record": (orders, "revenue"), "purchase_record": (lines, "sales")}
    delay = F.datediff(F.to_date("loaded_at"), "date").alias("delay_days")
    delays_df = union_by_name(
        drop_nulls(df, "date")
        .groupBy(F.lit(name).alias("table_name"), is_online(), delay)
        .agg(
            F.count("*").alias("row_count"), sum_or_zero(amount_column).alias("amount")
        )
        for name, (df, amount_column) in sources.items()
    )
    return with_cumulative_counts(
        delays_df, ["table_name", "is_online"], "delay_days", "row_count"
    ).select(
        *delays_df.columns,
        safe_divide("count_so_far", "count_in_all").alias("arrived_share")
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    null_counts = [
        F.count_if(F.col(column).isNull()).alias(column) for column in df.columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", df.columns, "column_name", "null_count")
        .select(F.lit(name).alias("dataset"), "column_name", "row_count", "null_count")
    )


def _audit_table(
    table: str,
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    orphan_counts: Mapping[str, Column],
    unique_id: bool = True,
) -> DataFrame:
    """Count failing rows and duplicates by aggregating on all columns, then by id, then globally."""
    row_id = F.col(df.columns[0])
    copies = F.col("copies")
    failure_conditions = {"null_id": row_id.isNull(), **failure_conditions}
    count_exprs = {
        "total_rows": copies,
        "repeated_row": copies - 1,
        **{
            name: F.when(condition, copies)
            for name, condition in failure_conditions.items()
        },
    }
    counts_df = count_copies(df).withColumns(count_exprs).select(row_id, *count_exprs)
    if unique_id:
        counts_df = counts_df.groupBy(row_id).agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        )
        duplicate_count = F.when(row_id.isNotNull(), F.col("total_rows") - 1)
        counts_df = counts_df.withColumn("repeated_id", duplicate_count)
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts_df.columns[1:]
    ]
    return (
        counts_df.agg(*sum_exprs)
        .withColumns(dict(orphan_counts))
        .unpivot("total_rows", None, "check_name", "failing_rows")
        .select(
            F.lit(table).alias("table_name"), "check_name", "failing_rows", "total_rows"
        )
    )


def _count_orphans(child_df: DataFrame, key: str, parent_df: DataFrame) -> Column:
    """Count rows whose non-null ``key`` is not in ``parent_df``, reducing both sides to distinct keys first."""
    key_counts_df = count_copies(drop_nulls(child_df, key), key)
    unmatched_df = key_counts_df.join(
        parent_df.select(key).distinct(), key, "left_anti"
    )
    return global_aggregate(unmatched_df, F.coalesce(F.sum("copies"), F.lit(0)))
