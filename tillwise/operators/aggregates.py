"""Grouped aggregations that follow the conventions of the published tables.

Rows with a null key are excluded, empty or all-null sums are 0, and duplicate rows are all
counted.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from tillwise.functions.money import sum_or_zero
from tillwise.operators.filters import drop_nulls


def group_by_non_null_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, excluding rows where any key is null."""
    return drop_nulls(df, *keys).groupBy(*keys)


def order_measures() -> list[Column]:
    """Return the ``revenue`` and ``orders`` aggregates; ``orders`` counts rows with an order id."""
    return [
        sum_or_zero("revenue").alias("revenue"),
        F.count("order_id").alias("orders"),
    ]


def summed_order_measures(weight: Column | None = None) -> list[Column]:
    """Sum pre-aggregated `order_measures`, optionally multiplying each row by ``weight``."""
    revenue = F.col("revenue")
    orders = F.col("orders")
    if weight is not None:
        revenue = revenue * weight
        orders = orders * weight
    return [sum_or_zero(revenue).alias("revenue"), F.sum(orders).alias("orders")]


def aggregate_revenue_and_orders(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate revenue and order count by ``keys``."""
    return group_by_non_null_keys(orders, *keys).agg(*order_measures())


def aggregate_revenue(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate revenue by ``keys``."""
    return group_by_non_null_keys(orders, *keys).agg(
        sum_or_zero("revenue").alias("revenue")
    )


def aggregate_line_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute exact ``sales``, distinct ``orders`` and distinct buyers, keeping null keys.

    Each line is grouped once by order and once by buyer, which spreads a hot key over all tasks.
    Sales are summed on the buyer rows, whereas two ``count_distinct`` calls would shuffle a third
    copy. No shuffle is needed if the lines are already partitioned by a subset of ``keys``.
    """
    by_buyer = F.col("by_buyer")
    return (
        lines.withColumn("by_buyer", F.explode(F.lit([False, True])))
        .groupBy(
            *keys,
            F.when(~by_buyer, F.col("order_id")).alias("order_id"),
            F.when(by_buyer, F.col("member_id")).alias("member_id"),
        )
        .agg(F.sum(F.when(by_buyer, F.col("sales"))).alias("sales"))
        .groupBy(*keys)
        .agg(
            sum_or_zero("sales").alias("sales"),
            F.count("order_id").alias("orders"),
            F.count("member_id").alias("buyers_count"),
        )
    )


def count_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``columns`` (all by default), with the occurrence count in ``copies``.

    Joining to the result and weighting by ``copies`` gives the same totals as joining to the
    duplicate rows, without a many-to-many row explosion on hot keys.
    """
    return df.groupBy(*(columns or df.columns)).agg(F.count("*").alias("copies"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames and sum every non-key column by ``keys``, defaulting missing values to 0.

    For inputs with different measures, this is a full outer join in a single shuffle.
    """
    df = union_by_name(dfs)
    measures = [field for field in df.schema if field.name not in keys]
    return df.groupBy(*keys).agg(
        *(_sum_or_zero(field).alias(field.name) for field in measures)
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, usable in any DataFrame."""
    return df.agg(aggregate).scalar()


def get_latest_date(df: DataFrame) -> Column:
    """Return the latest date in ``df``. Periods end on it, not today, so reruns are reproducible.

    It is collected eagerly, because a scan can only skip older files when filtering on a literal.
    """
    last_day = df.agg(F.max(F.unix_date("date"))).first()[0]
    return F.date_from_unix_date(F.lit(last_day).cast("int"))


def _sum_or_zero(field: StructField) -> Column:
    if isinstance(field.dataType, DecimalType):
        return sum_or_zero(field.name)
    return F.coalesce(F.sum(field.name), F.lit(0))
