"""Exact ranks and running totals over tables too large to sort in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.windows import cumulative_window
from tillwise.runtime.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each amount, per ``within`` group.

    Rows are range-partitioned by the sort order. Each partition computes a local running total,
    then adds the total of the preceding partitions, found with a window over one row per partition.
    Range boundaries are sampled, so the data is materialized to give both passes the same
    partitions. Amounts must not be null, and ``order_by`` should have no ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumns(
            {"_group": F.struct(F.lit(True), *within), "_slice": F.spark_partition_id()}
        )
    )
    subtotals_df = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset_cols = []
    local_totals = {}
    running_totals = {}
    for name, amount in amounts.items():
        offset = F.sum(name).over(cumulative_window(["_group"], "_slice")) - F.col(name)
        group_total = F.sum(name).over(Window.partitionBy("_group"))
        offset_cols += [
            offset.alias(f"_before_{name}"),
            group_total.alias(f"total_{name}"),
        ]
        local_totals[f"_local_{name}"] = F.sum(amount).over(
            cumulative_window(["_group", "_slice"], *order_by)
        )
        running_totals[f"running_{name}"] = F.col(f"_before_{name}") + F.col(
            f"_local_{name}"
        )
    return (
        partitioned_df.withColumns(local_totals)
        .join(
            subtotals_df.select("_group", "_slice", *offset_cols), ["_group", "_slice"]
        )
        .withColumns(running_totals)
        .select(*df.columns, *running_totals, *(f"total_{name}" for name in amounts))
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's consecutive, 1-based ``rank`` and the ``total_rows`` of its group."""
    ranked_df = with_running_totals(df, order_by, {"rows": F.lit(1)}, within)
    return ranked_df.withColumnRenamed("running_rows", "rank")


def in_top_fraction(fraction: Fraction) -> Column:
    """Return whether a `with_rank` row is in the top ``fraction`` of its group, rounded down."""
    return (
        F.col("rank") * fraction.denominator <= F.col("total_rows") * fraction.numerator
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so skewed groups are reduced map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)
