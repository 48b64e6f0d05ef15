"""Window frames, and lag/lead for keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def cumulative_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window from the first row of each group through the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous_date(*keys: str) -> Column:
    """Return the date of the group's previous row. Expects one row per group and day."""
    return F.lag("date").over(Window.partitionBy(*keys).orderBy("date"))


def with_previous(
    df: DataFrame, key: str, time_column: str, value: Column, name: str
) -> DataFrame:
    """Add ``value`` from the key's previous row as ``name``. (key, time) pairs must be unique."""
    return _with_adjacent_value(df, key, time_column, value, name, forward=False)


def with_next(
    df: DataFrame, key: str, time_column: str, value: Column, name: str
) -> DataFrame:
    """Add ``value`` from the key's next row as ``name``. (key, time) pairs must be unique."""
    return _with_adjacent_value(df, key, time_column, value, name, forward=True)


def _with_adjacent_value(
    df: DataFrame, key: str, time_column: str, value: Column, name: str, forward: bool
) -> DataFrame:
    """Compute lag/lead within hourly buckets, falling back to the adjacent bucket's boundary row.

    The window over the whole key processes only one row per hour.
    """
    offset_fn, boundary_fn = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    hour = F.unix_date(F.to_date(time_column)) * 24 + F.hour(time_column)
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    bucketed_df = df.withColumns(
        {"_hour": hour, "_value": F.struct(value.alias("value"))}
    )
    boundaries_df = (
        bucketed_df.groupBy(key, "_hour")
        .agg(boundary_fn("_value", time_column).alias("_value"))
        .withColumn(
            "_far", offset_fn("_value").over(Window.partitionBy(key).orderBy("_hour"))
        )
        .drop("_value")
    )
    within_hour_value = offset_fn("_value").over(
        Window.partitionBy(key, "_hour").orderBy(time_column)
    )
    return (
        bucketed_df.withColumn("_near", within_hour_value)
        .join(boundaries_df, [key, "_hour"])
        .select(*df.columns, F.coalesce("_near", "_far")["value"].alias(name))
    )
