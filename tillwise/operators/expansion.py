"""Row-generating operators: row repetition and date spines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.runtime.session import get_shuffle_partitions

CHUNK_ROWS = 10_000


def repeat_rows(
    df: DataFrame, times: str, index: str, chunk: int = CHUNK_ROWS
) -> DataFrame:
    """Repeat each row by the count in its ``times`` column, adding a zero-based ``index`` column.

    Large counts are split into chunks that are distributed across tasks.
    """
    count, chunk_start = F.col(times), F.col("_first")
    chunks = df.filter(count > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk)))
    )
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn(
            index,
            F.explode(F.sequence(chunk_start, F.least(chunk_start + chunk, count) - 1)),
        )
        .drop("_first")
    )


def build_date_spine(
    df: DataFrame, keys: Sequence[str] = (), until: Column | None = None
) -> DataFrame:
    """Generate one row per ``date`` from each group's first date to its last, or to ``until``."""
    date_ranges = df.groupBy(*keys).agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    dates = F.sequence("first", F.col("last") if until is None else until)
    return date_ranges.select(*keys, dates.alias("days")).select(
        *keys, F.explode("days").alias("date")
    )
