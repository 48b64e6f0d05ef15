"""Aggregate ids into one sorted list per group, formatted as a string."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwise.functions.lists import SEPARATOR, format_list
from tillwise.runtime.session import get_shuffle_partitions

MAX_ID_RANGES = 256


def build_id_lists(
    counts_df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    count_columns: Mapping[str, str],
    sample_source_df: DataFrame | None = None,
) -> DataFrame:
    """Format each group's ids as an ascending list, repeating each id by its count.

    ``counts_df`` has one row per group and non-null id, and ``count_columns`` maps each output
    column to its count column. Id ranges are sorted and formatted in parallel, so a group's final
    aggregation concatenates at most `MAX_ID_RANGES` preformatted chunks. Pass ``sample_source_df``
    to sample the range boundaries from a DataFrame that is cheaper to read than ``counts_df``.
    """
    id_range = id_range_bucket(
        counts_df if sample_source_df is None else sample_source_df, id_column
    )
    is_string = isinstance(counts_df.schema[id_column].dataType, StringType)
    id_value = F.col(id_column)
    entry = (
        F.to_json(id_value.cast("variant")) if is_string else id_value.cast("string")
    )
    # Repartition first: raw rows are cheaper to shuffle than partially aggregated string lists.
    bucketed_df = counts_df.withColumn("_range", id_range).repartition(*keys, "_range")
    chunks_df = bucketed_df.groupBy(*keys, "_range").agg(
        *(
            F.concat_ws(
                SEPARATOR,
                _concat_in_order(id_column, _repeat_entry(entry, count_column)),
            ).alias(name)
            for name, count_column in count_columns.items()
        )
    )
    return chunks_df.groupBy(*keys).agg(
        *(
            format_list(_concat_in_order("_range", F.col(name))).alias(name)
            for name in count_columns
        )
    )


def id_range_bucket(df: DataFrame, id_column: str) -> Column:
    """Return an order-preserving bucket number for the id, using boundaries sampled from ``df``."""
    num_buckets = min(get_shuffle_partitions(df.sparkSession), MAX_ID_RANGES)
    hashed_df = df.filter(F.isnotnull(id_column)).select(
        id_column, F.xxhash64("*").alias("_draw")
    )
    boundaries = sorted(
        {row[0] for row in hashed_df.orderBy("_draw").take(num_buckets - 1)}
    )

    def build_binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        is_below = F.col(id_column) < boundaries[mid]
        return F.when(is_below, build_binary_search(low, mid)).otherwise(
            build_binary_search(mid + 1, high)
        )

    return build_binary_search(0, len(boundaries)).cast("long")


def _repeat_entry(entry: Column, count_column: str) -> Column:
    repeats = F.repeat(
        F.concat(F.lit(SEPARATOR), entry), (F.col(count_column) - 1).cast("int")
    )
    return F.when(F.col(count_column) > 0, F.concat(entry, repeats))


def _concat_in_order(sort_column: str, text: Column) -> Column:
    """Collect the non-empty strings into an array, in ascending order of ``sort_column``."""
    sortable_entry = F.when(text != "", F.struct(sort_column, text.alias("text")))
    return F.sort_array(F.collect_list(sortable_entry))["text"]
