"""Exact quantiles computed from value counts, without collecting the raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.windows import cumulative_window


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the inclusive cumulative count ``count_so_far`` and the group total ``count_in_all``."""
    return histogram.withColumns(
        {
            "count_so_far": F.sum(count_col).over(cumulative_window(keys, value_col)),
            "count_in_all": F.sum(count_col).over(Window.partitionBy(*keys)),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of `with_cumulative_counts`."""
    meets_threshold = F.col("count_so_far") * 100 >= F.col("count_in_all") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))
