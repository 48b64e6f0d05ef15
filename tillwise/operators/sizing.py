"""Scale shuffle partition counts with data volume to bound the number of rows per task."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows for one task to aggregate or sort. Does not affect results.
ROWS_PER_TASK = 2_000_000
# A (date, channel) group above this multiple of ROWS_PER_TASK is too skewed for a single task.
CROWDED_TASKS = 4

DAY_KEYS = ["date", "is_online"]


def spread(rows: DataFrame, estimated_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, sized for downstream steps that process ``estimated_rows`` in total.

    Aggregations and windows that include the keys then need no further shuffle. Adaptive query
    execution cannot do this: it neither predicts row expansion nor exceeds the session's shuffle
    partition count.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(estimated_rows / ROWS_PER_TASK)), *keys
    )


@dataclass(frozen=True)
class Days:
    """Estimated row count of non-skewed days (``work``) and the skewed epoch days (``crowded``)."""

    work: int
    crowded: list[int]

    @classmethod
    def of(cls, rows: DataFrame, fanout: Column) -> "Days":
        """Estimate daily volume and skew. Each row must have a date and expands to ``fanout`` rows."""
        daily_volume_df = rows.groupBy(*DAY_KEYS).agg(F.sum(fanout).alias("work"))
        is_skewed = F.col("work") > CROWDED_TASKS * ROWS_PER_TASK
        non_skewed_row_count, skewed_days = daily_volume_df.agg(
            F.sum(F.when(~is_skewed, F.col("work"))),
            F.collect_set(F.when(is_skewed, F.unix_date("date"))),
        ).first()
        return cls(non_skewed_row_count or 0, skewed_days)

    @property
    def is_crowded(self) -> Column:
        return F.unix_date("date").isin(self.crowded)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Return the rows of non-skewed days, repartitioned by date and channel."""
        return spread(rows.filter(~self.is_crowded), self.work, *DAY_KEYS)

    def split(self, rows: DataFrame) -> list[DataFrame]:
        """Split rows into non-skewed days (see `gather`) and any skewed days, to aggregate separately."""
        return [
            self.gather(rows),
            *([rows.filter(self.is_crowded)] if self.crowded else []),
        ]
