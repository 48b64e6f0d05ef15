"""Combine a micro-batch with the stored rows that share its keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.aggregates import union_by_name
from tillwise.runtime.scratch import materialize


def union_with_stored_rows(
    batch_df: DataFrame,
    stored_df: DataFrame,
    join_keys: Sequence[str],
    reach: DataFrame | None = None,
) -> DataFrame:
    """Union the batch, flagged ``is_new``, with the stored rows that match on ``join_keys``.

    Key values come from ``reach`` if given, otherwise from the batch. They are materialized so that
    Spark knows their size. It can then broadcast a small key set and scan the stored rows without
    a shuffle, or split skewed partitions when the key set is too large to broadcast.
    """
    lookup_keys_df = materialize(
        (batch_df if reach is None else reach).select(*join_keys).distinct()
    )
    matched_df = stored_df.join(lookup_keys_df, list(join_keys), "left_semi")
    return union_by_name(
        [
            batch_df.withColumn("is_new", F.lit(True)),
            matched_df.withColumn("is_new", F.lit(False)),
        ]
    )
