"""Match order lines to orders within an ingestion-time window.

A stream-stream join would produce every line-order pair for a hot order ID, and would emit an
unmatched line only after later data advanced the watermark. Instead, a line is counted as
unmatched immediately and reclassified when its order arrives. Matches are counted with a
sweep-line algorithm, without generating the pairs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.money import sum_or_zero
from tillwise.operators.aggregates import union_and_sum, union_by_name
from tillwise.operators.filters import drop_nulls
from tillwise.operators.windows import cumulative_window
from tillwise.runtime.scratch import materialize
from tillwise.sinks.folder import DraftRelease
from tillwise.sinks.merges import rewrite_partitions
from tillwise.sinks.partitioning import partition_by_date
from tillwise.streaming.live import PartitionLayout, LiveTable, TableSpec
from tillwise.streaming.recall import union_with_stored_rows

_GROUP_KEYS = ["date", "matched", "source"]
_MEASURES = ["lines", "sales"]
# The sweep is partitioned by order ID, load date and line date.
_TIMELINE_KEYS = ["order_id", "loaded_on", "date"]
# On timestamp ties, windows open before a line and close after it, so both bounds are inclusive.
_OPENS, _LINE, _CLOSES = -1, 0, 1


def source_sales(
    orders_df: DataFrame,
    lines_df: DataFrame,
    layout: PartitionLayout = PartitionLayout(),
    window_hours: int = 24,
) -> LiveTable:
    """Build a live table of line counts and sales per day and order source, plus unmatched lines.

    A line is counted once for each order row with the same ID loaded within ``window_hours`` of
    it. Both streams require ``loaded_at``, and their rows may arrive in any order.
    """
    arrivals_df = union_by_name(
        [
            drop_nulls(orders_df, "order_id").select("order_id", "loaded_at", "source"),
            drop_nulls(lines_df, "date").select(
                "order_id", "loaded_at", "date", "sales"
            ),
        ]
    )
    schema_ddl = (
        "date date, matched boolean, source string, lines bigint, sales decimal(28,2)"
    )
    table = TableSpec(
        "source_sales",
        StructType.fromDDL(schema_ddl),
        partition_by_date("date", layout.grain),
    )
    state_table = TableSpec(
        "matched_arrivals",
        _count_duplicate_arrivals(arrivals_df).schema,
        partition_by_date("loaded_on", layout.grain),
    )
    # A new order affects lines up to one window away, and the orders those lines already match
    # can be one window further.
    context_days = 2 * math.ceil(window_hours / 24)

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        arrival_counts_df = materialize(_count_duplicate_arrivals(batch_df))
        keyed_df = drop_nulls(arrival_counts_df, "order_id")
        lookup_keys_df = _explode_to_nearby_days(keyed_df, context_days)
        stored_df = draft.base.read(
            state_table.name, draft.base.partitions_of(state_table.name, lookup_keys_df)
        )
        events_df = materialize(
            union_with_stored_rows(
                keyed_df, stored_df, ["order_id", "loaded_on"], lookup_keys_df
            )
        )
        null_key_deltas_df = arrival_counts_df.filter(F.isnull("order_id")).select(
            "date",
            F.lit(False).alias("matched"),
            F.col("copies").alias("lines"),
            "sales",
        )
        deltas_df = materialize(
            union_and_sum(
                [_compute_deltas(events_df, window_hours), null_key_deltas_df],
                _GROUP_KEYS,
            )
        )
        rewrite_partitions(
            draft,
            table.name,
            draft.base.partitions_of(table.name, deltas_df),
            lambda df: union_and_sum([df, deltas_df], _GROUP_KEYS).filter(
                F.col("lines") > 0
            ),
        )
        draft.append(state_table.name, keyed_df)

    return LiveTable(table, arrivals_df, merge_batch, [state_table])


def _count_duplicate_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Group duplicate arrivals, counting ``copies`` and summing sales. Only lines have a ``date``."""
    loaded_on = F.to_date("loaded_at").alias("loaded_on")
    return arrivals_df.groupBy(
        "order_id", loaded_on, "loaded_at", "source", "date"
    ).agg(F.count("*").alias("copies"), sum_or_zero("sales").alias("sales"))


def _explode_to_nearby_days(df: DataFrame, days: int) -> DataFrame:
    date_range = F.sequence(
        F.date_sub("loaded_on", days), F.date_add("loaded_on", days)
    )
    return df.withColumn("loaded_on", F.explode(date_range))


def _build_event_timeline(events_df: DataFrame, window_hours: int) -> DataFrame:
    """Return each timeline's lines and the open and close events of its orders' match windows."""
    lines_df = drop_nulls(events_df, "date").withColumns(
        {"step": F.lit(_LINE), "lines": F.col("copies")}
    )
    orders_df = events_df.filter(F.isnull("date")).drop("date", "sales")
    boundary_time = F.col("loaded_at") + F.make_dt_interval(
        hours=F.col("step") * window_hours
    )
    boundaries_df = (
        _explode_to_nearby_days(orders_df, math.ceil(window_hours / 24))
        .join(lines_df.select(*_TIMELINE_KEYS).distinct(), ["order_id", "loaded_on"])
        .withColumn("step", F.explode(F.lit([_OPENS, _CLOSES])))
        .withColumn("loaded_at", boundary_time)
    )
    return union_by_name([lines_df, boundaries_df])


def _compute_deltas(events_df: DataFrame, window_hours: int) -> DataFrame:
    """Compute the signed deltas that new events contribute to the result.

    An order's matches are the running line total when its window closes minus the total when it
    opens. A line is unmatched if no window is open at its load time.
    """
    is_new = F.col("is_new")
    is_line = F.col("step") == _LINE
    signed_orders = F.col("step") * F.col("copies")
    sweep_window = cumulative_window(_TIMELINE_KEYS, "loaded_at", "step")
    running_totals = {}
    for name, value in {
        "orders": signed_orders,
        **{m: F.col(m) for m in _MEASURES},
    }.items():
        running_totals[f"all_{name}"] = F.sum(value).over(sweep_window)
        running_totals[f"new_{name}"] = F.sum(F.when(is_new, value).otherwise(0)).over(
            sweep_window
        )
    is_unmatched = F.col("all_orders") == 0
    was_unmatched = ~is_new & (F.col("all_orders") == F.col("new_orders"))

    def compute_delta(measure: str) -> Column:
        unmatched_delta = F.col(measure) * (
            is_unmatched.cast("int") - was_unmatched.cast("int")
        )
        uncounted_total = F.when(is_new, F.col(f"all_{measure}")).otherwise(
            F.col(f"new_{measure}")
        )
        return (
            F.when(is_line, unmatched_delta)
            .otherwise(signed_orders * uncounted_total)
            .alias(measure)
        )

    timeline_df = _build_event_timeline(events_df, window_hours).withColumns(
        running_totals
    )
    return timeline_df.select(
        "date", (~is_line).alias("matched"), "source", *map(compute_delta, _MEASURES)
    )
