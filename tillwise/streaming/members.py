"""Live tables of member profiles, order days and visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import combine_date_time
from tillwise.operators.aggregates import (
    order_measures,
    union_by_name,
    summed_order_measures,
)
from tillwise.operators.changes import apply_changes, last_changes, usable_changes
from tillwise.operators.filters import drop_nulls, filter_identified_member_orders
from tillwise.operators.windows import cumulative_window
from tillwise.runtime.scratch import materialize
from tillwise.sinks.base import build_schema
from tillwise.sinks.folder import DraftRelease, Release
from tillwise.sinks.merges import rewrite_partitions, upsert
from tillwise.sinks.partitioning import partition_by_date, partition_by_hash
from tillwise.streaming.live import PartitionLayout, LiveTable, TableSpec
from tillwise.streaming.recall import union_with_stored_rows

SETTLED_PROFILES = "settled_member_profiles"
PENDING_CHANGES = "pending_member_changes"
# Compact once there is more than one pending change per this many profiles. This is also the
# approximate amortized write amplification, in rows rewritten per change.
PROFILES_PER_PENDING_CHANGE = 8


def member_profiles(
    customers_df: DataFrame,
    changes_df: DataFrame,
    layout: PartitionLayout = PartitionLayout(),
) -> LiveTable:
    """Build a live table that applies a CDC stream to ``customers_df``; see `current_profiles`.

    Spark's state store holds each member's latest change, including deletes, so an out-of-order
    update cannot overwrite a newer one or restore a deleted member. Changes are spread across all
    partitions, so batches only append them until enough accumulate to compact into the profiles.
    """
    latest_changes_df = last_changes(
        usable_changes(changes_df, "member_id"), ["member_id"]
    )
    partition_by = partition_by_hash("member_id", layout.buckets)
    base_table = TableSpec(
        SETTLED_PROFILES, customers_df.schema, partition_by, initial=customers_df
    )
    remaining_capacity_key = f"{PENDING_CHANGES}/room"

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        if remaining_capacity_key not in draft.marks:
            draft.marks[remaining_capacity_key] = (
                draft.base.read(base_table.name).count() // PROFILES_PER_PENDING_CHANGE
            )
        draft.marks[remaining_capacity_key] -= batch_df.count()
        if draft.marks[remaining_capacity_key] >= 0:
            draft.append(PENDING_CHANGES, batch_df)
        else:
            profiles_df = apply_changes(
                current_profiles(draft.base), batch_df, "member_id"
            )
            draft.put(base_table.name, profiles_df)
            draft.define(PENDING_CHANGES, batch_df.schema)
            del draft.marks[remaining_capacity_key]

    pending_table = TableSpec(PENDING_CHANGES, latest_changes_df.schema)
    return LiveTable(
        base_table, latest_changes_df, merge_batch, [pending_table], current_profiles
    )


def current_profiles(release: Release) -> DataFrame:
    """Return the profiles stored by the `member_profiles` job, with pending changes applied."""
    pending_df = last_changes(release.read(PENDING_CHANGES), ["member_id"])
    return apply_changes(release.read(SETTLED_PROFILES), pending_df, "member_id")


def member_order_days(
    orders_df: DataFrame, layout: PartitionLayout = PartitionLayout()
) -> LiveTable:
    """Build a live table of member order dates, each with the previous date and the gap in days.

    Spark's state store holds each member's order dates, at most one entry per calendar day. A
    batch can therefore find adjacent dates without reading the table. It reads only the partitions
    of its own dates and of the next order dates, whose ``previous_date`` a late order corrects.
    """
    keys = ["member_id", "date"]
    member_orders_df = filter_identified_member_orders(orders_df).select(
        *keys, "order_id"
    )
    order_history_df = member_orders_df.groupBy("member_id").agg(
        F.collect_set("date").alias("days")
    )
    schema = build_schema(
        member_orders_df, keys, "orders bigint, previous_date date, interval_days int"
    )
    table = TableSpec(
        "member_order_days", schema, partition_by_date("date", layout.grain)
    )

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        daily_orders_df = (
            drop_nulls(batch_df, "date")
            .groupBy(*keys)
            .agg(F.count("order_id").alias("orders"))
        )
        date = F.col("date")
        previous_date = F.array_max(F.filter("days", lambda day: day < date))
        next_date = F.array_min(F.filter("days", lambda day: day > date))
        current_row = F.struct(date, "orders", previous_date.alias("previous_date"))
        zero_orders = F.lit(0).alias("orders")
        next_row_update = F.struct(
            next_date.alias("date"), zero_orders, date.alias("previous_date")
        )
        with_history_df = daily_orders_df.join(
            drop_nulls(batch_df, "days").select("member_id", "days"), "member_id"
        )
        updates_df = materialize(
            drop_nulls(
                with_history_df.select(
                    "member_id", F.inline(F.array(current_row, next_row_update))
                ),
                "date",
            )
        )

        def apply_updates(stored_df: DataFrame) -> DataFrame:
            return (
                union_by_name([stored_df, updates_df])
                .groupBy(*keys)
                .agg(
                    F.sum("orders").alias("orders"),
                    F.max("previous_date").alias("previous_date"),
                )
                .withColumn("interval_days", F.datediff("date", "previous_date"))
            )

        rewrite_partitions(
            draft,
            table.name,
            draft.base.partitions_of(table.name, updates_df),
            apply_updates,
        )

    return LiveTable(
        table, union_by_name([member_orders_df, order_history_df]), merge_batch
    )


def member_visits(
    orders_df: DataFrame,
    layout: PartitionLayout = PartitionLayout(),
    gap_minutes: int = 30,
) -> LiveTable:
    """Build a live table of visits by sessionizing member orders at most ``gap_minutes`` apart.

    Spark's session windows would need a watermark or a full rewrite per batch. Instead, new orders
    and stored visits are merged as intervals, so a late order can extend a visit or merge two.
    Orders are pre-aggregated into fixed ``gap_minutes`` buckets, so a member's row count is bounded
    by the time range rather than the order volume. Only partitions near the batch's dates are
    read, with a lookback equal to the longest visit so far.
    """
    keys = ["member_id", "visit_start"]
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    member_orders_df = drop_nulls(
        filter_identified_member_orders(orders_df).withColumn(
            "moment", combine_date_time()
        ),
        "moment",
    )
    member_orders_df = member_orders_df.select(
        "member_id", "date", "moment", "order_id", "revenue"
    )
    schema = build_schema(
        member_orders_df,
        ["member_id"],
        "visit_start timestamp_ntz, visit_end timestamp_ntz, revenue decimal(28,2), orders bigint",
    )
    table = TableSpec(
        "member_visits", schema, partition_by_date("visit_start", layout.grain)
    )
    max_visit_days_key = f"{table.name}/longest_days"

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        time_bucket = F.floor(
            (F.hour("moment") * 60 + F.minute("moment")) / gap_minutes
        )
        new_intervals_df = batch_df.groupBy(
            "member_id", "date", time_bucket.alias("slot")
        ).agg(
            F.min("moment").alias("visit_start"),
            F.max("moment").alias("visit_end"),
            *order_measures(),
        )
        lookback_days = draft.marks.get(max_visit_days_key, 0)
        start_date = F.date_sub(F.to_date(F.col("moment") - gap), lookback_days)
        candidate_dates = F.explode(
            F.sequence(start_date, F.to_date(F.col("moment") + gap))
        )
        partitions = draft.base.partitions_of(
            table.name, batch_df.select(candidate_dates.alias("visit_start"))
        )
        stored_df = draft.base.read(table.name, partitions)
        intervals_df = union_with_stored_rows(
            new_intervals_df, stored_df, ["member_id"], reach=batch_df
        )
        changed_intervals_df = materialize(
            _get_changed_visit_intervals(intervals_df, gap)
        )
        visits_df = changed_intervals_df.groupBy(
            "member_id", F.col("visit").alias("visit_start")
        ).agg(F.max("visit_end").alias("visit_end"), *summed_order_measures())
        upsert(draft, table.name, visits_df, keys, outdated=changed_intervals_df)
        max_visit_days = changed_intervals_df.agg(
            F.max(F.datediff("visit_end", "visit"))
        ).first()[0]
        draft.marks[max_visit_days_key] = max(lookback_days, max_visit_days or 0)

    return LiveTable(table, member_orders_df, merge_batch)


def _get_changed_visit_intervals(intervals_df: DataFrame, gap: Column) -> DataFrame:
    """Return all intervals of visits that contain a new interval, with the visit start in ``visit``."""
    sort_columns = ["visit_start", "is_new"]
    member_window = Window.partitionBy("member_id").orderBy(*sort_columns)
    previous_end = F.max("visit_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = F.col("visit_start") <= previous_end + gap
    return (
        intervals_df.withColumn(
            "opening", F.when(is_same_visit, None).otherwise(F.col("visit_start"))
        )
        .withColumn(
            "visit",
            F.max("opening").over(cumulative_window(["member_id"], *sort_columns)),
        )
        .withColumn(
            "is_changed", F.max("is_new").over(Window.partitionBy("member_id", "visit"))
        )
        .filter("is_changed")
        .select("member_id", "visit", "visit_start", "visit_end", "revenue", "orders")
    )
