"""Live revenue tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import amount_or_zero
from tillwise.metrics import revenue
from tillwise.metrics.revenue import SITE_DAY_KEYS
from tillwise.operators.aggregates import union_by_name
from tillwise.operators.filters import drop_nulls
from tillwise.runtime.scratch import materialize
from tillwise.sinks.base import build_schema
from tillwise.sinks.folder import DraftRelease
from tillwise.sinks.merges import merge_increments, upsert
from tillwise.sinks.partitioning import partition_by_date
from tillwise.streaming.live import PartitionLayout, LiveTable, TableSpec
from tillwise.streaming.recall import union_with_stored_rows


def revenue_overview(orders_df: DataFrame, members_df: DataFrame) -> LiveTable:
    """Build the live revenue overview from streams of orders and member registrations.

    A late registration increases the member count of all later days, so the cumulative count is
    recomputed from the stored table, which has one row per day and site.
    """
    totals_df = revenue.aggregate_site_days(orders_df, members_df)
    table = TableSpec(
        "revenue_overview",
        build_schema(totals_df, totals_df.columns, "member_count bigint"),
    )

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        unchanged_df = draft.base.read(table.name).join(
            batch_df, SITE_DAY_KEYS, "left_anti"
        )
        draft.put(
            table.name,
            revenue.with_member_count(union_by_name([unchanged_df, batch_df])),
        )

    return LiveTable(table, totals_df, merge_batch)


def hourly_revenue(
    orders_df: DataFrame, layout: PartitionLayout = PartitionLayout()
) -> LiveTable:
    """Build a live table of member revenue and orders per day, site and hour.

    A late order updates the hour in which it was placed.
    """
    totals_df = revenue.hourly_revenue(orders_df)
    table = TableSpec(
        "hourly_revenue", totals_df.schema, partition_by_date("date", layout.grain)
    )

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        upsert(draft, table.name, batch_df, [*SITE_DAY_KEYS, "hour"])

    return LiveTable(table, totals_df, merge_batch)


def store_revenue(
    orders_df: DataFrame, layout: PartitionLayout = PartitionLayout()
) -> LiveTable:
    """Build a live table of daily store revenue, deduplicating orders to their last loaded version.

    A newer version contributes only its delta from the previously counted one. Rows with a null
    order ID cannot be deduplicated, so each counts as a separate order. ``orders_df`` must include
    ``loaded_at``.
    """
    keys = ["date", "store_id"]
    order_keys = ["date", "store_id", "order_id"]
    order_versions_df = revenue.filter_store_orders(orders_df).select(
        *order_keys, F.struct("loaded_at", "revenue").alias("version")
    )
    measures_ddl = "revenue decimal(28,2), orders bigint, resent_rows bigint"
    table = TableSpec(
        "store_revenue",
        build_schema(order_versions_df, keys, measures_ddl),
        partition_by_date("date", layout.grain),
    )
    state_table = TableSpec(
        "store_order_versions", order_versions_df.schema, table.partition_by
    )

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        partitions = draft.base.partitions_of(table.name, batch_df)
        stored_df = draft.base.read(state_table.name, partitions)
        latest_versions_df = materialize(
            union_with_stored_rows(
                drop_nulls(batch_df, "order_id"), stored_df, order_keys
            )
            .groupBy(*order_keys)
            .agg(
                F.max("version").alias("version"),
                F.max(F.when(~F.col("is_new"), F.col("version"))).alias("counted"),
                F.count_if("is_new").alias("arrived"),
            )
        )
        is_new_order = F.isnull("counted").cast("long")
        keyed_deltas_df = latest_versions_df.select(
            *keys,
            (
                amount_or_zero("version.revenue") - amount_or_zero("counted.revenue")
            ).alias("revenue"),
            is_new_order.alias("orders"),
            (F.col("arrived") - is_new_order).alias("resent_rows"),
        )
        null_key_deltas_df = batch_df.filter(F.isnull("order_id")).select(
            *keys, "version.revenue", F.lit(1).alias("orders")
        )
        merge_increments(
            draft,
            table.name,
            partitions,
            union_by_name([keyed_deltas_df, null_key_deltas_df]),
            keys,
        )
        new_versions_df = latest_versions_df.filter(
            ~F.col("version").eqNullSafe(F.col("counted"))
        )
        draft.append(
            state_table.name, new_versions_df.select(*order_versions_df.columns)
        )

    return LiveTable(table, order_versions_df, merge_batch, [state_table])
