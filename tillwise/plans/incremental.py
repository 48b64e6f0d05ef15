"""Update stored tables incrementally between full refreshes, processing only what changed."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import ConfigurationError
from tillwise.functions.dates import loaded_before
from tillwise.metrics import products, revenue
from tillwise.operators.aggregates import union_and_sum, union_by_name
from tillwise.operators.changes import apply_changes, change_order, is_upsert
from tillwise.operators.filters import drop_nulls
from tillwise.plans.coverage import Period
from tillwise.plans.refresh import item_table_name
from tillwise.quality.corrections import get_effective_order_changes
from tillwise.runtime.scratch import materialize, scratch_scope
from tillwise.sinks.base import build_schema
from tillwise.sinks.folder import DraftRelease, FolderSink
from tillwise.sinks.merges import rewrite_partitions
from tillwise.sinks.partitioning import partition_by_date

OVERVIEW_TABLE = "revenue_overview"
ORDERS_TABLE = "current_orders"
APPLIED_CHANGES_TABLE = "applied_order_changes"

_BATCH_MARKER_PREFIX = f"{OVERVIEW_TABLE}/batch/"
_CHANGE_ORDER_COLUMNS = "changed_at timestamp_ntz, change_id bigint"


def publish_overview(sink: FolderSink, orders: DataFrame, members: DataFrame) -> None:
    """Publish the baseline revenue overview for later merges and reset its markers."""
    with sink.publish() as draft:
        draft.put(OVERVIEW_TABLE, revenue.revenue_overview(orders, members))
        draft.marks = {
            key: value
            for key, value in draft.marks.items()
            if key.split("/")[0] != OVERVIEW_TABLE
        }
        if "loaded_at" in orders.columns:
            draft.marks.update(Period.through(orders).marks)


def merge_into_overview(
    sink: FolderSink, batch_id: str, orders: DataFrame, members: DataFrame | None = None
) -> bool:
    """Merge a batch of new orders and registrations, for any dates, into the stored overview.

    The merge is idempotent because ``batch_id`` is committed in the same release as its data.
    Only the batch and the overview are read. Returns False if the batch was already merged.
    """
    marker = _BATCH_MARKER_PREFIX + batch_id
    if marker in sink.latest().marks:
        return False
    with sink.publish() as draft:
        _add_to_overview(draft, orders, members)
        draft.mark(marker, 1)
    return True


def merge_loaded_orders(sink: FolderSink, orders: DataFrame, period: Period) -> bool:
    """Merge the ``orders`` loaded during ``period`` into the stored overview.

    Rerunning an identical period is a no-op and returns False. Any other period that overlaps
    one covered by a refresh or an earlier merge raises `ConfigurationError`.
    """
    if period.since >= period.before:
        raise ConfigurationError("a period has to end after it starts")
    if period in Period.all_in(sink.latest().marks):
        return False
    with sink.publish() as draft:
        if overlapping := next(
            filter(period.overlaps, Period.all_in(draft.base.marks)), None
        ):
            raise ConfigurationError(
                f"the overview already counts the orders loaded from "
                f"{max(period.since, overlapping.since)} until {overlapping.before}"
            )
        is_in_period = ~loaded_before(period.since) & loaded_before(period.before)
        _add_to_overview(draft, orders.filter(is_in_period))
        draft.marks.update(period.marks)
    return True


def publish_item_sales(
    sink: FolderSink,
    lines: DataFrame,
    catalog: DataFrame,
    dimension: str = "product",
    grain: str = "month",
) -> None:
    """Publish ``<dimension>_sales`` partitioned by date, so backfills rewrite only affected partitions."""
    sales_df = products.item_sales(products.build_item_lines(lines, catalog), dimension)
    with sink.publish() as draft:
        draft.put(
            item_table_name("item_sales", dimension),
            sales_df,
            partition_by_date(grain=grain),
        )


def backfill_item_sales(
    sink: FolderSink,
    lines: DataFrame,
    catalog: DataFrame,
    since: datetime.datetime,
    dimension: str = "product",
) -> list[datetime.date]:
    """Recompute ``<dimension>_sales`` for dates with lines loaded at or after ``since``.

    Distinct counts are not additive, so each affected date is recomputed from all its lines, which
    also makes the backfill idempotent. The date filter is pushed down to the scan. Returns the
    affected dates.
    """
    new_lines_df = drop_nulls(lines.filter(~loaded_before(since)), "date")
    affected_dates = sorted(
        row.date for row in new_lines_df.select("date").distinct().collect()
    )
    is_affected = F.col("date").isin(affected_dates)
    rebuilt_df = products.item_sales(
        products.build_item_lines(lines.filter(is_affected), catalog), dimension
    )
    table = item_table_name("item_sales", dimension)
    with sink.publish() as draft:
        partitions = draft.base.partitions_of(table, new_lines_df)
        rewrite_partitions(
            draft,
            table,
            partitions,
            lambda df: df.filter(~is_affected).unionByName(rebuilt_df),
        )
    return affected_dates


def publish_orders(sink: FolderSink, orders: DataFrame, grain: str = "month") -> None:
    """Publish the snapshot of the orders table that corrections are merged into."""
    with sink.publish() as draft:
        draft.put(ORDERS_TABLE, orders, partition_by_date(grain=grain))
        draft.define(
            APPLIED_CHANGES_TABLE,
            build_schema(orders, ["order_id"], _CHANGE_ORDER_COLUMNS),
        )


def merge_order_changes(sink: FolderSink, changes: DataFrame) -> None:
    """Merge corrections, cancellations and missed orders into the stored orders.

    Only partitions with deleted or upserted rows are rewritten. Applied changes are logged, so
    duplicate and stale changes are ignored, even in later merges.
    """
    with scratch_scope(), sink.publish() as draft:
        applied_df = draft.base.read(APPLIED_CHANGES_TABLE).select(
            F.col("order_id").alias("applied_to"), change_order().alias("applied")
        )
        is_stale = (F.col("order_id") == F.col("applied_to")) & (
            change_order() <= F.col("applied")
        )
        pending_df = materialize(
            get_effective_order_changes(changes).join(applied_df, is_stale, "left_anti")
        )
        matched_df = draft.base.read(ORDERS_TABLE).join(
            pending_df, "order_id", "left_semi"
        )
        affected_df = union_by_name(
            df.select("date") for df in (matched_df, pending_df.filter(is_upsert()))
        )
        partitions = draft.base.partitions_of(ORDERS_TABLE, affected_df)
        rewrite_partitions(
            draft,
            ORDERS_TABLE,
            partitions,
            lambda df: apply_changes(df, pending_df, "order_id"),
        )
        draft.append(
            APPLIED_CHANGES_TABLE,
            pending_df.select("order_id", "changed_at", "change_id"),
        )


def _add_to_overview(
    draft: DraftRelease, orders: DataFrame, members: DataFrame | None = None
) -> None:
    dfs = [
        draft.base.read(OVERVIEW_TABLE).drop("member_count"),
        revenue.order_increments(orders),
    ]
    if members is not None:
        dfs.append(revenue.registration_increments(members))
    draft.put(
        OVERVIEW_TABLE,
        revenue.with_member_count(union_and_sum(dfs, revenue.SITE_DAY_KEYS)),
    )
