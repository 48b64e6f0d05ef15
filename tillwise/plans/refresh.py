"""Full refresh: rebuild a tenant's result tables from all history and publish them atomically."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import ConfigurationError, TenantsFailedError
from tillwise.metrics import members, products, revenue
from tillwise.operators.aggregates import union_by_name
from tillwise.operators.baskets import Baskets, filter_basket_lines
from tillwise.operators.catalog import ITEM_DIMENSIONS, id_column
from tillwise.operators.sizing import spread
from tillwise.plans.coverage import FULL_REFRESH_MARKER, Period
from tillwise.plans.tenants import Tenant, Tenants
from tillwise.runtime.concurrency import LazyMapping, lazy_once
from tillwise.runtime.scratch import persist_to_disk, materialize, scratch_scope
from tillwise.sinks.base import Sink, get_table_shapes
from tillwise.sinks.folder import FolderSink
from tillwise.sources.dataset import Dataset

log = logging.getLogger(__name__)

_SINGLE_TABLE_BUILDERS: dict[str, Callable[[Dataset], DataFrame]] = {
    "product_group": lambda data: products.product_group(data.lines, data.catalog),
    "source_revenue": lambda data: revenue.source_revenue(data.orders),
    "store_revenue": lambda data: revenue.store_revenue(data.orders),
    "hourly_revenue_store": lambda data: revenue.hourly_revenue_store(data.orders),
    "hourly_revenue": lambda data: revenue.hourly_revenue(data.orders),
}
# These builders can share one aggregate of the orders, partitioned by member.
_MEMBER_TABLE_BUILDERS: dict[str, Callable[[Dataset, DataFrame | None], DataFrame]] = {
    "region_revenue": lambda data, site_days: revenue.region_revenue(
        data.orders, data.members, site_days
    ),
    "member_revenue_info": lambda data, site_days: members.member_revenue_info(
        data.orders, data.members, site_days=site_days
    ),
    "member_order_interval": lambda data, site_days: members.member_order_interval(
        data.orders, site_days
    ),
}
# Sizing factor: a task can hold an order in this many sorts and aggregations at once.
_ROWS_PER_ORDER = 3

# These metrics produce one table per configured product dimension.
ITEM_METRICS = ("item_sales", "item_concurrent")
# daily_members is derived from revenue_overview.
OVERVIEW_METRICS = ("revenue_overview", "daily_members")
METRICS = (
    *ITEM_METRICS,
    *OVERVIEW_METRICS,
    *_SINGLE_TABLE_BUILDERS,
    *_MEMBER_TABLE_BUILDERS,
)


def item_table_name(metric: str, dimension: str) -> str:
    """Return the table name for one dimension of a metric, such as ``brand_sales``."""
    return dimension + metric.removeprefix("item")


def refresh(data: Dataset, sink: Sink, metrics: Sequence[str] = METRICS) -> list[str]:
    """Atomically replace the tables for ``metrics`` and return their names.

    Tables for dimensions that are no longer configured are dropped in the same step. On failure,
    readers still see the previous results, and a rerun is enough to recover.
    """
    unknown = [metric for metric in metrics if metric not in METRICS]
    if unknown:
        raise ConfigurationError(
            f"unknown metric {', '.join(unknown)}; have {', '.join(METRICS)}"
        )
    item_metrics = [metric for metric in ITEM_METRICS if metric in metrics]
    obsolete_tables = [
        item_table_name(metric, dim)
        for metric in item_metrics
        for dim in ITEM_DIMENSIONS
        if dim not in data.items
    ]
    standalone_metrics = [
        metric for metric in _SINGLE_TABLE_BUILDERS if metric in metrics
    ]
    member_metrics = [metric for metric in _MEMBER_TABLE_BUILDERS if metric in metrics]
    overview_metrics = [metric for metric in OVERVIEW_METRICS if metric in metrics]
    item_tables = [
        item_table_name(metric, dim) for metric in item_metrics for dim in data.items
    ]
    # Shared steps run only when the sink requests one of their tables, so none starts after an abort.
    with scratch_scope():
        groups = [
            dict.fromkeys(
                item_tables, lazy_once(_build_item_tables, data, item_metrics)
            ),
            dict.fromkeys(
                member_metrics, lazy_once(_build_member_tables, data, member_metrics)
            ),
            dict.fromkeys(
                overview_metrics,
                lazy_once(_build_overview_tables, data, overview_metrics),
            ),
            *(
                {name: lazy_once(_build_single_table, data, name)}
                for name in standalone_metrics
            ),
        ]
        # Interleave the groups round-robin so that their shared steps run concurrently.
        batches = zip_longest(*(group.items() for group in groups))
        tables = LazyMapping(
            dict(entry for batch in batches for entry in batch if entry)
        )
        supports_merges = isinstance(sink, FolderSink) and "revenue_overview" in metrics
        if supports_merges and data.has_arrival("order_record"):
            loaded_orders_df = data.table("order_record", arrival=True)
            coverage_markers = lazy_once(lambda: Period.through(loaded_orders_df).marks)
            sink.replace_tables(
                tables,
                obsolete_tables,
                LazyMapping({FULL_REFRESH_MARKER: coverage_markers}),
            )
        else:
            sink.replace_tables(tables, obsolete_tables)
    return list(tables)


def refresh_tenant(tenant: Tenant, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Run `refresh` for a tenant, then log and return each published table's row and column counts."""
    table_names = refresh(tenant.dataset(), tenant.results, metrics)
    shapes_df = materialize(get_table_shapes(tenant.results, table_names).coalesce(1))
    for shape in shapes_df.take(len(table_names)):
        log.info("tenant %s: %s has %d rows and %d columns", tenant.name, *shape)
    return shapes_df


def refresh_tenants(
    tenants: Tenants, tenant_names: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Run `refresh_tenant` for each named tenant and union the results, with ``tenant`` as first column.

    Unknown names are rejected before any refresh starts. A failing tenant doesn't stop the others;
    all failures are raised together at the end.
    """
    if not tenant_names:
        raise ConfigurationError("name at least one tenant")
    result_dfs, failures = [], {}
    for tenant in [tenants.resolve(name) for name in dict.fromkeys(tenant_names)]:
        try:
            shapes_df = refresh_tenant(tenant, metrics)
        except Exception as error:
            log.exception("tenant %s: refresh failed", tenant.name)
            failures[tenant.name] = error
        else:
            result_dfs.append(shapes_df.select(F.lit(tenant.name).alias("tenant"), "*"))
    if failures:
        raise TenantsFailedError(failures)
    return union_by_name(result_dfs)


def _build_single_table(data: Dataset, metric: str) -> dict[str, DataFrame]:
    return {metric: _SINGLE_TABLE_BUILDERS[metric](data)}


def _build_member_tables(data: Dataset, metrics: Sequence[str]) -> dict[str, DataFrame]:
    site_days = None
    if len(metrics) > 1:
        estimated_rows = _ROWS_PER_ORDER * data.orders.count()
        site_days = persist_to_disk(
            spread(
                revenue.aggregate_member_site_days(data.orders),
                estimated_rows,
                "member_id",
            )
        )
    return {
        metric: _MEMBER_TABLE_BUILDERS[metric](data, site_days) for metric in metrics
    }


def _build_overview_tables(
    data: Dataset, metrics: Sequence[str]
) -> dict[str, DataFrame]:
    overview_df = revenue.revenue_overview(data.orders, data.members)
    if len(metrics) > 1:
        overview_df = materialize(overview_df)
    builders = {
        "revenue_overview": lambda: overview_df,
        "daily_members": lambda: members.daily_members(
            data.orders, data.members, overview_df
        ),
    }
    return {metric: builders[metric]() for metric in metrics}


def _build_item_tables(data: Dataset, metrics: Sequence[str]) -> dict[str, DataFrame]:
    """Build the item tables, sharing the largest join across dimensions and the date shuffle across metrics."""
    if len(metrics) > 1:
        daily_lines = products.DailyLines.of(data.lines, data.catalog)
        builder_groups = [
            {"item_sales": daily_lines.sales, "item_concurrent": daily_lines.concurrent}
        ]
        if daily_lines.crowded is not None:
            builder_groups.append(
                _get_item_builders(daily_lines.crowded, data.items, metrics)
            )
    else:
        builder_groups = [
            _get_item_builders(
                products.build_item_lines(data.lines, data.catalog), data.items, metrics
            )
        ]
    return {
        item_table_name(metric, dim): union_by_name(
            builders[metric](dim) for builders in builder_groups
        )
        for dim in data.items
        for metric in metrics
    }


def _get_item_builders(
    lines: DataFrame, dimensions: Sequence[str], metrics: Sequence[str]
) -> dict[str, Callable[[str], DataFrame]]:
    """Return builders that tolerate date skew. Each metric shuffles the lines once for all dimensions."""
    lines, builders = materialize(lines), {}
    if "item_sales" in metrics:
        builders["item_sales"] = products.build_item_sales_tables(lines, dimensions).get
    if "item_concurrent" in metrics:
        baskets = Baskets.of(
            filter_basket_lines(lines), [id_column(dim) for dim in dimensions]
        )
        builders["item_concurrent"] = partial(
            products.item_concurrent, baskets.stored()
        )
    return builders
