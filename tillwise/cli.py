"""Command-line interface for scheduled jobs and ad hoc analysis."""

import argparse
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal

from tillwise.errors import ConfigurationError, TillwiseError
from tillwise.plans import incremental, statements
from tillwise.plans.coverage import Period
from tillwise.plans.refresh import METRICS, refresh_tenants
from tillwise.plans.tenants import Tenant, Tenants
from tillwise.quality.audit import dataset_profile
from tillwise.registry import QUERIES, TOPICS
from tillwise.runtime.scratch import scratch_scope
from tillwise.runtime.session import build_session
from tillwise.sinks.folder import FolderSink
from tillwise.sinks.partitioning import GRAINS
from tillwise.sources.readers import FolderSource
from tillwise.sources.streams import StreamingDataset
from tillwise.streaming.jobs import JOBS
from tillwise.streaming.live import PartitionLayout

log = logging.getLogger("tillwise")

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"tillwise {args.command}", settings=dict(args.conf))
    try:
        with scratch_scope():
            args.run(Tenants.from_file(spark, args.tenants), args)
    except TillwiseError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, nargs: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--tenants", required=True, help="JSON file that defines the tenants"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, KEY=VALUE",
        )
        subparser.add_argument("tenant", nargs=nargs)
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _refresh, nargs="+")
    refresh.add_argument(
        "--metric", action="append", choices=METRICS, help="only this; repeatable"
    )

    add_command("check", _check)
    add_command("merge-changes", _merge_changes)

    timestamp_options = {
        "required": True,
        "type": datetime.datetime.fromisoformat,
        "metavar": "INSTANT",
    }
    merge_orders = add_command("merge-orders", _merge_orders)
    merge_orders.add_argument("--since", **timestamp_options)
    merge_orders.add_argument("--before", **timestamp_options)
    add_command("backfill", _backfill).add_argument("--since", **timestamp_options)

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--publish", metavar="TABLE", help="store the result instead of showing it"
    )

    sql = add_command("sql", _sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters",
        type=_parse_json,
        default={},
        help="JSON values of :name markers",
    )
    sql.add_argument(
        "--date", action="append", default=[], help="result column to read as a date"
    )
    sql.add_argument(
        "--write", action="store_true", help="the statement changes a table"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=JOBS)
    stream.add_argument(
        "--every", help='such as "1 minute"; without it, catch up once and stop'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--grain", choices=GRAINS, default=PartitionLayout.grain, help="of new tables"
    )
    stream.add_argument(
        "--buckets",
        type=int,
        default=PartitionLayout.buckets,
        help="for undated tables",
    )

    unused = add_command("unused", _unused)
    unused.add_argument(
        "--keep", type=int, default=2, help="number of releases to keep readable"
    )
    return parser


def _list_queries() -> None:
    lines = []
    for topic, queries in TOPICS.items():
        lines.append(f"{topic}:")
        lines += [
            f"  {name:30}{inspect.getdoc(query)}" for name, query in queries.items()
        ]
    sys.stdout.write("\n".join(lines) + "\n")


def _refresh(tenants: Tenants, args: argparse.Namespace) -> None:
    """Rebuild and publish the result tables of one or more tenants."""
    refresh_tenants(tenants, args.tenant, args.metric or METRICS)


def _check(tenants: Tenants, args: argparse.Namespace) -> None:
    """Validate a tenant's source tables and show row and null counts for every input column."""
    dataset_profile(tenants.resolve(args.tenant).dataset()).show(MAX_DISPLAY_ROWS)


def _merge_changes(tenants: Tenants, args: argparse.Namespace) -> None:
    """Merge order corrections into the orders table, seeding it from the source on first run."""
    tenant = tenants.resolve(args.tenant)
    data = tenant.dataset()
    results = _require_folder_sink(tenant)
    if incremental.ORDERS_TABLE not in results.table_names():
        incremental.publish_orders(results, data.orders)
    incremental.merge_order_changes(results, data.table("order_change"))


def _merge_orders(tenants: Tenants, args: argparse.Namespace) -> None:
    """Idempotently merge orders loaded in a post-refresh period into the revenue overview."""
    tenant = tenants.resolve(args.tenant)
    orders = tenant.dataset().table("order_record", arrival=True)
    period = Period(args.since, args.before)
    if not incremental.merge_loaded_orders(
        _require_folder_sink(tenant), orders, period
    ):
        log.info("the orders loaded from %s to %s were merged before", *period)


def _backfill(tenants: Tenants, args: argparse.Namespace) -> None:
    """Backfill the <item>_sales tables for dates with order lines loaded since a timestamp."""
    tenant = tenants.resolve(args.tenant)
    data = tenant.dataset()
    results = _require_folder_sink(tenant)
    lines = data.table("purchase_record", arrival=True)
    for item in data.items:
        rebuilt_days = incremental.backfill_item_sales(
            results, lines, data.catalog, args.since, item
        )
        log.info("rebuilt %d days of %s sales", len(rebuilt_days), item)


def _query(tenants: Tenants, args: argparse.Namespace) -> None:
    """Run a named query on a tenant's sources."""
    tenant = tenants.resolve(args.tenant)
    query = QUERIES[args.name]
    if not args.publish:
        query(tenant.spark, tenant.dataset()).show(MAX_DISPLAY_ROWS)
        return
    # Some queries write side outputs, such as a quarantine table; those are published too.
    accepts_sink = "results" in inspect.signature(query).parameters
    result_df = query(
        tenant.spark, tenant.dataset(), *([tenant.results] if accepts_sink else [])
    )
    tenant.results.replace_tables({args.publish: result_df})


def _sql(tenants: Tenants, args: argparse.Namespace) -> None:
    """Run an ad hoc SQL statement on a tenant's tables."""
    tenant = tenants.resolve(args.tenant)
    if args.write:
        statements.execute(tenant, args.statement, args.parameters)
    else:
        statements.query(tenant, args.statement, args.parameters, args.date).show(
            MAX_DISPLAY_ROWS
        )


def _stream(tenants: Tenants, args: argparse.Namespace) -> None:
    """Run a streaming job that updates live/<name> in the tenant's results folder."""
    tenant = tenants.resolve(args.tenant)
    if not isinstance(tenant.source, FolderSource):
        raise ConfigurationError(
            f"the sources of tenant {tenant.name} are not in a folder"
        )
    streams = StreamingDataset(
        tenant.source, tenant.text_ids, tenant.text_dates, args.files_per_batch
    )
    live_table = JOBS[args.name](streams, PartitionLayout(args.grain, args.buckets))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    live_table.start(_get_live_sink(tenant, args.name), **trigger).awaitTermination()


def _unused(tenants: Tenants, args: argparse.Namespace) -> None:
    """Print result paths not referenced by any recent release, for a retention job to remove."""
    tenant = tenants.resolve(args.tenant)
    for sink in [*(_get_live_sink(tenant, name) for name in JOBS), tenant.results]:
        for path in sink.unused_paths(args.keep):
            print(path)


def _require_folder_sink(tenant: Tenant) -> FolderSink:
    if not isinstance(tenant.results, FolderSink):
        raise ConfigurationError(
            f"the results of tenant {tenant.name} are not in a folder"
        )
    return tenant.results


def _get_live_sink(tenant: Tenant, job: str) -> FolderSink:
    return FolderSink(tenant.spark, f"{_require_folder_sink(tenant).root}/live/{job}")


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_json(text: str) -> dict:
    return json.loads(text, parse_float=Decimal)
