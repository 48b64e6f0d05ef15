"""Streams converge to exact results regardless of arrival order, batching, crashes and restarts."""

import datetime
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute
from tests.support.compare import assert_rows_equal
from tests.support.tables import build_arrow_table, day, connect_duckdb
from tillwise.definitions import get_sql_definition
from tillwise.errors import ConfigurationError, MissingTableError
from tillwise.metrics import queries as metrics
from tillwise.sinks.folder import Release
from tillwise.sources.readers import FolderSource
from tillwise.sources.schemas import CUSTOMER_SCHEMA, TABLE_SCHEMAS
from tillwise.sources.streams import StreamingDataset
from tillwise.streaming import products
from tillwise.streaming.jobs import JOBS
from tillwise.streaming.live import PartitionLayout, LiveTable

HALF_HOUR = datetime.timedelta(minutes=30)
ONE_DAY = datetime.timedelta(days=1)


def expect_batch_metric(query):
    def compute_expected(folder):
        with connect_duckdb(folder) as connection:
            return connection.sql(get_sql_definition(query)).fetchall()

    return compute_expected


def store_revenue(folder):
    store_orders = [
        o for o in brute.read(folder, "order_record") if o["website_name"] == "0"
    ]
    for key, rows in brute.group_by(store_orders, "date", "source").items():
        deduplicated = [row for row in rows if row["order_id"] is None] + [
            max(
                versions,
                key=lambda o: (
                    o["loaded_at"],
                    o["revenue"] is not None,
                    o["revenue"] or 0,
                ),
            )
            for versions in brute.group_by(rows, "order_id").values()
        ]
        yield *key, brute.sum_column(deduplicated), len(deduplicated), len(rows) - len(
            deduplicated
        )


def member_order_days(folder):
    daily_orders = brute.group_by(brute.member_orders(folder), "member_id", "date")
    for (member_id, date), rows in daily_orders.items():
        previous_date = max(
            (d for m, d in daily_orders if m == member_id and d < date), default=None
        )
        order_count = len(brute.drop_nulls(rows, "order_id"))
        yield member_id, date, order_count, previous_date, previous_date and (
            date - previous_date
        ).days


def member_visits(folder):
    timestamped_orders = [
        {
            **order,
            "at": datetime.datetime.fromisoformat(f"{order['date']} {order['time']}"),
        }
        for order in brute.member_orders(folder)
        if re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", order["time"] or "")
    ]
    for (member_id,), orders in brute.group_by(timestamped_orders, "member_id").items():
        visits = []
        for order in sorted(orders, key=lambda o: o["at"]):
            if not visits or order["at"] - visits[-1][-1]["at"] > HALF_HOUR:
                visits.append([])
            visits[-1].append(order)
        for visit in visits:
            order_count = len(brute.drop_nulls(visit, "order_id"))
            yield member_id, visit[0]["at"], visit[-1]["at"], brute.sum_column(
                visit
            ), order_count


def member_profiles(folder):
    rows = brute.read(folder, "member_info")
    changes = brute.drop_nulls(brute.read(folder, "member_change"), "member_id")
    for change in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if change["op"] in ("upsert", "delete"):
            rows = [row for row in rows if row["member_id"] != change["member_id"]]
        if change["op"] == "upsert":
            rows.append(change)
    return [tuple(row[name] for name in CUSTOMER_SCHEMA) for row in rows]


def product_pairs(folder):
    counts = Counter(
        (date, is_online, *pair)
        for (date, is_online, _), items in brute.load_baskets(folder).items()
        for pair in combinations(sorted(items), 2)
    )
    return [(*key, count) for key, count in counts.items()]


def source_sales(folder):
    orders_by_id = brute.group_by(brute.read(folder, "order_record"), "order_id")
    line_counts, sales = Counter(), Counter()
    for line in brute.drop_nulls(brute.read(folder, "purchase_record"), "date"):
        matches = [
            (line["date"], True, order["source"])
            for order in orders_by_id.get((line["order_id"],), [])
            if abs(order["loaded_at"] - line["loaded_at"]) <= ONE_DAY
        ]
        for key in matches or [(line["date"], False, None)]:
            line_counts[key] += 1
            sales[key] += line["sales"] or 0
    return [(*key, count, sales[key]) for key, count in line_counts.items()]


# Maps each job to its streamed tables and a function computing its expected result on all rows.
EXPECTATIONS = {
    "revenue_overview": (
        ["order_record", "member_info"],
        expect_batch_metric(metrics.revenue_overview),
    ),
    "hourly_revenue": (["order_record"], expect_batch_metric(metrics.hourly_revenue)),
    "store_revenue": (["order_record"], store_revenue),
    "member_order_days": (["order_record"], member_order_days),
    "member_visits": (["order_record"], member_visits),
    "member_profiles": (["member_change"], member_profiles),
    "item_sales": (["purchase_record"], expect_batch_metric(metrics.item_sales)),
    "product_pairs": (["purchase_record"], product_pairs),
    "source_sales": (["order_record", "purchase_record"], source_sales),
}


class LandingZone:
    """A streaming source folder that tests write input files to."""

    def __init__(self, spark, folder: Path, results):
        self.source = FolderSource(spark, str(folder))
        self.results = results

    def deliver(self, table: str, rows) -> None:
        directory = Path(self.source.path(table))
        directory.mkdir(parents=True, exist_ok=True)
        arrow_table = build_arrow_table(table, rows) if isinstance(rows, list) else rows
        pq.write_table(
            arrow_table, directory / f"{len(list(directory.iterdir()))}.parquet"
        )

    def catch_up(
        self, job: str, layout: PartitionLayout = PartitionLayout(grain="month")
    ):
        return JOBS[job](StreamingDataset(self.source), layout).catch_up(self.results)


@pytest.fixture
def landing(spark, tmp_path, results) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing", results)


@pytest.mark.parametrize("job", JOBS)
def test_handles_out_of_order_batches_and_crash_after_publish(
    landing, messy, monkeypatch, job
):
    def publish_and_crash(*args, original_publish=LiveTable._publish):
        original_publish(*args)
        raise OSError("lost before Spark recorded the batch")

    streamed_tables, compute_expected = EXPECTATIONS[job]
    tables = {name: pq.read_table(f"{messy}/{name}.parquet") for name in TABLE_SCHEMAS}
    for name in tables.keys() - streamed_tables:
        landing.deliver(name, tables[name])
    for batch_index in range(3):
        for name in streamed_tables:
            landing.deliver(name, tables[name][batch_index::3])
        if batch_index == 1:
            expect_crash = pytest.raises(StreamingQueryException, match="lost")
            with monkeypatch.context() as patch, expect_crash:
                patch.setattr(LiveTable, "_publish", publish_and_crash)
                landing.catch_up(job)
        else:
            actual = landing.catch_up(job)
    assert_rows_equal(actual, compute_expected(messy))


def test_late_order_merges_two_visits_across_midnight(landing):
    before_midnight = {"time": "23:40:00"}
    after_midnight = {"date": "2024-01-02", "time": "00:40:00"}
    landing.deliver("order_record", [before_midnight, after_midnight])
    assert landing.catch_up("member_visits").count() == 2
    landing.deliver("order_record", [{**after_midnight, "time": "00:10:00"}])
    start = datetime.datetime(2024, 1, 1, 23, 40)
    assert_rows_equal(
        landing.catch_up("member_visits"), [(1, start, start + 2 * HALF_HOUR, 30, 3)]
    )


def test_order_extends_multi_day_visit(landing):
    timestamps = [datetime.datetime(2024, 1, 1) + n * HALF_HOUR for n in range(4 * 48)]
    orders = [
        {"date": timestamp.date(), "time": str(timestamp.time())}
        for timestamp in timestamps
    ]
    for batch in (orders[:-1], orders[-1:]):
        landing.deliver("order_record", batch)
        visits = landing.catch_up("member_visits", PartitionLayout())
    assert_rows_equal(
        visits, [(1, timestamps[0], timestamps[-1], 10 * len(orders), len(orders))]
    )


@pytest.mark.parametrize(
    ("job", "most_read", "most_written"),
    [("member_order_days", 2, 2), ("member_visits", 1, 1), ("member_profiles", 0, 2)],
)
def test_late_row_after_long_history_reads_and_writes_few_files(
    landing, results, monkeypatch, job, most_read, most_written
):
    def deliver_batch(change_id: int, dates: list[datetime.date]) -> None:
        change = {
            "change_id": change_id,
            "changed_at": "2024-01-01 00:00",
            "op": "upsert",
        }
        landing.deliver("order_record", [{"date": date} for date in dates])
        landing.deliver(
            "member_change", [{**change, "member_id": 1, "city": f"city {change_id}"}]
        )

    def read_spy(*args, original_read=Release.read):
        files_read.extend((df := original_read(*args)).inputFiles())
        return df

    landing.deliver(
        "member_info", [{"member_id": member_id} for member_id in range(500)]
    )
    deliver_batch(1, [day("2024-01-01") + 2 * n * ONE_DAY for n in range(30)])
    landing.catch_up(job, PartitionLayout())
    deliver_batch(2, [day("2024-01-04")])
    files_read = []
    files_before = set(Path(results.root).glob("data/**/part-*"))
    with monkeypatch.context() as patch:
        patch.setattr(Release, "read", read_spy)
        live_table = JOBS[job](StreamingDataset(landing.source), PartitionLayout())
        live_table.start(results, availableNow=True).awaitTermination()
    assert len(files_read) <= most_read
    assert (
        len(set(Path(results.root).glob("data/**/part-*")) - files_before)
        <= most_written
    )
    assert_rows_equal(
        landing.catch_up(job, PartitionLayout()),
        EXPECTATIONS[job][1](landing.source.folder),
    )


def test_unmatched_line_is_retracted_once_when_matching_orders_arrive(landing):
    def build_order_batch(source: str, loaded_at: str) -> list[dict]:
        return [{"source": source, "loaded_at": loaded_at}]

    date = day("2024-01-01")
    landing.deliver("purchase_record", [{"loaded_at": "2024-02-01 00:00"}])
    landing.deliver(
        "order_record", build_order_batch("too late", "2024-02-02 00:00:00.000001")
    )
    assert_rows_equal(landing.catch_up("source_sales"), [(date, False, None, 1, 10)])
    landing.deliver("order_record", build_order_batch("first", "2024-01-31 00:00"))
    assert_rows_equal(landing.catch_up("source_sales"), [(date, True, "first", 1, 10)])
    landing.deliver("order_record", build_order_batch("last", "2024-02-02 00:00"))
    expected = [(date, True, source, 1, 10) for source in ("first", "last")]
    assert_rows_equal(landing.catch_up("source_sales"), expected)


def test_stream_reads_single_file_table(spark, tiny, results):
    actual = LandingZone(spark, Path(tiny), results).catch_up("revenue_overview")
    assert_rows_equal(actual, expect_batch_metric(metrics.revenue_overview)(tiny))


def test_source_directory_must_exist_but_may_be_empty(landing):
    with pytest.raises(MissingTableError, match="order_record"):
        landing.catch_up("hourly_revenue")
    Path(landing.source.path("order_record")).mkdir(parents=True)
    assert_rows_equal(landing.catch_up("hourly_revenue"), [])


def test_stream_fails_to_resume_without_checkpoint(landing, results):
    landing.deliver("order_record", [{}])
    with results.publish() as draft:
        draft.mark("hourly_revenue/stream", 0)
    with pytest.raises(ConfigurationError, match="is gone"):
        landing.catch_up("hourly_revenue")


def test_stream_rejects_table_published_by_another_job(spark, landing, results):
    landing.deliver("order_record", [{}])
    results.replace_tables({"hourly_revenue": spark.range(1)})
    with pytest.raises(ConfigurationError, match="another job"):
        landing.catch_up("hourly_revenue")


def test_item_dimensions_are_validated_before_stream_starts(landing):
    for table in ("purchase_record", "product_info"):
        landing.deliver(table, [{}])
    streams = StreamingDataset(landing.source)
    with pytest.raises(ConfigurationError, match="colour"):
        products.item_sales(streams.lines(), streams.fixed.catalog, ["brand", "colour"])
