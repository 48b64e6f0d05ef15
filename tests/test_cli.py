"""Tests for the command-line interface."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.tables import build_arrow_table, write_tables
from tillwise.cli import main
from tillwise.registry import QUERIES
from tillwise.sinks.folder import FolderSink


@pytest.fixture
def source(tmp_path) -> Path:
    return tmp_path / "source"


@pytest.fixture
def run(spark, tmp_path, source, results):
    config_path = tmp_path / "tenants.json"
    tenant_config = {
        "source": {"folder": str(source)},
        "results": {"folder": results.root, "grain": "day"},
    }
    config_path.write_text(json.dumps({"shop": tenant_config}))
    return lambda command, *args: main([command, "--tenants", str(config_path), *args])


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    listed_queries = {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if "." in line
    }
    assert listed_queries == set(QUERIES)


def test_sql_and_unused_commands_after_refresh(run, source, results, capsys):
    write_tables(source, order_record=[{"website_name": "0", "source": "harbour"}])
    for _ in range(2):
        assert run("refresh", "shop", "--metric", "store_revenue") == 0
    statement = "SELECT store_id FROM store_revenue WHERE revenue > :least"
    assert run("sql", "shop", statement, "--parameters", '{"least": 9.99}') == 0
    assert "harbour" in capsys.readouterr().out
    assert run("unused", "shop", "--keep", "1") == 0
    assert capsys.readouterr().out.split() == results.unused_paths(keep=1) != []


def test_late_rows_are_merged_and_backfilled_after_refresh(run, source, results):
    def write_source(*rows: dict) -> None:
        items = [{"item": "product"}]
        write_tables(
            source, order_record=rows, purchase_record=rows, product_item=items
        )

    write_source({})
    assert (
        run("refresh", "shop", "--metric", "revenue_overview", "--metric", "item_sales")
        == 0
    )
    (first_day_file,) = results.read("product_sales").inputFiles()
    write_source({}, {"date": "2024-01-02", "loaded_at": "2024-02-01 00:00"})
    for _ in range(2):
        assert (
            run(
                "merge-orders",
                "shop",
                "--since",
                "2024-02-01",
                "--before",
                "2024-02-02",
            )
            == 0
        )
    for since, before in (
        ("2024-01-01 12:00", "2024-01-02"),
        ("2024-01-20", "2024-02-01 01:00"),
    ):
        assert run("merge-orders", "shop", "--since", since, "--before", before) == 1
    assert (
        run("merge-orders", "shop", "--since", "2024-01-20", "--before", "2024-02-01")
        == 0
    )
    assert [
        row.member_orders for row in results.read("revenue_overview").collect()
    ] == [1, 1]
    assert run("backfill", "shop", "--since", "2024-02-01") == 0
    sales_df = results.read("product_sales")
    assert sales_df.count() == 2 and first_day_file in sales_df.inputFiles()


def test_check_and_merge_changes(run, source, results, capsys):
    delete_event = {
        "change_id": 1,
        "changed_at": "2024-01-02 00:00",
        "op": "delete",
        "order_id": 1,
    }
    write_tables(
        source,
        order_record=[{"order_id": 1}, {"order_id": 2}],
        order_change=[delete_event],
    )
    assert run("check", "shop") == 0
    assert "business_id" in capsys.readouterr().out
    assert run("merge-changes", "shop") == 0
    assert [row.order_id for row in results.read("current_orders").collect()] == [2]


def test_fails_on_unknown_tenant_or_missing_config(run, tmp_path):
    assert run("refresh", "nobody") == 1
    assert main(["refresh", "--tenants", str(tmp_path / "absent.json"), "shop"]) == 1


def test_publishing_query_includes_side_outputs(run, source, results):
    write_tables(source)
    assert run("query", "shop", "validate_order_changes") == 0
    assert results.table_names() == set()
    assert run("query", "shop", "validate_order_changes", "--publish", "verdicts") == 0
    side_outputs = {"accepted_order_changes", "quarantined_order_changes"}
    assert results.table_names() == {"verdicts", *side_outputs}


def test_stream_processes_backlog_one_file_per_batch(spark, run, source, results):
    landing_dir = source / "order_record.parquet"
    landing_dir.mkdir(parents=True)
    for name in ("first", "second"):
        pq.write_table(
            build_arrow_table("order_record", [{}]), landing_dir / f"{name}.parquet"
        )
    assert run("stream", "shop", "hourly_revenue", "--files-per-batch", "1") == 0
    stream_sink = FolderSink(spark, f"{results.root}/live/hourly_revenue")
    assert stream_sink.read("hourly_revenue").first().orders == 2
    assert list(stream_sink.latest().marks.values()) == [1]
