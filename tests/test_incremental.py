"""Test that incremental merges and backfills produce the same results as a full rebuild."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.tables import day, write_tables
from tillwise.definitions import get_sql_definition
from tillwise.metrics import products
from tillwise.metrics.queries import revenue_overview
from tillwise.plans import incremental
from tillwise.quality import corrections
from tillwise.sources.dataset import load


def select_hash_bucket(df, bucket: int):
    return df.filter(F.pmod(F.hash(*df.columns), F.lit(3)) == bucket)


def test_overview_merge_is_idempotent_and_order_independent(spark, messy, results):
    dataset = load(spark, messy)
    incremental.publish_overview(
        results,
        select_hash_bucket(dataset.orders, 0),
        select_hash_bucket(dataset.members, 0),
    )
    was_merged = [
        incremental.merge_into_overview(
            results,
            str(bucket),
            select_hash_bucket(dataset.orders, bucket),
            select_hash_bucket(dataset.members, bucket),
        )
        for bucket in (2, 1, 2, 1)
    ]
    assert was_merged == [True, True, False, False]
    assert_matches_sql(
        results.read("revenue_overview"), get_sql_definition(revenue_overview), messy
    )


def test_republishing_overview_resets_merged_batches(spark, tiny, results):
    dataset = load(spark, tiny)
    for _ in range(2):
        incremental.publish_overview(results, dataset.orders.limit(0), dataset.members)
        assert incremental.merge_into_overview(results, "all", dataset.orders)
    assert_matches_sql(
        results.read("revenue_overview"), get_sql_definition(revenue_overview), tiny
    )


def test_failed_batch_can_be_retried(spark, tiny, results):
    dataset = load(spark, tiny)
    incremental.publish_overview(results, dataset.orders.limit(0), dataset.members)
    failing_df = dataset.orders.withColumn(
        "revenue", F.raise_error("lost").cast("decimal(18,2)")
    )
    with pytest.raises(Exception, match="lost"):
        incremental.merge_into_overview(results, "all", failing_df)
    assert incremental.merge_into_overview(results, "all", dataset.orders)
    assert_matches_sql(
        results.read("revenue_overview"), get_sql_definition(revenue_overview), tiny
    )


@pytest.mark.parametrize("item", ["product", "brand"])
def test_backfill_matches_full_rebuild_and_is_idempotent(spark, messy, results, item):
    dataset = load(spark, messy)
    since = datetime.datetime(2024, 2, 28)
    lines_df = dataset.table("purchase_record", arrival=True)
    incremental.publish_item_sales(
        results, lines_df.filter(f"loaded_at < '{since}'"), dataset.catalog, item
    )
    expected = collect_sorted_rows(
        products.item_sales(products.build_item_lines(lines_df, dataset.catalog), item)
    )
    assert collect_sorted_rows(results.read(f"{item}_sales")) != expected
    for _ in range(2):
        incremental.backfill_item_sales(results, lines_df, dataset.catalog, since, item)
        assert_rows_equal(results.read(f"{item}_sales"), expected)


def test_backfill_does_not_rewrite_unaffected_partitions(spark, tmp_path, results):
    rows = [{"date": "2023-11-05"}, {"date": "2023-12-05"}]
    late_row = {"date": "2023-12-06", "loaded_at": "2024-02-01 00:00"}
    dataset = load(spark, write_tables(tmp_path, purchase_record=[*rows, late_row]))
    lines_df = dataset.table("purchase_record", arrival=True)
    incremental.publish_item_sales(
        results, lines_df.filter("date < '2023-12-06'"), dataset.catalog
    )
    original_files = set(results.read("product_sales").inputFiles())
    since = datetime.datetime(2024, 2, 1)
    rebuilt_dates = incremental.backfill_item_sales(
        results, lines_df, dataset.catalog, since
    )
    assert rebuilt_dates == [day(late_row["date"])]
    (unchanged_file,) = original_files.intersection(
        results.read("product_sales").inputFiles()
    )
    assert "2023-11-01" in unchanged_file and results.read("product_sales").count() == 3


def test_quarantined_change_preserves_raw_values(spark, tmp_path, results):
    # The invalid date is synthetic test data.
    base_change = {
        "changed_at": "2024-01-01 00:00",
        "op": "upsert",
        "order_id": 1,
        "time": "10:00:00",
    }
    changes = [
        {**base_change, "change_id": 1, "date": "2024-02-29"},
        {**base_change, "change_id": 2, "date": "2023-02-29"},
    ]
    changes_df = load(spark, write_tables(tmp_path, order_change=changes * 2)).table(
        "order_change"
    )
    corrections.validate_order_changes(changes_df, results)
    columns = ["change_id", "date", "status", "deliveries"]
    accepted_df = results.read(corrections.ACCEPTED_TABLE).select(*columns)
    assert_rows_equal(accepted_df, [(1, day("2024-02-29"), "accepted", 2)])
    quarantined_df = results.read(corrections.QUARANTINE_TABLE).select(*columns)
    assert_rows_equal(quarantined_df, [(2, "2023-02-29", "bad_date", 2)])
