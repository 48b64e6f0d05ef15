"""Test the refresh job and tenant handling."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import assert_rows_equal
from tests.support.plans import get_physical_plan, count_shuffled_rows, settings
from tests.support.tables import connect_duckdb, write_tables
from tillwise.definitions import get_sql_definition
from tillwise.errors import (
    ConfigurationError,
)
from tillwise.metrics import queries as metrics
from tillwise.operators import sizing
from tillwise.plans.refresh import item_table_name, refresh
from tillwise.sinks.folder import DraftRelease
from tillwise.sources.dataset import load

SAMPLE_METRICS = ["revenue_overview", "member_order_interval"]
MEMBER_METRICS = ["region_revenue", "member_revenue_info", "member_order_interval"]
ITEM_METRICS = ["item_sales", "item_concurrent"]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def build_tenant_configs(base_dir, *names: str) -> dict:
    return {
        name: {
            section: {"folder": str(base_dir / name / section)}
            for section in ("source", "results")
        }
        for name in names
    }


def test_invalid_item_or_metric_publishes_nothing(spark, tmp_path, results):
    data = load(spark, write_tables(tmp_path, product_item=[{"item": "colour"}]))
    with pytest.raises(ConfigurationError, match="colour"):
        refresh(data, results)
    with pytest.raises(ConfigurationError, match="profit"):
        refresh(data, results, ["store_revenue", "profit"])
    assert not results.files.exists(results.root)


def test_disabling_dimension_drops_its_table(spark, tmp_path, results):
    for step, items in enumerate([["brand", "category"], ["brand"], []]):
        folder = write_tables(
            tmp_path / str(step), product_item=[{"item": i} for i in items]
        )
        assert metrics.item_sales(spark, folder, results).isEmpty()
        assert results.table_names() == {f"{item}_sales" for item in items}


@pytest.mark.parametrize("stop", [OSError, KeyboardInterrupt])
def test_interrupted_refresh_is_atomic_and_retryable(
    spark, tmp_path, results, monkeypatch, stop
):
    def run_refresh(num_orders: int) -> None:
        rows = [{"date": f"2024-01-0{n + 1}"} for n in range(num_orders)]
        refresh(
            load(spark, write_tables(tmp_path / "source", order_record=rows)),
            results,
            SAMPLE_METRICS,
        )

    def put_or_fail(draft, name, *args, original_put=DraftRelease.put):
        if name != SAMPLE_METRICS[0]:
            raise stop
        original_put(draft, name, *args)

    run_refresh(num_orders=1)
    with monkeypatch.context() as patch, pytest.raises(stop):
        patch.setattr(DraftRelease, "put", put_or_fail)
        run_refresh(num_orders=3)
    assert [results.read(name).count() for name in SAMPLE_METRICS] == [1, 1]
    for _ in range(2):
        run_refresh(num_orders=3)
        assert [results.read(name).count() for name in SAMPLE_METRICS] == [3, 3]


def test_baskets_and_revenue_overview_are_computed_once(
    spark, tiny, results, monkeypatch
):
    def record_plan_and_write(writer, *args, original_write=DataFrameWriter.parquet):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    data = load(spark, tiny)
    refresh(data, results, ["item_concurrent", "revenue_overview", "daily_members"])
    (basket_plan,) = (
        plan for plan in plans if "collect_list(struct(product_id" in plan
    )
    assert (
        len(data.items) == 4
        and basket_plan.count("Exchange hashpartitioning(date") == 1
    )
    assert sum("Window" in plan for plan in plans) == 1


def test_interrupted_refresh_does_not_compute_remaining_tables(
    spark, tmp_path, results, monkeypatch
):
    def interrupt_after_first_table(tables, *_):
        tables["revenue_overview"].count()
        raise KeyboardInterrupt

    def run_refresh() -> None:
        with pytest.raises(KeyboardInterrupt):
            refresh(data, results)

    rows = [{"order_id": n, "member_id": n} for n in range(1000)]
    data = load(spark, write_tables(tmp_path, order_record=rows, purchase_record=rows))
    monkeypatch.setattr(results, "replace_tables", interrupt_after_first_table)
    assert 0 < count_shuffled_rows(spark, run_refresh) < len(rows) / 10


def test_shuffled_row_count_is_exact_beyond_retained_stages_limit(spark):
    rdd = spark.range(10)._jdf.javaRDD()
    for _ in range(40):
        rdd = rdd.repartition(1)
    # Every count() after the first skips all 40 shuffle stages.
    assert count_shuffled_rows(spark, lambda: [rdd.count() for _ in range(30)]) == 400


def test_member_metrics_share_order_shuffles(spark, tmp_path, results):
    orders = [
        {"member_id": member_id, "date": f"2023-{month:02}-{day:02}"}
        for member_id in range(5)
        for month in range(1, 13)
        for day in range(1, 29)
    ]
    profiles = [{"member_id": n, "city": "Town", "region": "North"} for n in range(2)]
    data = load(
        spark, write_tables(tmp_path, order_record=orders, member_info=profiles)
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            0
            < count_shuffled_rows(spark, lambda: refresh(data, results, MEMBER_METRICS))
            < 3 * len(orders)
        )


def test_sales_and_pairs_share_one_line_item_shuffle(spark, tmp_path, results):
    lines = [{"order_id": n // 3, "product_id": n % 7} for n in range(1500)]
    catalog = [{"product_id": n, "brand_id": n, "category_id": n % 3} for n in range(7)]
    data = load(
        spark, write_tables(tmp_path, purchase_record=lines, product_info=catalog)
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            0
            < count_shuffled_rows(spark, lambda: refresh(data, results, ITEM_METRICS))
            < 1.1 * len(lines)
        )


@pytest.mark.parametrize("rows_per_task", [200, sizing.ROWS_PER_TASK])
def test_sales_and_pairs_match_sql_with_skewed_daily_line_or_pair_counts(
    spark, tmp_path, results, monkeypatch, rows_per_task
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    order_ids_by_date = {
        "2024-01-01": [1, 1, 1, 2, 2, None, None],
        "2024-01-02": [n // 2 for n in range(120)],
        "2024-01-03": [1] * 90 + [2, 2],
        None: [1, 1],
    }
    lines = [
        {
            "date": day,
            "order_id": order_id,
            "product_id": n % 80,
            "member_id": n % 3 or None,
        }
        for day, order_ids in order_ids_by_date.items()
        for n, order_id in enumerate(order_ids)
    ]
    lines += [
        {"date": day, "website_name": "0", "product_id": n}
        for day in order_ids_by_date
        for n in (1, 2)
    ]
    catalog = [
        {"product_id": n % 70, "brand_id": n % 7, "category_id": n % 4}
        for n in range(75)
    ]
    folder = write_tables(
        tmp_path, purchase_record=lines, product_info=catalog + catalog[:2]
    )
    data = load(spark, folder)
    refresh(data, results, ITEM_METRICS)
    with connect_duckdb(folder) as connection:
        for metric in ITEM_METRICS:
            rows = connection.sql(
                get_sql_definition(getattr(metrics, metric))
            ).fetchall()
            for item in data.items:
                expected = [row[1:] for row in rows if row[0] == item]
                assert_rows_equal(results.read(item_table_name(metric, item)), expected)
