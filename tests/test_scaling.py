"""Tests for shuffles and partition sizing in the expensive jobs. All data is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import brute
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import write_tables
from tillwise.metrics.products import item_concurrent
from tillwise.operators import sizing
from tillwise.operators.baskets import Baskets, filter_basket_lines
from tillwise.registry import QUERIES
from tillwise.runtime.scratch import materialize
from tillwise.sources.dataset import load
from tillwise.sources.readers import FolderSource
from tillwise.sources.streams import StreamingDataset
from tillwise.streaming import products
from tillwise.streaming.live import PartitionLayout


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def find_hash_shuffles(*plans: str) -> list[tuple[list[str], int]]:
    """Return the partition keys and partition count of every hash shuffle in the plans."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), ", "\n".join(plans)
    )
    return [
        (re.findall(r"(\w+)#", keys), int(num_partitions))
        for keys, num_partitions in matches
    ]


def create_clique_edges(spark, size: int):
    edges = spark.range(size**2).selectExpr(
        f"id div {size} AS node", f"id % {size} AS target"
    )
    return materialize(edges.filter("node != target").selectExpr("*", "1L AS weight"))


def test_category_vote_partitions_scale_with_input_size(
    spark, messy, monkeypatch, written
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", load(spark, messy).lines.count() / 8.4)
    QUERIES["product_category_suggestions"](spark, messy)
    num_partitions = max(17, spark.sparkContext.defaultParallelism)
    assert (["product_id", "box"], num_partitions) in find_hash_shuffles(*written)
    assert ["product_id", "category"] not in [
        keys for keys, _ in find_hash_shuffles(*written)
    ]


def test_item_sales_shuffles_lines_once_unless_days_are_skewed(
    spark, messy, monkeypatch, written
):
    expected = collect_sorted_rows(QUERIES["item_sales"](spark, messy))
    assert [keys for keys, _ in find_hash_shuffles(*written) if "date" in keys] == [
        sizing.DAY_KEYS
    ]
    monkeypatch.setattr(sizing, "CROWDED_TASKS", 20 / sizing.ROWS_PER_TASK)
    assert_rows_equal(QUERIES["item_sales"](spark, messy), expected)
    assert any("item_id" in keys for keys, _ in find_hash_shuffles(*written))


@pytest.mark.parametrize("is_crowded", [False, True])
def test_daily_pairs_are_shuffled_only_for_skewed_days(
    spark, messy, monkeypatch, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(sizing, "CROWDED_TASKS", 2 / sizing.ROWS_PER_TASK)
    baskets = Baskets.of(filter_basket_lines(load(spark, messy).lines), block_size=3)
    expected = Counter(
        (*key[:2], *pair)
        for key, items in brute.load_baskets(messy).items()
        for pair in combinations(sorted(items), 2)
    )
    pairs = item_concurrent(baskets, "product")
    assert (
        any(
            "item_1" in keys for keys, _ in find_hash_shuffles(get_physical_plan(pairs))
        )
        == is_crowded
    )
    assert_rows_equal(
        pairs, [(*key, order_count) for key, order_count in expected.items()]
    )


def test_streaming_item_sales_aggregates_within_day_partitions(
    spark, messy, tmp_path, results, written
):
    data = load(spark, messy)
    landing = FolderSource(spark, str(tmp_path / "landing"))
    data.lines.write.parquet(landing.path("purchase_record"))
    live_table = products.item_sales(
        StreamingDataset(landing).lines(),
        data.catalog,
        data.items,
        PartitionLayout("year"),
    )
    totals = live_table.catch_up(results)
    shuffle_keys = [keys for keys, _ in find_hash_shuffles(*written)]
    assert sizing.DAY_KEYS in shuffle_keys and not any(
        "item_id" in keys for keys in shuffle_keys
    )
    assert_rows_equal(totals, collect_sorted_rows(QUERIES["item_sales"](spark, messy)))


def test_item_pairs_join_catalog_once(spark, tmp_path, written):
    lines = [{"order_id": 1, "product_id": product_id} for product_id in (1, 2)]
    folder = write_tables(
        tmp_path, purchase_record=lines, product_item=[{"item": "product"}]
    )
    assert len(collect_sorted_rows(QUERIES["item_concurrent"](spark, folder))) == 1
    assert sum("Join [product_id#" in plan for plan in written) == 1


def test_recommendations_are_filtered_and_ranked_in_one_shuffle(spark, messy, written):
    QUERIES["product_recommendations"](spark, messy)
    search_plans = [plan for plan in written if "explode(sequence(" in plan]
    member_shuffles = [
        keys
        for keys, _ in find_hash_shuffles(*search_plans)
        if keys[0] == "member_id" and len(keys) < 3
    ]
    assert member_shuffles == [["member_id"]] * 2


def test_demographic_cube_partitions_scale_with_order_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    orders = [{"member_id": member_id} for member_id in range(1000)]
    cube = QUERIES["demographic_cube"](
        spark, write_tables(tmp_path, order_record=orders)
    )
    shuffles = find_hash_shuffles(get_physical_plan(cube))
    assert (["member_id", "date"], 1000) in shuffles and (
        ["member_id"],
        16_000,
    ) in shuffles
