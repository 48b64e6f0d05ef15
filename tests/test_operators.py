"""Test shared operators against plain Python, with data spread across multiple partitions."""

import datetime
import json
import random
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import brute
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_physical_plan, settings
from tillwise.metrics.members import member_order_interval
from tillwise.metrics.products import build_item_lines, compute_trailing_year_sales
from tillwise.metrics.revenue import store_revenue
from tillwise.operators.baskets import Baskets, filter_basket_lines
from tillwise.operators.expansion import repeat_rows
from tillwise.operators.ranking import in_top_fraction, with_rank, with_running_totals
from tillwise.operators.rosters import id_range_bucket, build_id_lists
from tillwise.operators.windows import with_next, with_previous
from tillwise.runtime.scratch import materialize
from tillwise.sources.dataset import load

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture(autouse=True)
def uncoalesced(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", None]), rng.choice([0, 0, 0, -4, 9]), n)
        for n in range(400)
    ]
    expected = []
    for group in ("a", None):
        sorted_rows = sorted(
            (r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])
        )
        totals = list(accumulate(r[1] for r in sorted_rows))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(sorted_rows, totals)
        ]
    df = spark.createDataFrame(rows, "group string, value int, id int")
    order_by = [F.desc("value"), F.asc("id")]
    amounts = {"value": F.col("value")}
    assert_rows_equal(with_running_totals(df, order_by, amounts, ["group"]), expected)


@pytest.mark.parametrize(("size", "top"), [(0, 0), (4, 0), (5, 1), (104, 20)])
def test_top_fraction_rounds_row_count_down(spark, size, top):
    top_df = with_rank(spark.range(size), [F.asc("id")]).filter(
        in_top_fraction(Fraction(1, 5))
    )
    assert_rows_equal(top_df.select("id"), [(n,) for n in range(top)])


def test_repeat_rows_spans_chunk_boundaries(spark):
    counts = [(0,), (1,), (3,), (4,), (7,), (None,)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "n long"), "n", "i", chunk=3
    )
    assert_rows_equal(repeated_df, [(n, i) for (n,) in counts for i in range(n or 0)])


@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_basket_pairs_are_independent_of_block_size(spark, messy, block_size):
    baskets = Baskets.of(
        filter_basket_lines(load(spark, messy).lines), block_size=block_size
    ).gather()
    expected_baskets = brute.load_baskets(messy).items()
    expected_pairs = [
        (*key, *pair)
        for key, items in expected_baskets
        for pair in combinations(sorted(items), 2)
    ]
    assert_rows_equal(baskets.pairs(), expected_pairs)
    assert_rows_equal(
        baskets.items(),
        [(*key, item) for key, items in expected_baskets for item in items],
    )
    assert baskets.count() == len(expected_baskets)


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    lines_df = spark.range(6000).selectExpr(
        "DATE'2024-01-01' AS date",
        "true AS is_online",
        "1 AS order_id",
        "id % 2000 AS product_id",
    )
    pairs_df = Baskets.of(materialize(lines_df), block_size=100).gather().pairs()
    assert pairs_df.count() == 2000 * 1999 // 2
    assert largest_task_share(pairs_df) < 0.25


def test_skewed_member_orders_are_distributed_across_partitions(spark):
    orders_df = spark.range(1_000_000).selectExpr(
        "id AS order_id",
        "DATE'2024-01-01' AS date",
        "'0' AS website_name",
        "true AS is_member",
        "1 AS member_id",
    )
    intervals_df = member_order_interval(materialize(orders_df))
    assert_rows_equal(
        intervals_df.groupBy("interval_all").count(), [(None, 1), (0, 999_999)]
    )
    assert largest_task_share(intervals_df) < 0.25


def test_hot_product_key_uses_skew_join_when_catalog_is_not_broadcast(spark):
    lines_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "DATE'2024-01-01' AS date",
        "if(id % 2 = 0, 1, id % 5000) AS product_id",
        "hash(id) AS sales",
    )
    catalog_df = spark.range(5000).selectExpr("id AS product_id", "id % 7 AS brand_id")
    with settings(spark, SMALL_CLUSTER_CONF):
        joined_df = build_item_lines(lines_df, catalog_df)
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(store_revenue(load(spark, tiny).orders))
    assert "EqualNullSafe(website_name,0)" in plan
    assert (
        "struct<date:date,website_name:string,source:string,revenue:decimal(18,2)>"
        in plan
    )


def test_trailing_year_filter_is_pushed_down(spark, tiny):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(compute_trailing_year_sales(load(spark, tiny).lines))
    assert "GreaterThan(date,2023-02-28)" in plan


def test_id_lists_are_sorted_across_range_buckets(spark):
    counts = {70_000: 1, 2: 3, -5: 1, 10: 1, 2**40: 2, 65_536: 0}
    df = spark.createDataFrame(
        [("a", *c) for c in counts.items()], "key string, id long, n int"
    )
    expected = str(sorted(member for member, n in counts.items() for _ in range(n)))
    assert_rows_equal(
        build_id_lists(df, ["key"], "id", {"ids": "n"}), [("a", expected)]
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_sparse_and_string_ids_are_sorted_with_bounded_bucket_count(spark, kind):
    id_col = F.xxhash64("id").cast(kind).alias("id")
    df = spark.range(5000).select(F.lit("a").alias("key"), id_col, F.lit(1).alias("n"))
    bucket_sizes = [
        row["count"] for row in df.groupBy(id_range_bucket(df, "id")).count().collect()
    ]
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 2500
    (result,) = build_id_lists(df, ["key"], "id", {"ids": "n"}).collect()
    assert json.loads(result.ids) == sorted(row.id for row in df.collect())


def test_id_lists_quote_string_ids(spark):
    df = spark.createDataFrame(
        [(1, 'b", c', 1), (1, "a", 2)], "key int, id string, n int"
    )
    assert_rows_equal(
        build_id_lists(df, ["key"], "id", {"ids": "n"}), [(1, r'["a", "a", "b\", c"]')]
    )


def test_lag_and_lead_work_within_and_across_hours(spark):
    rng = random.Random(5)
    start = datetime.datetime(2024, 1, 1)
    rows, expected = [], []
    for key in (1, 2):
        times = sorted(
            start + datetime.timedelta(minutes=m) for m in rng.sample(range(3000), 90)
        )
        values = [rng.choice([None, 1, 2, 3]) for _ in times]
        rows += [(key, *row) for row in zip(times, values)]
        lag_values, lead_values = [None, *values[:-1]], [*values[1:], None]
        expected += [(key, *row) for row in zip(times, values, lag_values, lead_values)]
    df = spark.createDataFrame(rows, "key int, time timestamp_ntz, value int")
    df = with_previous(df, "key", "time", F.col("value"), "before")
    assert_rows_equal(with_next(df, "key", "time", F.col("value"), "after"), expected)
