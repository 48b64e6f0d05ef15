"""Sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import brute
from tests.support.compare import collect_sorted_rows
from tests.support.tables import day
from tillwise.runtime.scratch import materialize
from tillwise.sketches import buyers, queries


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(value, values: list, quantile: float, error: float) -> None:
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_buyers_per_category_and_period(spark, folder):
    categories_by_product = brute.load_categories(folder)
    exact = defaultdict(set)
    for line in brute.drop_nulls(
        brute.read(folder, "purchase_record"), "date", "member_id"
    ):
        month = line["date"].replace(day=1)
        for category in categories_by_product[line["product_id"]]:
            for period in (
                ("month", month),
                ("year", month.replace(month=1)),
                ("all", None),
            ):
                exact[(category, *period)].add(line["member_id"])
    rows = collect_sorted_rows(queries.approx_item_buyers(spark, folder))
    assert len(rows) == len(exact)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(
        {key: len(members) for key, members in exact.items()}, rel=0.04
    )


def test_outlet_overlap(spark, folder):
    exact = defaultdict(set)
    for order in brute.drop_nulls(
        brute.read(folder, "order_record"), "member_id", "website_name"
    ):
        site = order["website_name"]
        outlet_type, name = (
            ("store", order["source"]) if site == "0" else ("site", site)
        )
        if order["is_member"] and name is not None:
            exact[f"{outlet_type}:{name}"].add(order["member_id"])
    # A sketch is exact until it reaches capacity.
    assert collect_sorted_rows(queries.approx_store_overlap(spark, folder)) == [
        (a, b, len(exact[a]), len(exact[b]), len(exact[a] & exact[b]))
        for a, b in combinations(sorted(exact), 2)
    ]


def test_high_cardinality_estimates_are_within_tolerance(spark):
    synthetic_df = spark.range(400_000).selectExpr(
        "id % 300000 AS member_id",
        "if(id < 200000, 'app', 'web') AS website_name",
        "date_add(DATE'2024-01-01', int(id % 7)) AS date",
        "true AS is_member",
        "'ad' AS source",
        "1 AS product_id",
    )
    df = materialize(synthetic_df)
    (overlap,) = collect_sorted_rows(buyers.estimate_outlet_overlap(df))
    assert overlap[2:] == pytest.approx((200_000, 200_000, 100_000), rel=0.05)
    catalog = spark.createDataFrame([(1, 1)], "product_id int, category_id int")
    estimates = collect_sorted_rows(
        buyers.buyers_per_period(buyers.daily_buyer_sketches(df, catalog))
    )
    assert [row[3] for row in estimates] == pytest.approx([300_000] * 3, rel=0.03)


def test_order_value_quantiles(spark, folder):
    exact = defaultdict(list)
    for order in brute.drop_nulls(
        brute.read(folder, "order_record"), "date", "revenue"
    ):
        exact[order["date"].replace(day=1), order["website_name"] != "0"].append(
            order["revenue"]
        )
    rows = collect_sorted_rows(queries.approx_order_value_quantiles(spark, folder))
    assert [row[:3] for row in rows] == [
        (*key, len(exact[key])) for key in sorted(exact)
    ]
    for row in rows:
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(value, exact[row[:2]], quantile, error=0.001)


def test_hot_products(spark, folder):
    rows = collect_sorted_rows(queries.approx_hot_products(spark, folder))
    lines = brute.drop_nulls(brute.read(folder, "purchase_record"), "date")
    by_product = brute.group_by(
        [line for line in lines if line["date"] > day("2023-02-28")], "product_id"
    )
    expected = sorted(
        (*key, brute.sum_column(group, "sales")) for key, group in by_product.items()
    )
    assert [row[:2] for row in rows] == expected
    assert all(is_hot == (sales > threshold) for _, sales, threshold, is_hot in rows)
    thresholds = {row[2] for row in rows}
    assert len(thresholds) <= 1
    for threshold in thresholds:
        assert_near_quantile(threshold, [row[1] for row in rows], 0.8, error=0.001)


def test_frequent_pairs(spark, folder):
    exact = brute.count_product_pairs(folder)
    num_baskets = len(brute.load_baskets(folder))
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.approx_frequent_pairs(spark, folder))
    }
    assert {
        pair for pair, count in exact.items() if count * 1000 >= num_baskets
    } <= actual.keys()
    assert all(
        count == exact[pair] and count * 2000 >= num_baskets
        for pair, count in actual.items()
    )
