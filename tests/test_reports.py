"""Test reports against hand-calculated results on small datasets."""

import datetime
from decimal import Decimal

from tests.support import brute
from tests.support.compare import assert_rows_equal
from tests.support.tables import day, write_tables
from tillwise.metrics.products import GROWING, HOT, NICHE, NOT_PURCHASED
from tillwise.reports import queries

JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")


def build_member_changes(*changes: tuple[str, dict]) -> list[dict]:
    """Build change records, defaulting to upserts for member 1 with sequential change IDs."""
    defaults = {"op": "upsert", "member_id": 1, "is_member": True, "region": "N"}
    return [
        {**defaults, "change_id": n, "changed_at": ts, **overrides}
        for n, (ts, overrides) in enumerate(changes)
    ]


def test_region_revenue_uses_latest_address_before_order_date(spark, tmp_path):
    changes = build_member_changes(
        ("2024-01-10 00:00", {"city": "loses the tie"}),
        ("2024-01-10 00:00", {"city": "B"}),
        ("2024-01-12 09:00", {"city": "ignored", "op": "UPSERT"}),
        ("2024-01-20 09:00", {"city": None}),
        ("2024-01-22 09:00", {"city": "B", "is_member": False}),
        ("2024-01-24 09:00", {"op": "delete"}),
        ("2024-01-31 23:59", {"city": "b"}),
    )
    amounts = {"01-10": 1, "01-11": 2, "01-13": 4, "01-21": 8, "01-23": 16, "01-25": 32}
    orders = [
        {"date": f"2024-{date}", "revenue": amount} for date, amount in amounts.items()
    ]
    orders.append({"date": "2024-02-01", "revenue": None, "order_id": None})
    folder = write_tables(
        tmp_path,
        order_record=orders,
        member_info=[{"city": "A", "region": "N"}] * 2,
        member_change=changes + changes[1:2],
    )
    assert_rows_equal(
        queries.region_revenue_as_of(spark, folder),
        [
            (JANUARY, "A", "N", 2, 2, 1),
            (JANUARY, "B", "N", 6, 2, 1),
            (FEBRUARY, "b", "N", 0, 0, 1),
        ],
    )


def test_member_history_creates_version_only_for_tracked_changes(spark, tmp_path):
    changes = build_member_changes(
        ("2024-01-01 00:00", {"city": "A"}),
        ("2024-01-02 00:00", {"city": "A", "website_name": "not tracked"}),
        ("2024-01-03 00:00", {"op": "delete"}),
        ("2024-01-03 00:00", {"city": "a"}),
        ("2024-01-04 00:00", {"op": "delete"}),
        ("2024-01-05 00:00", {"op": None, "city": "ignored"}),
        ("2024-01-06 00:00", {"city": "a"}),
        ("2024-01-07 00:00", {"member_id": None}),
    )
    folder = write_tables(tmp_path, member_change=changes[::-1] + changes[:1])
    versions = [(1, 3, "A"), (3, 4, "a"), (6, None, "a")]

    def to_timestamp(day_of_month: int | None) -> datetime.datetime | None:
        return day_of_month and datetime.datetime(2024, 1, day_of_month)

    assert_rows_equal(
        queries.member_history(spark, folder),
        [
            (1, to_timestamp(start), to_timestamp(end), True, None, city, "N", not end)
            for start, end, city in versions
        ],
    )


def test_store_orders_are_attributed_to_last_online_order_in_prior_seven_days(
    spark, tmp_path
):
    online_orders = [
        {"date": "2024-01-10", "order_id": None, "source": "z"},
        {"date": "2024-01-10", "order_id": 5, "source": "B"},
        {"date": "2024-01-10", "order_id": 5, "source": "a", "website_name": None},
        {"date": "2024-01-12", "source": None},
    ]
    amounts = [("10", 1), ("11", 2), ("17", 4), ("17", 4), ("18", 16)]
    store_orders = [
        {"website_name": "0", "date": f"2024-01-{d}", "revenue": r} for d, r in amounts
    ]
    unmatched_order = {
        "website_name": "0",
        "date": "2024-01-11",
        "member_id": 2,
        "order_id": None,
    }
    store_orders.append({**unmatched_order, "revenue": None})
    folder = write_tables(tmp_path, order_record=online_orders + store_orders)
    assert_rows_equal(
        queries.online_to_store(spark, folder),
        [(JANUARY, "a", 10, 3, 1), (JANUARY, None, 17, 2, 2)],
    )


def test_rfm_scores_count_strictly_lower_ranked_members(spark, tmp_path):
    orders = [
        *[{"member_id": 1, "date": "2024-01-10", "revenue": 5}] * 2,
        {"member_id": 2, "date": "2024-01-10", "revenue": 10},
        {"member_id": 3, "date": "2024-01-05", "revenue": None, "order_id": None},
        {"member_id": 4, "date": "2024-01-01", "revenue": -1},
        {"member_id": None, "date": "2024-02-01"},
        {"member_id": 5, "date": "2024-02-01", "is_member": False},
    ]
    assert_rows_equal(
        queries.member_rfm(spark, write_tables(tmp_path, order_record=orders)),
        [
            (1, 0, 2, 10, 3, 4, 3),
            (2, 0, 1, 10, 3, 2, 3),
            (3, 5, 0, 0, 2, 1, 2),
            (4, 9, 1, -1, 1, 2, 1),
        ],
    )


def test_product_groups_are_recomputed_each_quarter(spark, tmp_path):
    quarters = [
        day("2024-02-29") - datetime.timedelta(days_ago)
        for days_ago in (270, 180, 90, 0)
    ]
    purchases = [
        *((product, 0, 1) for product in (1, 2, 3, 4)),
        (9, 1, 1),
        (2, 2, 2),
        (6, 3, "1.50"),
    ]
    lines = [
        {"product_id": p, "date": quarters[q], "sales": sales}
        for p, q, sales in purchases
    ]
    catalog = [{"product_id": product} for product in (1, 2, 6, None)]
    expected_groups = {
        1: [NICHE, HOT, NICHE, NICHE],
        2: [NICHE, NICHE, HOT, HOT],
        6: [NOT_PURCHASED, NOT_PURCHASED, NOT_PURCHASED, GROWING],
    }
    folder = write_tables(tmp_path, purchase_record=lines, product_info=catalog)
    assert_rows_equal(
        queries.product_group_history(spark, folder),
        [
            (p, *row)
            for p, history in expected_groups.items()
            for row in zip(quarters, history, [None, *history])
        ],
    )


def test_returns_are_matched_to_purchases_in_lifo_order(spark, messy):
    def chronological_key(line: dict) -> tuple:
        order_id = line["order_id"]
        return (
            line["date"] or JANUARY,
            line["sales"] < 0,
            order_id is None,
            order_id or 0,
            line["sales"],
        )

    stacks, expected = {}, []
    lines = [line for line in brute.read(messy, "purchase_record") if line["sales"]]
    for line in sorted(lines, key=chronological_key):
        key = (line["member_id"], line["product_id"])
        order_fields = (line["order_id"], line["date"])
        stack = [] if None in (*key, line["date"]) else stacks.setdefault(key, [])
        if line["sales"] > 0:
            stack.append((*order_fields, line["sales"]))
        else:
            matched_purchase = stack.pop() if stack else (None,) * 3
            days_to_return = (
                matched_purchase[1] and (line["date"] - matched_purchase[1]).days
            )
            expected.append(
                (*key, *order_fields, -line["sales"], *matched_purchase, days_to_return)
            )
    assert_rows_equal(queries.match_returns(spark, messy), expected)


def test_revenue_is_allocated_to_the_cent(spark, tmp_path):
    revenue_by_order = {1: "1.00", 2: "-0.05", 3: "7.00", 4: "9999999999999999.99"}
    lines = [(1, None, 1), (1, 5, -1), (1, 7, 1), (2, 1, 0), (2, 2, None), (9, 1, 1)]
    lines += [(4, product, revenue_by_order[4]) for product in (1, 2)]
    folder = write_tables(
        tmp_path,
        order_record=[
            {"order_id": order, "revenue": amount}
            for order, amount in revenue_by_order.items()
        ],
        purchase_record=[
            dict(zip(("order_id", "product_id", "sales"), line)) for line in lines
        ],
    )
    expected = [
        (1, None, "0.33"),
        (1, 5, "0.34"),
        (1, 7, "0.33"),
        (2, 1, "-0.03"),
        (2, 2, "-0.02"),
    ]
    expected += [
        (3, None, "7"),
        (4, 1, "5000000000000000"),
        (4, 2, "4999999999999999.99"),
    ]
    assert_rows_equal(
        queries.allocate_order_revenue(spark, folder).drop("sales"),
        [(order, product, Decimal(amount)) for order, product, amount in expected],
    )
