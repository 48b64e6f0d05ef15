"""Test that drill-down queries expose the intermediate data used by the metrics."""

from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.tables import day, write_tables
from tillwise.drilldown import inputs, members, products
from tillwise.metrics.products import GROWING, HOT


def test_duplicate_catalog_rows_are_counted_consistently_with_product_groups(
    spark, tmp_path
):
    sales = {1: 60, 2: 100, 3: 1, 4: 1, 5: 1}
    lines = [
        {"product_id": product_id, "sales": amount}
        for product_id, amount in sales.items()
    ]
    catalog = [{"product_id": product_id} for product_id in (1, 1, 2, 3, 3, 4, 5)]
    folder = write_tables(tmp_path, purchase_record=lines, product_info=catalog)
    reasons_df = products.product_group_reasons(spark, folder).distinct()
    groups = dict(collect_sorted_rows(reasons_df.select("product_id", "group")))
    assert (groups[1], groups[2], groups[3]) == (HOT, GROWING, GROWING)
    assert_rows_equal(products.best_selling_fifth(spark, folder), [(1, 120, 1)])
    yearly_sales = collect_sorted_rows(reasons_df.select("product_id", "sales"))
    assert_rows_equal(products.yearly_product_sales(spark, folder), yearly_sales)
    period_sales = collect_sorted_rows(
        reasons_df.select("product_id", "previous_sales", "current_sales")
    )
    assert_rows_equal(products.product_period_sales(spark, folder), period_sales)
    assert_rows_equal(products.growing_products(spark, folder), period_sales[:3])


def test_catalog_join_preserves_all_line_items(spark, tmp_path):
    lines = [{"date": None}, {"product_id": None}, {"product_id": 9}]
    catalog = [{"product_id": 1}, {"product_id": 1}, {"product_id": None}]
    folder = write_tables(tmp_path, purchase_record=lines, product_info=catalog)
    matches_df = inputs.catalog_matches(spark, folder).select(
        "product_id", "is_catalogued"
    )
    assert_rows_equal(matches_df, [(1, True), (1, True), (None, False), (9, False)])


def test_null_key_orders_are_preserved_without_previous_order_date(spark, tmp_path):
    keys = [{}, {"member_id": None}, {"member_id": 2, "website_name": None}]
    orders = [
        {**key, "date": date}
        for key in keys
        for date in ("2024-01-01", "2024-01-05", None)
    ]
    folder = write_tables(tmp_path, order_record=orders)
    for query, expected_members in (
        (members.previous_order_dates, [1, 2]),
        (members.previous_site_order_dates, [1]),
    ):
        rows = collect_sorted_rows(query(spark, folder))
        assert len(rows) == len(orders)
        assert [(r[0], r[-1]) for r in rows if r[-1]] == [
            (m, day("2024-01-01")) for m in expected_members
        ]
