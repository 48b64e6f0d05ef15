"""Test metrics against hand-calculated results on a small synthetic dataset."""

import csv
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import write_tables
from tillwise.drilldown.members import order_intervals_by_date
from tillwise.metrics.products import (
    GROWING,
    HOT,
    NICHE,
    NOT_PURCHASED,
    GroupRules,
    product_group,
)
from tillwise.plans.refresh import refresh
from tillwise.sinks.folder import FolderSink
from tillwise.sources.dataset import load

SOURCES = {
    "order_record": """
        order_id,date,time,website_name,source,is_member,member_id,city,region,revenue
        101,2024-01-31,09:15:00,web,ad,True,1,A,N,100
        102,2024-02-01,09:59:59,0,s1,True,1,,,50
        103,2024-02-01,23:00:00,web,ad,True,1,B,S,30
        104,2024-02-01,09:00:00,0,s1,False,,,,20
        105,2024-02-01,10:00:00,0,s2,,,,,7
        106,2024-02-01,23:30:00,web,ad,True,1,B,S,10
        107,2024-02-02,00:00:00,,mail,True,2,B,S,40
        108,2024-02-02,12:00:00,web,ad,True,3,A,N,
        109,2024-02-03,12:00:00,web,,True,4,A,N,5
    """,
    "member_info": """
        member_id,is_member,register_date,gender,birth_date,city,region,website_name
        1,True,2024-01-01,F,1998-08-08,A,N,web
        2,True,2024-01-01,M,,B,S,0
        3,True,2024-02-10,F,2010-01-01,A,N,web
        4,False,2024-01-05,M,1980-01-01,B,S,web
    """,
    "purchase_record": """
        order_id,date,website_name,member_id,product_id,sales
        201,2024-02-29,web,1,1,500
        201,2024-02-29,web,1,1,500
        201,2024-02-29,web,1,2,150
        201,2024-02-29,web,1,3,149
        202,2024-02-29,web,,1,10
        202,2024-02-29,web,,99,10
        203,2023-12-01,0,2,2,100
        203,2023-12-01,0,2,3,100
        204,2023-09-03,0,2,4,0
        205,2023-09-02,0,2,5,0
        206,2023-02-28,0,2,6,9999
    """,
    "product_info": """
        product_id,brand_id,category_id,business_id
        1,10,1,1
        2,10,1,1
        3,20,1,1
        4,20,1,1
        5,30,1,1
        6,30,1,1
        7,30,1,1
    """,
}
EXPECTED = {
    "revenue_overview": """
        2024-01-01,0,0,0,0,0,1,1
        2024-01-01,web,0,0,0,0,1,1
        2024-01-31,web,100,1,0,0,0,1
        2024-02-01,0,50,1,20,1,0,1
        2024-02-01,web,40,2,0,0,0,1
        2024-02-02,web,0,1,0,0,0,1
        2024-02-03,web,5,1,0,0,0,1
        2024-02-10,web,0,0,0,0,1,2
    """,
    "region_revenue": """
        2024-01-31,True,A,N,100,1,shipping
        2024-02-01,True,B,S,40,2,shipping
        2024-02-02,True,A,N,0,1,shipping
        2024-02-02,True,B,S,40,1,shipping
        2024-02-03,True,A,N,5,1,shipping
        2024-01-31,True,A,N,100,1,member
        2024-02-01,False,A,N,50,1,member
        2024-02-01,True,A,N,40,2,member
        2024-02-02,True,A,N,0,1,member
        2024-02-02,True,B,S,40,1,member
    """,
    "source_revenue": """
        2024-01-31,True,ad,100
        2024-02-01,True,ad,40
        2024-02-02,True,ad,0
        2024-02-02,True,mail,40
        2024-02-01,False,會員,50
        2024-02-01,False,非會員,20
    """,
    "store_revenue": """
        2024-02-01,s1,70
        2024-02-01,s2,7
    """,
    "hourly_revenue_store": """
        2024-02-01,9,70
        2024-02-01,10,7
    """,
    "hourly_revenue": """
        2024-01-31,web,9,100,1
        2024-02-01,0,9,50,1
        2024-02-01,web,23,40,2
        2024-02-02,web,12,0,1
        2024-02-03,web,12,5,1
    """,
    "member_revenue_info": """
        2024-01-31,True,1,F,16-25,True,100,1
        2024-02-01,False,1,F,26-35,False,50,1
        2024-02-01,True,1,F,26-35,False,40,2
        2024-02-02,True,2,M,,False,40,1
        2024-02-02,True,3,F,<16,True,0,1
    """,
    "member_order_interval": """
        2024-01-31,web,1,,
        2024-02-01,0,1,1,
        2024-02-01,web,1,0,1
        2024-02-01,web,1,0,0
        2024-02-02,,2,,
        2024-02-02,web,3,,
        2024-02-03,web,4,,
    """,
    "daily_members": """
        2024-01-01,0,1,[2],[]
        2024-01-01,web,1,[1],[]
        2024-01-31,web,1,[],[1]
        2024-02-01,0,1,[],[1]
        2024-02-01,web,1,[],"[1, 1]"
        2024-02-02,web,1,[],[3]
        2024-02-03,web,1,[],[4]
        2024-02-10,web,2,[3],[]
    """,
    "product_sales": """
        2023-02-28,False,6,9999,1,1
        2023-09-02,False,5,0,1,1
        2023-09-03,False,4,0,1,1
        2023-12-01,False,2,100,1,1
        2023-12-01,False,3,100,1,1
        2024-02-29,True,1,1010,2,1
        2024-02-29,True,2,150,1,1
        2024-02-29,True,3,149,1,1
        2024-02-29,True,99,10,1,0
    """,
    "product_concurrent": """
        2023-12-01,False,2,3,1
        2024-02-29,True,1,2,1
        2024-02-29,True,1,3,1
        2024-02-29,True,1,99,1
        2024-02-29,True,2,3,1
    """,
    "brand_concurrent": """
        2023-12-01,False,10,20,1
        2024-02-29,True,10,20,1
    """,
    "category_concurrent": "",
    "product_group": """
        1,熱銷
        2,成長
        3,小眾
        4,成長
        5,小眾
        6,未購買
        7,未購買
    """,
}


def parse_csv_rows(text: str) -> list[list[str]]:
    return list(csv.reader(line.strip() for line in text.strip().splitlines()))


def parse_csv_records(text: str) -> list[dict]:
    header, *rows = parse_csv_rows(text)
    literals = {"": None, "True": True, "False": False}
    return [
        {
            name: int(v) if v.isdigit() else literals.get(v, v)
            for name, v in zip(header, row)
        }
        for row in rows
    ]


def format_csv_value(value) -> str:
    return (
        f"{value:.0f}"
        if isinstance(value, Decimal)
        else "" if value is None else str(value)
    )


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> FolderSink:
    base_dir = tmp_path_factory.mktemp("by_hand")
    folder = write_tables(
        base_dir, **{table: parse_csv_records(text) for table, text in SOURCES.items()}
    )
    sink = FolderSink(spark, str(base_dir / "results"))
    refresh(load(spark, folder), sink)
    return sink


@pytest.mark.parametrize("table", EXPECTED)
def test_published_table_matches_expected_rows(published, table):
    actual = [
        [format_csv_value(value) for value in row]
        for row in collect_sorted_rows(published.read(table))
    ]
    assert sorted(actual) == sorted(parse_csv_rows(EXPECTED[table]))


def collect_product_groups(
    spark, folder, sales: dict, catalog: list, rules=GroupRules()
) -> list[tuple]:
    lines = [
        {"product_id": product, "sales": amount} for product, amount in sales.items()
    ]
    catalog_rows = [{"product_id": product} for product in catalog]
    data = load(
        spark, write_tables(folder, purchase_record=lines, product_info=catalog_rows)
    )
    return collect_sorted_rows(product_group(data.lines, data.catalog, rules))


def test_hot_group_breaks_ties_by_lowest_product_id(spark, tmp_path):
    actual = collect_product_groups(
        spark, tmp_path, dict.fromkeys([5, 4, 3, 2, 1], 1), [1, 2, None]
    )
    assert actual == [(None, NOT_PURCHASED), (1, HOT), (2, NICHE)]


def test_hot_ranking_includes_products_missing_from_catalog(spark, tmp_path):
    assert collect_product_groups(
        spark, tmp_path, {1: 9, 2: 1, 3: 1, 4: 1, 99: 10}, [1]
    ) == [(1, GROWING)]


def test_duplicate_catalog_rows_double_count_sales(spark, tmp_path):
    actual = collect_product_groups(
        spark, tmp_path, {1: 6, 2: 10, 3: 1, 4: 1, 5: 1}, [1, 1, 2]
    )
    assert actual == [(1, HOT), (1, HOT), (2, GROWING)]


def test_group_rules_are_configurable(spark, tmp_path):
    rules = GroupRules(hot_fraction=Fraction(1, 2), growth_factor=Fraction(3))
    assert collect_product_groups(spark, tmp_path, {1: 9, 2: 2}, [1, 2], rules) == [
        (1, HOT),
        (2, NICHE),
    ]


def test_order_intervals_sort_null_dates_and_members_last(spark, messy):
    rows = order_intervals_by_date(spark, messy).collect()
    keys = [
        (r.date is None, str(r.date), r.member_id is None, r.member_id or 0)
        for r in rows
    ]
    assert keys == sorted(keys)
