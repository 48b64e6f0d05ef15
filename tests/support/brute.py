"""Pure Python reference implementations of shared logic, for queries with no SQL definition."""

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq


def read(folder: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def drop_nulls(rows: list[dict], *columns: str) -> list[dict]:
    return [row for row in rows if all(row[name] is not None for name in columns)]


def group_by(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    """Group rows by ``columns``, dropping rows with a null in any grouping column."""
    groups = defaultdict(list)
    for row in drop_nulls(rows, *columns):
        groups[tuple(row[name] for name in columns)].append(row)
    return dict(groups)


def sum_column(rows: list[dict], column: str = "revenue"):
    return sum(row[column] or 0 for row in rows)


def member_orders(folder: str | Path) -> list[dict]:
    orders = drop_nulls(read(folder, "order_record"), "member_id", "date")
    return [order for order in orders if order["is_member"]]


def load_baskets(folder: str | Path) -> dict[tuple, set]:
    """Return the distinct product IDs for each (date, channel, order ID)."""
    baskets = defaultdict(set)
    for line in drop_nulls(
        read(folder, "purchase_record"), "date", "order_id", "product_id"
    ):
        basket_key = (line["date"], line["website_name"] != "0", line["order_id"])
        baskets[basket_key].add(line["product_id"])
    return dict(baskets)


def count_product_pairs(folder: str | Path) -> Counter:
    baskets = load_baskets(folder).values()
    return Counter(
        pair for products in baskets for pair in combinations(sorted(products), 2)
    )


def load_categories(folder: str | Path) -> dict[int, set]:
    categories_by_product = defaultdict(set)
    for row in drop_nulls(read(folder, "product_info"), "product_id", "category_id"):
        categories_by_product[row["product_id"]].add(row["category_id"])
    return categories_by_product
