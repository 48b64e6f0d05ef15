"""Test frequent itemsets and sequences against brute force, including a buyer of every category."""

import json
import random
from collections import Counter
from itertools import combinations, product

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import write_tables
from tillwise.mining import queries

CATEGORIES = range(8)


@pytest.fixture(scope="module")
def baskets() -> dict[tuple, set]:
    rng = random.Random(1)
    random_baskets = {
        (member, date): set(
            rng.choices(CATEGORIES, weights=[2**-n for n in CATEGORIES], k=4)
        )
        for member in range(1, 30)
        for date in range(1, rng.randint(2, 6))
    }
    return random_baskets | {(0, date): set(CATEGORIES) for date in range(1, 4)}


@pytest.fixture(scope="module")
def folder(baskets, tmp_path_factory) -> str:
    lines = [
        {
            "member_id": member,
            "order_id": member,
            "date": f"2024-01-0{date}",
            "product_id": item,
        }
        for (member, date), items in baskets.items()
        for item in items
    ]
    catalog = [{"product_id": item, "category_id": item} for item in CATEGORIES]
    base_dir = tmp_path_factory.mktemp("lines")
    return write_tables(base_dir, purchase_record=lines, product_info=catalog)


def assert_frequent_patterns(patterns_df, support_counts: Counter) -> None:
    actual = {
        tuple(json.loads(row[0])): row[2] for row in collect_sorted_rows(patterns_df)
    }
    assert actual == {
        pattern: count for pattern, count in support_counts.items() if count >= 5
    }


def test_itemsets_match_brute_force(spark, baskets, folder):
    support_counts = Counter(
        subset
        for items in baskets.values()
        for size in range(2, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    assert_frequent_patterns(queries.frequent_itemsets(spark, folder), support_counts)


def test_sequences_match_brute_force(spark, baskets, folder):
    member_sequences = {
        (member, sequence)
        for member in range(30)
        for size in (2, 3)
        for dates in combinations(range(1, 6), size)
        for sequence in product(*(baskets.get((member, date), ()) for date in dates))
    }
    assert_frequent_patterns(
        queries.category_sequences(spark, folder),
        Counter(s for _, s in member_sequences),
    )
