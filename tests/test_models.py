"""Test that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

import datetime
import json
import math
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import brute
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.tables import write_tables
from tillwise.models import (
    categories,
    members,
    missions,
    queries,
    recommendations,
    stores,
    switching,
)
from tillwise.registry import TOPICS
from tillwise.runtime.concurrency import map_concurrently
from tillwise.sources.dataset import load


@pytest.fixture(params=["sample", "messy"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(folder, sample) -> bool:
    """Return whether the dataset has a learnable signal; the messy tables are purely random."""
    return folder == sample


def split(
    rows: list[dict], holdout_days: int
) -> tuple[datetime.date, list[dict], list[dict]]:
    cutoff = max(row["date"] for row in rows) - datetime.timedelta(holdout_days)
    train = [row for row in rows if row["date"] <= cutoff]
    return cutoff, train, [row for row in rows if row["date"] > cutoff]


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    differences = scores[labels][:, None] - scores[~labels]
    return (np.sign(differences).mean() + 1) / 2


@pytest.mark.parametrize("name", TOPICS["models"])
def test_empty_input_returns_no_rows(spark, empty, name):
    assert collect_sorted_rows(TOPICS["models"][name](spark, empty)) == []


@pytest.mark.parametrize("name", TOPICS["models"])
def test_identical_customers_give_finite_results(spark, tmp_path, name):
    dates = ("2023-01-01", "2023-09-01", "2024-01-01")
    rows = [
        {"member_id": member, "order_id": member, "date": date, "website_name": "0"}
        for member in range(40)
        for date in dates
        if member % 2 or date != dates[1]
    ]
    catalog = [{"product_id": product, "category_id": 1} for product in (1, 2)]
    folder = write_tables(
        tmp_path, order_record=rows, purchase_record=rows, product_info=catalog
    )
    values = [
        value
        for row in collect_sorted_rows(TOPICS["models"][name](spark, folder))
        for value in row
    ]
    assert None not in values and all(
        math.isfinite(v) for v in values if isinstance(v, float)
    )


def test_segments(spark, folder, is_realistic):
    orders = brute.member_orders(folder)
    latest_date = max(order["date"] for order in orders)
    segments_df = queries.member_segments(spark, folder)
    expected = [
        (
            member,
            min((latest_date - order["date"]).days for order in member_orders),
            len(member_orders),
            brute.sum_column(member_orders),
            np.mean([order["website_name"] != "0" for order in member_orders]),
        )
        for (member,), member_orders in brute.group_by(orders, "member_id").items()
    ]
    assert_rows_equal(segments_df.drop("segment"), expected)
    _, recency, frequency, revenue, online_share, labels = np.array(
        collect_sorted_rows(segments_df), dtype=float
    ).T
    features = np.column_stack(
        [recency, np.log1p(frequency), np.log1p(revenue.clip(0)), online_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels.astype(int)]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()
    assert not is_realistic or list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_churn(spark, folder, is_realistic):
    cutoff, train, holdout = split(brute.member_orders(folder), 90)
    retained_members = {order["member_id"] for order in holdout}
    backtest = members.member_churn(load(spark, folder).orders)
    rows = collect_sorted_rows(backtest.predictions)
    assert [row[:3] for row in rows] == sorted(
        (
            member,
            min((cutoff - order["date"]).days for order in member_orders),
            member not in retained_members,
        )
        for (member,), member_orders in brute.group_by(train, "member_id").items()
    )
    _, recency, churned, predicted = np.array(rows, dtype=float).T
    assert 0 <= predicted.min() and predicted.max() <= 1
    assert backtest.scores["squared_error"] == pytest.approx(
        ((predicted - churned) ** 2).mean()
    )
    if is_realistic:
        assert backtest.scores["squared_error"] < 0.8 * churned.var()
        assert roc_auc(predicted, churned > 0) > roc_auc(recency, churned > 0)


def test_member_value(spark, folder, is_realistic):
    _, train, holdout = split(brute.member_orders(folder), 90)
    holdout_by_member = brute.group_by(holdout, "member_id")
    rows = collect_sorted_rows(queries.member_value_forecast(spark, folder))
    assert [row[:3] for row in rows] == sorted(
        (
            *key,
            brute.sum_column(member_orders),
            brute.sum_column(holdout_by_member.get(key, [])),
        )
        for key, member_orders in brute.group_by(train, "member_id").items()
    )
    _, _, actual, predicted = np.array(rows, dtype=float).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    if is_realistic:
        assert ((predicted - actual) ** 2).mean() < 0.7 * actual.var()
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize("history_days", [100, 120, 175, 190, 240, 1000])
def test_member_models_beat_baselines_across_history_lengths(
    spark, large, history_days
):
    last_day = F.lit(datetime.date(2024, 2, 29))
    orders_df = load(spark, large).orders.filter(
        F.datediff(last_day, "date") < history_days
    )
    churn = members.member_churn(orders_df)
    value = members.member_value_forecast(orders_df)
    _, recency, churned, predicted = np.array(
        collect_sorted_rows(churn.predictions), dtype=float
    ).T
    assert len(churned) >= 1000
    assert roc_auc(predicted, churned > 0) > roc_auc(recency, churned > 0)
    for scores in (churn.scores, value.scores):
        assert scores["squared_error"] < scores["best_constant_squared_error"]
    assert value.scores["predicted_total"] == pytest.approx(
        value.scores["actual_total"], rel=0.3
    )


def test_store_forecast(spark, folder, is_realistic):
    orders = brute.drop_nulls(brute.read(folder, "order_record"), "date", "source")
    cutoff, train, holdout = split(
        [order for order in orders if order["website_name"] == "0"], 28
    )
    daily_orders = brute.group_by(train + holdout, "source", "date")

    def get_revenue(store: str, days_after_cutoff: int):
        return brute.sum_column(
            daily_orders.get(
                (store, cutoff + datetime.timedelta(days_after_cutoff)), []
            )
        )

    rows = collect_sorted_rows(queries.store_revenue_forecast(spark, folder))
    assert [row[:4] for row in rows] == [
        (
            store,
            cutoff + datetime.timedelta(n),
            get_revenue(store, n),
            get_revenue(store, -(-n % 7)),
        )
        for store in sorted({order["source"] for order in train})
        for n in range(1, 29)
    ]
    actual, naive, forecast = np.array([row[2:] for row in rows], dtype=float).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    if is_realistic:
        assert ((forecast - actual) ** 2).sum() < 0.75 * ((naive - actual) ** 2).sum()


def test_store_forecast_is_robust_to_prior_year_revenue_spike(spark, sample):
    is_bulk_posted = (F.col("order_id") % 3 == 0) & (F.col("date") < "2023-01-01")
    posting_date = F.when(is_bulk_posted, F.lit(datetime.date(2023, 2, 14))).otherwise(
        F.col("date")
    )
    orders_df = load(spark, sample).orders.withColumn("date", posting_date)
    scores = stores.store_revenue_forecast(orders_df).scores
    assert scores["squared_error"] < 0.75 * scores["naive_squared_error"]


def test_recommendations(spark, folder, is_realistic):
    lines = brute.drop_nulls(
        brute.read(folder, "purchase_record"), "member_id", "product_id", "date"
    )
    _, train, holdout = split(lines, 90)
    train_pairs, holdout_pairs = (
        set(brute.group_by(rows, "member_id", "product_id"))
        for rows in (train, holdout)
    )
    buyer_counts = Counter(product for _, product in train_pairs)
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    data = load(spark, folder)
    backtest = recommendations.product_recommendations(data.lines, data.catalog)
    recs_by_member = defaultdict(list)
    for member, *entry in collect_sorted_rows(backtest.predictions):
        recs_by_member[member].append(entry)
    baseline = set()
    for member in {member for member, _ in train_pairs} | recs_by_member.keys():
        candidates = [
            product for product in by_popularity if (member, product) not in train_pairs
        ]
        baseline |= {(member, product) for product in candidates[:10]}
        ranks, products, scores, hits = (
            [entry[i] for entry in recs_by_member[member]] for i in range(4)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1))
        assert len(set(products).intersection(candidates)) == len(products)
        assert scores == sorted(scores, reverse=True)
        assert hits == [(member, product) in holdout_pairs for product in products]
    assert backtest.scores["most_popular_hits"] == len(baseline & holdout_pairs)
    if is_realistic:
        recommended = {
            entry[1] for entries in recs_by_member.values() for entry in entries
        }
        assert backtest.scores["hits"] >= len(baseline & holdout_pairs)
        assert len(recommended) >= 2.5 * len({product for _, product in baseline})


@pytest.mark.parametrize(
    ("model", "table", "cutoff", "outcomes"),
    [
        (members.member_churn, "order_record", "2023-12-01", ["churned"]),
        (
            members.member_value_forecast,
            "order_record",
            "2023-12-01",
            ["actual_revenue"],
        ),
        (
            stores.store_revenue_forecast,
            "order_record",
            "2024-02-01",
            ["actual_revenue"],
        ),
        (
            recommendations.product_recommendations,
            "purchase_record",
            "2023-12-01",
            ["hit"],
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample, model, table, cutoff, outcomes
):
    source_df = load(spark, sample).table(table)
    if model is recommendations.product_recommendations:
        model = partial(model, catalog=load(spark, sample).catalog)
    shift = (F.col("date") > cutoff).cast("int")
    perturbed_cols = {"member_id", "product_id", "revenue"}.intersection(
        source_df.columns
    )
    perturbed_df = source_df.withColumns(
        {name: F.col(name) + shift for name in perturbed_cols}
    )
    original, perturbed = map_concurrently(spark, model, [source_df, perturbed_df])
    assert original.scores != perturbed.scores
    assert_rows_equal(
        original.predictions.drop(*outcomes),
        collect_sorted_rows(perturbed.predictions.drop(*outcomes)),
    )


def test_category_suggestions(spark, folder, is_realistic):
    categories_by_product = brute.load_categories(folder)
    data = load(spark, folder)
    backtest = categories.product_category_suggestions(data.lines, data.catalog)
    rows = collect_sorted_rows(backtest.predictions)
    expected = []
    for (product,) in sorted(
        brute.group_by(brute.read(folder, "purchase_record"), "product_id")
    ):
        if len(categories_by_product[product]) == 1:
            expected.append(
                (
                    product,
                    "train" if product % 5 else "test",
                    *categories_by_product[product],
                )
            )
        else:
            expected.append((product, "unlabelled", None))
    assert [row[:3] for row in rows] == expected
    train_labels = {label for _, split_name, label in expected if split_name == "train"}
    assert all(row[3] in train_labels and 0 <= row[4] <= 1 for row in rows)
    accuracy = np.mean([row[2] == row[3] for row in rows if row[1] == "test"])
    assert backtest.scores["accuracy"] == pytest.approx(accuracy)
    assert not is_realistic or accuracy > 0.6


def test_holdout_labels_do_not_leak_into_category_suggestions(spark, tiny):
    data = load(spark, tiny)
    shift = (F.col("product_id") % 5 == 0).cast("int")
    relabelled_df = data.catalog.withColumn("category_id", F.col("category_id") + shift)
    original_df, perturbed_df = (
        categories.product_category_suggestions(data.lines, catalog_df).predictions
        for catalog_df in (data.catalog, relabelled_df)
    )
    assert_rows_equal(
        original_df.drop("known_category"),
        collect_sorted_rows(perturbed_df.drop("known_category")),
    )


def test_every_categorized_basket_has_valid_mission_distribution(spark, messy):
    categories_by_product = brute.load_categories(messy)
    rows = collect_sorted_rows(queries.basket_missions(spark, messy))
    baskets = brute.load_baskets(messy).items()
    assert [row[:3] for row in rows] == sorted(
        k for k, v in baskets if any(map(categories_by_product.get, v))
    )
    for *_, top_mission, _, weights in ((*row[:5], row[5:]) for row in rows):
        assert (
            sum(weights) == pytest.approx(1)
            and min(weights) >= 0
            and weights[top_mission] == max(weights)
        )


def test_recovers_known_missions_from_synthetic_baskets(spark, tmp_path):
    rng = random.Random(2)
    topics = [range(start, start + 4) for start in (10, 20, 30)]
    lines = [
        {"order_id": order, "product_id": product}
        for order in range(900)
        for product in [*rng.sample(topics[order % 3], 2), *rng.choice([[], [1]])]
    ]
    catalog = [{"product_id": product, "category_id": product} for product in range(40)]
    data = load(
        spark, write_tables(tmp_path, purchase_record=lines, product_info=catalog)
    )
    backtest = missions.basket_missions(data.lines, data.catalog, missions=3)
    assert backtest.scores["coherence"] > 2 * backtest.scores["chance_coherence"]
    rows = collect_sorted_rows(backtest.predictions)
    actual = {(row[2] % 3, *sorted(json.loads(row[4]))) for row in rows}
    assert actual == {(topic_id, *topic) for topic_id, topic in enumerate(topics)}


def test_delivery_missions_and_substitutes_beat_baselines(spark, large):
    data = load(spark, large)
    deliveries_df = data.table("delivery_record")
    mission_scores = missions.delivery_missions(deliveries_df, data.catalog).scores
    assert mission_scores["coherence"] > 1.5 * mission_scores["chance_coherence"]
    substitute_scores = switching.switching_substitutes(
        deliveries_df, data.catalog
    ).scores
    assert (
        substitute_scores["switches"] > 1.2 * substitute_scores["best_seller_switches"]
    )


def test_substitutes_rank_by_switches_then_price_similarity_then_popularity(
    spark, tmp_path
):
    original, switched_to, same_price, best_seller, holdout_switch = range(1, 6)
    prices = {
        original: 2,
        switched_to: 9,
        same_price: 2,
        best_seller: 50,
        holdout_switch: 90,
    }
    history = [
        *(
            (1, f"2024-01-0{n}", original if n % 2 else switched_to)
            for n in range(1, 7)
        ),
        *((member, "2024-01-01", best_seller) for member in range(10, 20)),
        (None, "2024-01-01", same_price),
        (3, "2024-01-01", holdout_switch),
        (2, "2024-01-01", original),
        (2, "2024-01-09", holdout_switch),
    ]
    rows = [
        {"member_id": member, "date": date, "product_id": item, "sales": prices[item]}
        for member, date, item in history
    ]
    catalog = [{"product_id": item, "category_id": 1} for item in prices]
    data = load(
        spark, write_tables(tmp_path, delivery_record=rows, product_info=catalog)
    )
    backtest = switching.switching_substitutes(
        data.table("delivery_record"), data.catalog, 5, 1
    )
    substitutes_df = backtest.predictions.filter(F.col("product_id") == original)
    assert_rows_equal(
        substitutes_df.select(
            "rank", "substitute_id", F.floor("score"), "later_switches"
        ),
        [
            (1, switched_to, 1, 0),
            (2, same_price, 0, 0),
            (3, best_seller, 0, 0),
            (4, holdout_switch, 0, 1),
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.delivery_missions, queries.delivery_substitutes]
)
def test_messy_deliveries_produce_unique_keys_and_no_nulls(spark, messy, query):
    rows = collect_sorted_rows(query(spark, messy))
    assert len({row[:2] for row in rows}) == len(rows) > 0
    assert not any(None in row for row in rows)
