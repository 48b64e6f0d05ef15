"""Personalized product recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.scores import settled
from tillwise.models.backtest import Backtest, hold_out
from tillwise.operators.aggregates import global_aggregate, union_by_name
from tillwise.operators.catalog import get_product_categories
from tillwise.operators.expansion import repeat_rows
from tillwise.operators.filters import drop_nulls
from tillwise.operators.ranking import with_rank, top_n_per_group
from tillwise.operators.sizing import spread
from tillwise.runtime.scratch import materialize

HOLDOUT_DAYS = 90
# Smooth each buyer's preferences with this many pseudo-purchases from the global distribution.
PRIOR_PURCHASES = 20

_PURCHASE_KEYS = ["member_id", "product_id"]


def product_recommendations(
    lines: DataFrame,
    catalog: DataFrame,
    count: int = 10,
    held_out_days: int = HOLDOUT_DAYS,
) -> Backtest:
    """Recommend the top ``count`` products that each buyer has not purchased by the cutoff.

    Purchases are pooled by category. The score is proportional to the purchase probability: the
    buyer's historical share of a category times the product's share of that category among all
    buyers. The top N is exact even though few candidates are scored per buyer, because only best
    sellers in the buyer's own categories can outrank the overall best sellers.
    """
    valid_lines = drop_nulls(lines, *_PURCHASE_KEYS, "date")
    purchases, cutoff = hold_out(
        valid_lines.groupBy(*_PURCHASE_KEYS).agg(
            F.min("date").alias("since"), F.max("date").alias("date")
        ),
        held_out_days,
    )
    train = purchases.filter(F.col("since") <= cutoff).select(*_PURCHASE_KEYS)
    holdout = purchases.filter(F.col("since") > cutoff).select(*_PURCHASE_KEYS, "since")
    products = _compute_product_popularity(train, catalog)
    category_totals = products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    products = materialize(products.join(category_totals, "shelf"))
    buyer_weight = F.coalesce("owned", F.lit(0)) / F.col("shelf_buyers")
    prior_weight = PRIOR_PURCHASES / global_aggregate(products, F.sum("buyers"))
    score = settled(F.col("buyers") * (buyer_weight + prior_weight))

    popular = _get_top_unpurchased_products(
        train, products.withColumn("shelf", F.lit(0)), count, F.col("buyers")
    )
    personalized = _get_top_unpurchased_products(train, products, count, score)
    scored = (
        union_by_name([personalized, popular])
        .distinct()
        .join(products, "product_id")
        .join(
            _count_purchased_per_category(train, products),
            ["member_id", "shelf"],
            "left",
        )
        .withColumn("score", score)
    )
    top_products = top_n_per_group(
        scored, ["member_id"], [F.desc("score"), F.asc("product_id")], count
    )
    return Backtest.of(
        "product recommendations",
        top_products.join(holdout, _PURCHASE_KEYS, "left").select(
            "member_id",
            "rank",
            "product_id",
            "score",
            F.isnotnull("since").alias("hit"),
        ),
        hits=F.count_if("hit"),
        most_popular_hits=F.lit(
            popular.join(holdout, _PURCHASE_KEYS, "left_semi").count()
        ),
    )


def _compute_product_popularity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count ``buyers`` per product and add ``shelf``, a struct of its min category id (or null)."""
    categories = (
        get_product_categories(catalog)
        .groupBy("product_id")
        .agg(F.min("category_id").alias("id"))
    )
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    categorized = buyer_counts.join(categories, "product_id", "left").withColumn(
        "shelf", F.struct("id")
    )
    return materialize(categorized.drop("id"))


def _count_purchased_per_category(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    categorized = purchases.join(products, "product_id")
    return categorized.groupBy("member_id", "shelf").agg(F.count("*").alias("owned"))


def _get_top_unpurchased_products(
    purchases: DataFrame, products: DataFrame, count: int, score: Column
) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products by ``score``.

    Within a category, ``score`` must increase with ``buyers``. For a buyer who has purchased n of
    its products, only the top n + ``count`` then need to be considered. A single shuffle by buyer
    both excludes purchased products and ranks the rest.
    """
    ranked = with_rank(products, [F.desc("buyers"), F.asc("product_id")], ["shelf"])
    positions = materialize(
        ranked.select(*products.columns, (F.col("rank") - 1).alias("place"))
    )
    depths = materialize(
        _count_purchased_per_category(purchases, products).withColumn(
            "depth", F.col("owned") + count
        )
    )
    candidates = repeat_rows(depths, times="depth", index="place").join(
        positions, ["shelf", "place"]
    )
    dfs = [
        candidates.select(*_PURCHASE_KEYS, score.alias("merit")),
        purchases.withColumn("had", F.lit(1)),
    ]
    estimated_rows = depths.agg(F.sum(F.col("depth") + F.col("owned"))).first()[0] or 0
    unpurchased = (
        spread(union_by_name(dfs), estimated_rows, "member_id")
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.max("merit").alias("merit"), F.max("had").alias("had"))
        .filter(F.isnull("had"))
    )
    top_products = top_n_per_group(
        unpurchased, ["member_id"], [F.desc("merit"), F.asc("product_id")], count
    )
    return materialize(top_products.select(*_PURCHASE_KEYS))
