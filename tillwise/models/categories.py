"""Category suggestions for sold products that have no category in the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwise.functions.scores import settled
from tillwise.models.backtest import Backtest
from tillwise.operators.aggregates import global_aggregate, union_by_name
from tillwise.operators.baskets import BASKET_KEYS, filter_basket_lines
from tillwise.operators.catalog import get_product_categories
from tillwise.operators.filters import drop_nulls
from tillwise.operators.sizing import spread
from tillwise.runtime.scratch import materialize

TEST_SPLIT_MODULUS = 5
# Approximate number of a product's votes per salt bucket. Does not affect results.
VOTES_PER_BUCKET = 50_000


def product_category_suggestions(lines: DataFrame, catalog: DataFrame) -> Backtest:
    """Suggest a category for every sold product based on co-purchased products.

    Each basket and each buyer of a product votes for the categories of their other products. The
    category with the highest share-weighted log lift over its global vote share is selected, and
    ``confidence`` is its share of the product's votes. Products without votes get the most common
    category with confidence 0. Only ``train`` labels contribute votes: about one in five labelled
    products is held out as ``test``.
    """
    sold_products = materialize(_assign_product_roles(lines, catalog))
    products = sold_products.drop("lines")
    is_train = F.col("role") == "train"
    train_labels = products.filter(is_train).select("product_id", "known_category")
    candidates = sold_products.select(
        "product_id",
        F.when(is_train, F.col("known_category")).alias("known_category"),
        F.ceil(F.col("lines") / VOTES_PER_BUCKET).alias("boxes"),
    )
    row_count = lines.count()
    counts_by_basket = _build_voter_category_counts(
        filter_basket_lines(lines), BASKET_KEYS, candidates, row_count
    )
    counts_by_buyer = _build_voter_category_counts(
        drop_nulls(lines, "member_id", "product_id"),
        ["member_id"],
        candidates,
        row_count,
    )
    votes = materialize(
        _aggregate_category_votes(
            union_by_name([counts_by_basket, counts_by_buyer]), 2 * row_count
        )
    )
    global_shares = materialize(
        votes.groupBy("category")
        .agg(F.sum("vote").alias("usual"))
        .withColumn("usual", F.col("usual") / global_aggregate(votes, F.sum("vote")))
    )
    score = settled(F.col("share") * F.log(F.col("share") / F.col("usual")))
    prediction = F.struct(
        F.col("category").alias("winner"), F.col("share").alias("confidence")
    )
    predictions = (
        votes.join(global_shares, "category")
        .groupBy("product_id")
        .agg(F.min_by(prediction, F.struct(-score, "category")).alias("verdict"))
        .select("product_id", "verdict.*")
    )
    most_common_category = global_aggregate(
        train_labels, F.mode("known_category", deterministic=True)
    )
    suggestions = products.join(predictions, "product_id", "left").select(
        *products.columns,
        F.coalesce("winner", most_common_category).alias("suggested_category"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
    )
    is_test = F.col("role") == "test"
    is_correct = F.col("suggested_category").eqNullSafe(F.col("known_category"))
    return Backtest.of(
        "category suggestions",
        suggestions,
        test_products=F.count_if(is_test),
        accuracy=F.avg(F.when(is_test, is_correct.cast("double"))),
    )


def _assign_product_roles(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign each sold product a train, test or unlabelled ``role`` and count its ``lines``.

    ``known_category`` is null unless the product has exactly one category.
    """
    unique_category = F.when(F.count("*") == 1, F.min("category_id")).alias(
        "known_category"
    )
    categories = (
        get_product_categories(catalog).groupBy("product_id").agg(unique_category)
    )
    role = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(_numeric_product_id(lines) % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    sold_products = (
        drop_nulls(lines, "product_id")
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"))
    )
    return sold_products.join(categories, "product_id", "left").select(
        "product_id", role.alias("role"), "known_category", "lines"
    )


def _numeric_product_id(lines: DataFrame) -> Column:
    is_string = isinstance(lines.schema["product_id"].dataType, StringType)
    return F.xxhash64("product_id") if is_string else F.col("product_id")


def _build_voter_category_counts(
    lines: DataFrame, voter_keys: Sequence[str], candidates: DataFrame, row_count: int
) -> DataFrame:
    """Return one row per voter and product, with the voter's labelled product counts per category.

    A voter is a basket or a buyer. The counts are joined as a single map, ``tally``, to avoid a
    pairwise self-join of the voter's products.
    """
    voter_product_keys = [*voter_keys, "product_id"]
    voter_products = materialize(
        spread(
            lines.select(*voter_product_keys).join(candidates, "product_id"),
            row_count,
            *voter_product_keys,
        ).distinct()
    )
    counts = (
        spread(drop_nulls(voter_products, "known_category"), row_count, *voter_keys)
        .groupBy(*voter_keys, F.col("known_category").alias("category"))
        .agg(F.count("*").alias("in_category"))
    )
    count_maps = counts.groupBy(*voter_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("category", "in_category"))).alias(
            "tally"
        ),
        F.sum("in_category").alias("labelled"),
    )
    salt = F.pmod(F.xxhash64(*voter_keys), F.col("boxes")).alias("box")
    return (
        spread(voter_products, row_count, *voter_keys)
        .join(count_maps, list(voter_keys))
        .select("product_id", salt, "known_category", "tally", "labelled")
    )


def _aggregate_category_votes(voter_counts: DataFrame, row_count: int) -> DataFrame:
    """Split each vote across the voter's other labelled products and sum by product and category."""
    is_own_category = F.col("known_category").eqNullSafe(F.col("category"))
    others_in_category = F.col("in_category") - is_own_category.cast("int")
    others_total = F.col("labelled") - F.isnotnull("known_category").cast("int")
    partial_votes = (
        spread(voter_counts, row_count, "product_id", "box")
        .select("*", F.explode("tally").alias("category", "in_category"))
        .filter(others_in_category > 0)
        .groupBy("product_id", "box", "category")
        .agg(F.sum(others_in_category / others_total).alias("vote"))
    )
    return (
        spread(partial_votes, row_count, "product_id")
        .groupBy("product_id", "category")
        .agg(F.sum("vote").alias("vote"))
        .withColumn(
            "share",
            F.col("vote") / F.sum("vote").over(Window.partitionBy("product_id")),
        )
    )
