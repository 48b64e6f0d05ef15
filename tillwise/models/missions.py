"""Shopping missions: recurring purchase intents, modeled as topics over basket categories.

Baskets are too short to use as topic model documents: a model fitted on them directly groups
categories no better than chance. Instead, each category is a document made of the categories it
co-occurs with more often than expected (the word network topic model of Zuo, Zhao and Xu).
Baskets are scanned once to count co-occurrences and are not read during model training.
"""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.lists import format_list
from tillwise.functions.money import safe_divide
from tillwise.mining.patterns import build_category_baskets
from tillwise.models.backtest import Backtest
from tillwise.operators.aggregates import count_copies, global_aggregate
from tillwise.operators.baskets import BASKET_KEYS
from tillwise.operators.ranking import top_n_per_group
from tillwise.runtime.concurrency import map_concurrently
from tillwise.runtime.scratch import materialize

# Noise threshold for affinity, in standard deviations above the expected co-occurrence.
NOISE_DEVIATIONS = 2
NUM_RESTARTS = 6
ITERATIONS = 20
NUM_TOP_CATEGORIES = 4


def basket_missions(
    lines: DataFrame, catalog: DataFrame, missions: int = 8, seed: int = 7
) -> Backtest:
    """Fit ``missions`` topics and assign each basket the mean topic mixture of its categories.

    Columns ``mission_0`` onward hold the mission shares, which sum to 1. ``main_mission`` is the
    mission with the largest share, and ``main_categories`` lists its top categories.

    ``coherence`` is the probability that two categories in a basket belong to the same mission. It
    is measured on the training baskets, against a baseline of randomly paired categories.
    """
    baskets = materialize(build_category_baskets(lines, catalog))
    cooccurrence = materialize(_compute_category_cooccurrence(baskets))
    mixtures = materialize(_fit_category_mixtures(cooccurrence, missions, seed))
    share_cols = [f"mission_{i}" for i in range(missions)]
    main_mission = (
        F.array_position(F.array(*share_cols), F.array_max(F.array(*share_cols))) - 1
    )
    coherence, baseline_coherence = _compute_coherence(cooccurrence, mixtures, missions)
    return Backtest.of(
        "basket missions",
        baskets.select(*BASKET_KEYS, F.explode("categories").alias("category"))
        .join(mixtures, "category")
        .groupBy(*BASKET_KEYS)
        .agg(*(F.avg(F.col("mix")[i]).alias(name) for i, name in enumerate(share_cols)))
        .withColumn("main_mission", main_mission.cast("int"))
        .join(materialize(_get_top_categories(mixtures)), "main_mission")
        .select(*BASKET_KEYS, "main_mission", "main_categories", *share_cols),
        coherence=F.lit(coherence),
        chance_coherence=F.lit(baseline_coherence),
    )


def delivery_missions(
    deliveries: DataFrame, catalog: DataFrame, missions: int = 8
) -> Backtest:
    """Run `basket_missions` on home deliveries, whose larger baskets give a clearer signal."""
    lines = deliveries.filter(F.col("quantity") >= 0).withColumns(
        {"order_id": F.col("delivery_id"), "website_name": F.lit("delivery")}
    )
    backtest = basket_missions(lines, catalog, missions)
    predictions = backtest.predictions.drop("is_online").withColumnRenamed(
        "order_id", "delivery_id"
    )
    return Backtest(predictions, backtest.scores)


def _compute_category_cooccurrence(baskets: DataFrame) -> DataFrame:
    """Compute the weighted co-occurrence ``met`` of each (``category``, ``other``) pair.

    ``affinity`` measures the excess over the expected co-occurrence. A category's self-affinity is
    1 plus the sum of its other affinities. Baskets are weighted by category count rather than pair
    count, so wholesale orders do not dominate.
    """
    is_self = F.col("category") == F.col("other")
    weight = F.when(is_self, 0.0).otherwise(
        F.col("copies") / (F.size("categories") - 1)
    )
    cooccurrence = materialize(
        count_copies(baskets, "categories")
        .withColumn("category", F.explode("categories"))
        .withColumn("other", F.explode("categories"))
        .groupBy("category", "other")
        .agg(F.sum(weight).alias("met"))
    )
    category_window = Window.partitionBy("category")
    other_window = Window.partitionBy("other")
    expected = F.try_divide(
        F.sum("met").over(category_window) * F.sum("met").over(other_window), "all_met"
    )
    z_score = F.try_divide(F.col("met") - F.col("chance"), F.sqrt("chance"))
    excess = F.greatest(z_score - NOISE_DEVIATIONS, F.lit(0.0))
    affinity = F.when(is_self, 1 + F.sum(excess).over(category_window)).otherwise(
        excess
    )
    return (
        cooccurrence.withColumn("all_met", global_aggregate(cooccurrence, F.sum("met")))
        .withColumn("chance", expected)
        .select("category", "other", "met", affinity.alias("affinity"))
    )


def _compute_coherence(
    cooccurrence: DataFrame, mixtures: DataFrame, missions: int
) -> tuple[float | None, ...]:
    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(value * F.col("met")), F.sum("met"))

    mix, other_mix = F.col("mix"), F.col("other_mix")
    others = mixtures.select("category", "mix").toDF("other", "other_mix")
    observed = sum(weighted_mean(mix[i] * other_mix[i]) for i in range(missions))
    expected = sum(weighted_mean(mix[i]) ** 2 for i in range(missions))
    return (
        cooccurrence.join(mixtures, "category")
        .join(others, "other")
        .agg(observed, expected)
        .first()
    )


def _fit_category_mixtures(
    affinities: DataFrame, missions: int, seed: int
) -> DataFrame:
    """Fit LDA and return each category's topic mixture ``mix`` and document ``weight``."""
    vocabulary = global_aggregate(affinities, F.sort_array(F.collect_set("category")))
    counts = F.transform(
        "vocabulary", lambda word: F.coalesce(F.col("words")[word], F.lit(0.0))
    )
    documents = materialize(
        affinities.groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("other", "affinity"))).alias(
                "words"
            ),
            F.sum("affinity").alias("weight"),
        )
        .withColumn("vocabulary", vocabulary)
        .select("category", "weight", array_to_vector(counts).alias("features"))
        .orderBy("category")
    )
    if documents.isEmpty():
        return documents.select(
            "category", "weight", F.lit([0.0] * missions).alias("mix")
        )
    model = _fit_best_model(documents, missions, seed)
    mix = vector_to_array(F.col("topicDistribution"))
    return model.transform(documents).select("category", "weight", mix.alias("mix"))


def _fit_best_model(documents: DataFrame, missions: int, seed: int) -> LDAModel:
    """Return the highest-likelihood restart, since a single fit can end up merging two missions."""

    def fit(restart_seed: int) -> tuple[float, LDAModel]:
        model = LDA(
            k=missions,
            seed=restart_seed,
            maxIter=ITERATIONS,
            subsamplingRate=1.0,
            learningOffset=1.0,
        ).fit(documents)
        return model.logLikelihood(documents), model

    results = map_concurrently(
        documents.sparkSession, fit, range(seed, seed + NUM_RESTARTS)
    )
    return max(results, key=lambda result: result[0])[1]


def _get_top_categories(mixtures: DataFrame) -> DataFrame:
    shares = mixtures.select(
        "category", "weight", F.posexplode("mix").alias("main_mission", "share")
    )
    order_by = [F.desc(F.col("share") * F.col("weight")), F.asc("category")]
    ranked_categories = F.sort_array(F.collect_list(F.struct("rank", "category")))[
        "category"
    ]
    return (
        top_n_per_group(shares, ["main_mission"], order_by, NUM_TOP_CATEGORIES)
        .groupBy("main_mission")
        .agg(format_list(ranked_categories).alias("main_categories"))
    )
