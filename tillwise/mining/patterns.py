"""Frequent itemsets and sequential patterns of categories, with exact counts.

Both algorithms grow patterns one category at a time and extend only those that are already
frequent. State per basket or buyer is bounded by the number of categories and days, not of lines.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.lists import format_list
from tillwise.functions.money import safe_divide
from tillwise.operators.aggregates import count_copies, union_by_name
from tillwise.operators.baskets import BASKET_KEYS, filter_basket_lines
from tillwise.operators.catalog import with_categories
from tillwise.operators.filters import drop_nulls
from tillwise.operators.ranking import with_rank
from tillwise.runtime.scratch import materialize
from tillwise.runtime.session import get_shuffle_partitions

MASK_BITS = 32


def build_category_baskets(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collect the sorted distinct ``categories`` of each basket, omitting baskets with none."""
    return (
        with_categories(filter_basket_lines(lines), catalog)
        .groupBy(*BASKET_KEYS)
        .agg(F.sort_array(F.collect_set("category_id")).alias("categories"))
    )


def frequent_itemsets(
    lines: DataFrame,
    catalog: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Find all itemsets of two or more categories that meet ``min_support`` and ``min_baskets``."""
    distinct_baskets = count_copies(
        build_category_baskets(lines, catalog), "categories"
    )
    distinct_baskets = materialize(
        distinct_baskets.repartition(
            get_shuffle_partitions(lines.sparkSession), "categories"
        )
    )
    basket_count = distinct_baskets.agg(F.sum("copies")).first()[0] or 0
    threshold = max(min_baskets, math.ceil(min_support * basket_count))
    # Each row holds a prefix found in a basket and the remaining categories that may extend it.
    projected = distinct_baskets.select(
        F.slice("categories", 1, 0).alias("pattern"),
        F.col("categories").alias("rest"),
        "copies",
    )
    levels = []
    while True:
        counts = (
            projected.select("pattern", F.explode("rest").alias("next"), "copies")
            .groupBy("pattern", "next")
            .agg(F.sum("copies").alias("baskets"))
        )
        level = materialize(counts.filter(F.col("baskets") >= threshold))
        extended_pattern = F.array_append("pattern", F.col("next")).alias("pattern")
        levels.append(level.select(extended_pattern, "baskets"))
        if level.isEmpty():
            return _format_patterns(
                union_by_name(levels).filter(F.size("pattern") > 1),
                "baskets",
                basket_count,
            )
        # Apriori pruning: a category that cannot extend an itemset cannot extend its supersets.
        extensions = level.groupBy("pattern").agg(
            F.collect_list("next").alias("allowed")
        )
        projected = materialize(
            projected.join(extensions, "pattern")
            .withColumn("rest", F.array_intersect("rest", "allowed"))
            .select("*", F.posexplode("rest").alias("position", "next"))
            .filter(F.col("position") + 1 < F.size("rest"))
            .withColumn("rest", F.slice("rest", F.col("position") + 2, F.size("rest")))
            .select(extended_pattern, "rest", "copies")
        )


def category_sequences(
    lines: DataFrame,
    catalog: DataFrame,
    min_support: Fraction = Fraction(1, 50),
    min_buyers: int = 5,
) -> DataFrame:
    """Find frequent sequences of two or three categories purchased on strictly increasing dates.

    A buyer supports a sequence if and only if a greedy match succeeds: the earliest date of the
    first category, the next date of the second, and the latest date of the third. Each buyer
    therefore counts at most once per sequence, regardless of history length.
    """
    histories = materialize(
        with_categories(drop_nulls(lines, "member_id", "date"), catalog)
        .groupBy("member_id", "category_id")
        .agg(F.sort_array(F.collect_set("date")).alias("days"))
    )
    buyer_count = histories.select("member_id").distinct().count()
    threshold = max(min_buyers, math.ceil(min_support * buyer_count))

    def find_frequent(df: DataFrame, *keys: str) -> DataFrame:
        counts = df.groupBy(*keys).agg(F.count("*").alias("buyers"))
        return materialize(counts.filter(F.col("buyers") >= threshold))

    ranked = with_rank(find_frequent(histories, "category_id"), [F.col("category_id")])
    word = F.floor(F.col("rank") / MASK_BITS)
    bit = (F.col("rank") % MASK_BITS).cast("int")
    bit_positions = materialize(
        ranked.select("category_id", word.alias("word"), bit.alias("bit"))
    )
    pruned_histories = histories.join(bit_positions, "category_id")
    pruned_histories = pruned_histories.repartition(
        get_shuffle_partitions(lines.sparkSession), "member_id"
    )
    category = F.col("category_id")
    first_steps = pruned_histories.select(
        "member_id", category.alias("a"), F.array_min("days").alias("start")
    )
    second_steps = pruned_histories.select("member_id", category.alias("b"), "days")

    # Recomputing this co-partitioned self-join is cheaper than materializing the pairs.
    buyer_pairs = first_steps.join(second_steps, "member_id").filter(
        F.col("start") < F.element_at("days", -1)
    )
    frequent_pairs = find_frequent(buyer_pairs, "a", "b")
    frequent_triples = _count_three_step_sequences(
        buyer_pairs, frequent_pairs, pruned_histories, bit_positions
    ).filter(F.col("buyers") >= threshold)
    patterns = union_by_name(
        level.select(F.array(*level.columns[:-1]).alias("pattern"), "buyers")
        for level in (frequent_pairs, frequent_triples)
    )
    return _format_patterns(patterns, "buyers", buyer_count)


def _count_three_step_sequences(
    buyer_pairs: DataFrame,
    frequent_pairs: DataFrame,
    histories: DataFrame,
    bit_positions: DataFrame,
) -> DataFrame:
    """Count the ``buyers`` of each sequence (a, b, c) in which all three pairs are frequent.

    Candidate third categories are encoded as bitmasks using ``bit_positions`` and counted per bit,
    which avoids exploding each buyer's triples into rows.
    """
    category_mask = F.call_function("shiftleft", F.lit(1), F.col("bit"))
    successor_masks = (
        frequent_pairs.join(bit_positions.withColumnRenamed("category_id", "b"), "b")
        .groupBy("a", "word")
        .agg(F.bit_or(category_mask).alias("after_a"))
    )
    candidate_masks = materialize(
        frequent_pairs.join(successor_masks, "a")
        .join(successor_masks.toDF("b", "word", "after_b"), ["b", "word"])
        .select(
            "a",
            "b",
            "word",
            F.col("after_a").bitwiseAND(F.col("after_b")).alias("allowed"),
        )
        .filter(F.col("allowed") != 0)
    )

    def build_mask_after(day: Column) -> Column:
        def merge_if_later(acc: Column, purchase: Column) -> Column:
            return F.when(
                purchase["end"] > day, acc.bitwiseOR(purchase["mask"])
            ).otherwise(acc)

        return F.aggregate("lasts", F.lit(0), merge_if_later)

    last_purchase = F.struct(
        F.array_max("days").alias("end"), category_mask.alias("mask")
    )
    purchase_dates = F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")
    masks_by_date = F.map_from_arrays("days", F.transform("days", build_mask_after))
    later_purchase_masks = (
        histories.groupBy("member_id", "word")
        .agg(F.collect_list(last_purchase).alias("lasts"))
        .join(histories.groupBy("member_id").agg(purchase_dates), "member_id")
        .select("member_id", "word", masks_by_date.alias("later"))
    )
    second_step_date = F.array_min(F.filter("days", lambda day: day > F.col("start")))
    bit_counts = F.array(
        *(F.sum(F.bit_get("thirds", F.lit(bit))) for bit in range(MASK_BITS))
    )
    return (
        buyer_pairs.join(frequent_pairs, ["a", "b"], "left_semi")
        .select("member_id", "a", "b", second_step_date.alias("reached"))
        .join(later_purchase_masks, "member_id")
        .join(candidate_masks, ["a", "b", "word"])
        .withColumn(
            "thirds", F.col("later")[F.col("reached")].bitwiseAND(F.col("allowed"))
        )
        .groupBy("a", "b", "word")
        .agg(bit_counts.alias("counts"))
        .select("a", "b", "word", F.posexplode("counts").alias("bit", "buyers"))
        .join(bit_positions, ["word", "bit"])
        .select("a", "b", F.col("category_id").alias("c"), "buyers")
    )


def _format_patterns(
    patterns: DataFrame, count_column: str, total_count: int
) -> DataFrame:
    return patterns.select(
        format_list("pattern").alias("categories"),
        F.size("pattern").alias("size"),
        count_column,
        safe_divide(count_column, F.lit(total_count)).alias("support"),
    )
