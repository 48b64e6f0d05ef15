"""Distinct buyer estimates from sketches, which are mergeable, unlike distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_store
from tillwise.operators.catalog import with_categories
from tillwise.operators.expansion import repeat_rows
from tillwise.operators.filters import drop_nulls, member_orders
from tillwise.operators.ranking import with_rank
from tillwise.runtime.scratch import materialize

DAILY_SKETCHES_TABLE = "category_buyer_sketches"

# 2^14 registers: at most 16 kB per sketch, with a standard error below 1%.
HLL_BITS = 14
# 2^13 retained hashes: at most 128 kB per sketch, with a standard error near 1%.
THETA_BITS = 13


def daily_buyer_sketches(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of buyers per day and category."""
    return (
        with_categories(drop_nulls(lines, "date", "member_id"), catalog)
        .groupBy("date", "category_id")
        .agg(F.hll_sketch_agg("member_id", HLL_BITS).alias("sketch"))
    )


def buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time buyers per category from `daily_buyer_sketches`."""
    period_starts = {
        "month": F.trunc("date", "month"),
        "year": F.trunc("date", "year"),
        "all": F.lit(None).cast("date"),
    }
    period_map = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(
            "category_id",
            "sketch",
            F.explode(period_map).alias("period", "period_start"),
        )
        .groupBy("category_id", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_outlet_overlap(orders: DataFrame) -> DataFrame:
    """Estimate member counts and shared members for each pair of stores or sites.

    Each outlet is aggregated into one theta sketch and the sketches are intersected, which avoids
    a member-level self-join.
    """
    outlet = F.when(is_store(), F.concat(F.lit("store:"), "source")).otherwise(
        F.concat(F.lit("site:"), "website_name")
    )
    sketches = (
        drop_nulls(
            member_orders(orders).withColumn("outlet", outlet), "outlet", "member_id"
        )
        .groupBy("outlet")
        .agg(F.theta_sketch_agg("member_id", THETA_BITS).alias("sketch"))
        .withColumn("members", F.theta_sketch_estimate("sketch"))
    )
    outlets = materialize(with_rank(sketches, [F.asc("outlet")]))
    outlets = outlets.select((F.col("rank") - 1).alias("place"), *sketches.columns)
    left_df, right_df = (
        outlets.toDF(*(f"{name}_{n}" for name in outlets.columns)) for n in (1, 2)
    )
    overlap_estimate = F.theta_sketch_estimate(
        F.theta_intersection("sketch_1", "sketch_2")
    )
    return (
        repeat_rows(right_df.select("place_2"), times="place_2", index="place_1")
        .join(left_df, "place_1")
        .join(right_df, "place_2")
        .withColumn(
            "shared_members", F.least(overlap_estimate, "members_1", "members_2")
        )
        .select("outlet_1", "outlet_2", "members_1", "members_2", "shared_members")
    )
