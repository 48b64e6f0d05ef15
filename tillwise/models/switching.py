"""Product substitutes learned from the switching behavior of repeat customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.growth import in_current_period
from tillwise.functions.money import safe_divide
from tillwise.functions.scores import settled
from tillwise.models.backtest import Backtest, hold_out
from tillwise.operators.aggregates import union_by_name
from tillwise.operators.catalog import with_categories
from tillwise.operators.filters import drop_nulls
from tillwise.operators.ranking import top_n_per_group
from tillwise.runtime.scratch import materialize

HOLDOUT_DAYS = 90
# Width of the log-price bands within which prices count as similar. Bands overlap by half.
PRICE_BAND = 0.3

_PAIR_KEYS = ["product_id", "substitute_id"]


def switching_substitutes(
    deliveries: DataFrame,
    catalog: DataFrame,
    count: int = 5,
    held_out_days: int = HOLDOUT_DAYS,
) -> Backtest:
    """Suggest up to ``count`` active, same-category substitutes for each delivered product.

    A switch occurs when a customer's main product in a category differs from that of their previous
    delivery containing the category. The integer part of ``score`` is the number of distinct
    customers who switched between the two products, so a shared account counts once. The fractional
    part breaks ties: best sellers with a similar unit price first, then category best sellers.

    ``later_switches`` counts customers who switched to the substitute during the holdout period.
    """
    purchases = drop_nulls(deliveries, "product_id", "date").filter(
        F.col("quantity") > 0
    )
    lines, cutoff = hold_out(with_categories(purchases, catalog), held_out_days)
    is_train = F.col("date") <= cutoff
    products = materialize(
        lines.filter(is_train)
        .groupBy("category_id", "product_id")
        .agg(
            F.avg(F.log(safe_divide("sales", "quantity"))).alias("log_price"),
            F.count_if(in_current_period(cutoff)).alias("recent_lines"),
        )
    )
    active_products = products.filter(F.col("recent_lines") > 0).withColumnRenamed(
        *_PAIR_KEYS
    )
    switches = materialize(_find_product_switches(lines))
    reversed_switches = switches.toDF("member_id", "date", *reversed(_PAIR_KEYS))
    train_counts = _count_switching_customers(
        union_by_name([switches, reversed_switches]).filter(is_train), "customers"
    )
    holdout_counts = materialize(
        _count_switching_customers(switches.filter(~is_train), "later_switches")
    )

    half_band = F.floor(F.col("log_price") / (PRICE_BAND / 2))
    similar_price = _get_best_seller_candidates(
        products, active_products, F.array(half_band, half_band + 1), count
    )
    popular = _get_best_seller_candidates(products, active_products, F.lit([0]), count)
    popularity = F.col("recent_lines") / (F.col("recent_lines") + 1)
    scored = materialize(
        union_by_name(
            [train_counts, similar_price.withColumn("is_alike", F.lit(1)), popular]
        )
        .join(active_products.select("substitute_id", "recent_lines"), "substitute_id")
        .fillna(0)
        .groupBy(*_PAIR_KEYS, "recent_lines")
        .agg(
            settled(F.max("customers") + (F.max("is_alike") + popularity) / 2).alias(
                "score"
            )
        )
    )

    def get_top_substitutes(measure: str) -> DataFrame:
        order_by = [F.desc(measure), F.asc("substitute_id")]
        top_substitutes = top_n_per_group(scored, ["product_id"], order_by, count)
        return top_substitutes.join(holdout_counts, _PAIR_KEYS, "left").fillna(0)

    baseline = (
        get_top_substitutes("recent_lines").agg(F.sum("later_switches")).first()[0]
    )
    return Backtest.of(
        "substitutes by switching",
        get_top_substitutes("score").select(
            "product_id", "rank", "substitute_id", "score", "later_switches"
        ),
        switches=F.sum("later_switches"),
        best_seller_switches=F.lit(baseline),
    )


def _find_product_switches(lines: DataFrame) -> DataFrame:
    """Find each customer's product switches within a category, dated by the later delivery."""
    main_product = F.max_by("product_id", F.struct("quantity", "product_id")).alias(
        "substitute_id"
    )
    daily = (
        drop_nulls(lines, "member_id")
        .groupBy("member_id", "category_id", "date")
        .agg(main_product)
    )
    window = Window.partitionBy("member_id", "category_id").orderBy("date")
    with_previous = daily.withColumn("product_id", F.lag("substitute_id").over(window))
    switches = with_previous.filter(F.col("product_id") != F.col("substitute_id"))
    return switches.select("member_id", "date", *_PAIR_KEYS)


def _count_switching_customers(switches: DataFrame, output_col: str) -> DataFrame:
    return switches.groupBy(*_PAIR_KEYS).agg(
        F.count_distinct("member_id").alias(output_col)
    )


def _get_best_seller_candidates(
    products: DataFrame, active_products: DataFrame, bands: Column, count: int
) -> DataFrame:
    """Pair each product with its category's best sellers in each of its price ``bands``."""
    keys = ["category_id", "band"]
    order_by = [F.desc("recent_lines"), F.asc("substitute_id")]
    best_sellers = top_n_per_group(
        active_products.withColumn("band", F.explode(bands)), keys, order_by, count + 1
    )
    pairs = products.withColumn("band", F.explode(bands)).join(
        materialize(best_sellers), keys
    )
    return pairs.filter(F.col("product_id") != F.col("substitute_id")).select(
        *_PAIR_KEYS
    )
