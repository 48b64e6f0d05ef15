"""Frequent product pair mining, with a candidate count bounded independently of catalog size."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.mining.affinity import pair_counts, product_baskets
from tillwise.operators.baskets import BASKET_KEYS, filter_basket_lines
from tillwise.runtime.scratch import materialize

BASKET_COUNT_ERROR = 0.01
# The threshold is lowered by twenty standard errors of the basket count, so no pair is missed.
SUPPORT_SAFETY_FACTOR = 1 - 20 * BASKET_COUNT_ERROR


def find_frequent_pairs(
    lines: DataFrame, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return exact counts for all pairs that meet ``min_support``, plus a few just below it.

    The basket count is approximated to avoid shuffling the baskets. A product with fewer lines than
    the threshold cannot be in a frequent pair, so it is pruned before pairs are generated. At most
    about (lines per basket) / ``min_support`` products remain, regardless of catalog size.
    """
    basket_lines = filter_basket_lines(lines)
    approx_basket_count = F.approx_count_distinct(
        F.xxhash64(*BASKET_KEYS), BASKET_COUNT_ERROR
    )
    threshold = (
        SUPPORT_SAFETY_FACTOR
        * min_support
        * basket_lines.agg(approx_basket_count).first()[0]
    )
    frequent_products = materialize(
        basket_lines.groupBy("product_id").count().filter(F.col("count") >= threshold)
    )
    return pair_counts(
        product_baskets(lines.join(frequent_products, "product_id", "left_semi")),
        threshold,
    )
