"""Approximate quantiles, computed in one pass with bounded memory.

Each result is an observed value with a relative rank error of at most 1 / ``PERCENTILE_ACCURACY``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_online
from tillwise.functions.dates import month_start
from tillwise.metrics.products import HOT_FRACTION, compute_trailing_year_sales
from tillwise.operators.aggregates import global_aggregate
from tillwise.operators.filters import drop_nulls
from tillwise.runtime.scratch import materialize

PERCENTILE_ACCURACY = 10_000
ORDER_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and channel."""
    quantiles = F.percentile_approx(
        "revenue", list(ORDER_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        drop_nulls(orders, "date", "revenue")
        .groupBy(month_start(), is_online())
        .agg(
            F.count("*").alias("order_rows"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(ORDER_QUANTILES)
            ),
        )
    )


def flag_hot_products(lines: DataFrame, fraction: Fraction = HOT_FRACTION) -> DataFrame:
    """Flag products whose trailing-year sales exceed the approximate ``1 - fraction`` quantile."""
    product_sales = materialize(
        compute_trailing_year_sales(lines).select("product_id", "sales")
    )
    threshold = global_aggregate(
        product_sales,
        F.percentile_approx("sales", float(1 - fraction), PERCENTILE_ACCURACY),
    )
    return product_sales.withColumn("threshold", threshold).withColumn(
        "is_hot", F.col("sales") > F.col("threshold")
    )
