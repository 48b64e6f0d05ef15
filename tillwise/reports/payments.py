"""Match refunds to purchases and allocate order revenue to products.

Both use range partitioning, so a hot key such as a shared loyalty card or a default order ID is
split across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import TOTAL_TYPE, sum_or_zero
from tillwise.operators.aggregates import aggregate_revenue, union_by_name
from tillwise.operators.filters import drop_nulls
from tillwise.operators.ranking import with_rank, with_running_totals
from tillwise.runtime.scratch import materialize

_HISTORY_KEYS = ["member_id", "product_id"]
_RETURN_KEYS = [*_HISTORY_KEYS, "order_id", "date"]


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each refund to the latest unmatched purchase for the same buyer and product (LIFO).

    A running count of purchases minus returns gives the stack depth, so each return matches the
    preceding line at the same depth. Purchase columns are null if the return has no buyer, product
    or date, or if no unmatched purchase remains.
    """
    is_return = F.col("sales") < 0
    valid_lines = drop_nulls(lines, *_HISTORY_KEYS, "date").select(
        *_RETURN_KEYS, "sales"
    )
    keys_with_returns = materialize(
        valid_lines.filter(is_return).select(*_HISTORY_KEYS).distinct()
    )
    sort_order = [
        F.asc("date"),
        is_return,
        F.asc_nulls_last("order_id"),
        F.asc("sales"),
    ]
    running_counts = with_running_totals(
        valid_lines.filter(F.col("sales") != 0).join(
            keys_with_returns, _HISTORY_KEYS, "left_semi"
        ),
        sort_order,
        {"lines": F.lit(1), "kept": F.when(is_return, -1).otherwise(1)},
        _HISTORY_KEYS,
    )
    lines_with_depth = running_counts.withColumn(
        "depth", F.col("running_kept") + is_return.cast("int")
    )
    depth_keys = [*_HISTORY_KEYS, "depth"]
    ranked = materialize(
        with_rank(lines_with_depth, [F.asc("running_lines")], depth_keys)
    )
    purchases = ranked.filter(~is_return).select(
        *depth_keys,
        (F.col("rank") + 1).alias("rank"),
        *(
            F.col(name).alias(f"purchase_{name}")
            for name in ("order_id", "date", "sales")
        ),
    )
    has_null_key = F.isnull("member_id") | F.isnull("product_id") | F.isnull("date")
    matched = ranked.filter(is_return).join(purchases, [*depth_keys, "rank"], "left")
    return union_by_name([matched, lines.filter(is_return & has_null_key)]).select(
        *_RETURN_KEYS,
        F.abs("sales").alias("refund"),
        "purchase_order_id",
        "purchase_date",
        "purchase_sales",
        F.datediff("date", "purchase_date").alias("days_to_return"),
    )


def allocate_order_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each order's revenue to its products in proportion to their absolute sales.

    Allocations are rounded down to cents and leftover cents are assigned by the largest remainder
    method, so totals reconcile exactly. Revenue is split evenly if no product has sales, and an
    order without lines produces a single row.
    """
    products = materialize(
        drop_nulls(lines, "order_id")
        .groupBy("order_id", "product_id")
        .agg(sum_or_zero("sales").alias("sales"))
    )
    order_totals = products.groupBy("order_id").agg(
        F.sum(_to_abs_cents("sales")).alias("all_sales"), F.count("*").alias("products")
    )
    order_revenue = materialize(
        aggregate_revenue(orders, "order_id").join(order_totals, "order_id", "left")
    )

    has_sales = F.col("all_sales") > 0
    numerator = _to_abs_cents("revenue") * F.when(
        has_sales, _to_abs_cents("sales")
    ).otherwise(1)
    denominator = F.when(has_sales, F.col("all_sales")).otherwise(
        F.coalesce("products", F.lit(1))
    )
    allocations = order_revenue.join(products, "order_id", "left").select(
        *products.columns,
        "revenue",
        ((numerator - numerator % denominator) / denominator).alias("cents"),
        (numerator % denominator).alias("remainder"),
    )
    by_remainder = [F.desc("remainder"), F.asc_nulls_last("product_id")]
    amounts = {"rows": F.lit(1), "cents": F.col("cents")}
    gets_extra_cent = F.col("running_rows") <= _to_abs_cents("revenue") - F.col(
        "total_cents"
    )
    abs_amount = (F.col("cents") + gets_extra_cent.cast("int")) / 100
    signed_amount = F.when(F.col("revenue") < 0, -abs_amount).otherwise(abs_amount)
    return with_running_totals(allocations, by_remainder, amounts, ["order_id"]).select(
        *products.columns, signed_amount.cast(TOTAL_TYPE).alias("allocated_revenue")
    )


def _to_abs_cents(amount_col: str) -> Column:
    return (F.abs(amount_col) * 100).cast("decimal(28,0)")
