"""Detect values that distort the metrics: hot keys and inconsistently spelled labels."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import safe_divide
from tillwise.operators.aggregates import global_aggregate, union_by_name
from tillwise.operators.filters import drop_nulls
from tillwise.runtime.scratch import materialize
from tillwise.sources.dataset import Dataset

KEY_COLUMNS = {
    "order_record": ["order_id", "member_id"],
    "purchase_record": ["order_id", "member_id", "product_id"],
    "member_info": ["member_id"],
    "product_info": ["product_id"],
}
LABEL_COLUMNS = {
    "order_record": ["website_name", "source", "city", "region"],
    "member_info": ["website_name", "gender", "city", "region"],
}


def hot_keys(data: Dataset, min_share: Fraction = Fraction(1, 100)) -> DataFrame:
    """Find the ids, including null, that account for at least ``min_share`` of a table's rows.

    Such an id is rarely a real customer or order. It is typically a shared checkout loyalty card,
    a default order number or the carrier bag SKU, and it dominates any ranking it appears in.
    """
    counts_df = union_by_name(
        _count_values(data, table, columns).withColumn(
            "table_rows", global_aggregate(data.table(table), F.count("*"))
        )
        for table, columns in KEY_COLUMNS.items()
    )
    is_hot = (
        F.col("row_count") * min_share.denominator
        >= F.col("table_rows") * min_share.numerator
    )
    hot_keys_df = counts_df.filter(is_hot).withColumn(
        "share", safe_divide("row_count", "table_rows")
    )
    return hot_keys_df.drop("table_rows")


def lookalike_labels(data: Dataset) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, accents, character width or padding.

    The metrics compare strings exactly, so each variant is reported separately from its
    ``usual_value``, and a variant of the store site name is even classified as online.
    """
    normalized_value = F.collate(F.trim("value"), "UNICODE_CI_AI")
    counts_df = materialize(
        union_by_name(
            _count_values(data, table, columns)
            for table, columns in LABEL_COLUMNS.items()
        )
    )
    variants_df = drop_nulls(counts_df, "value").withColumn("plain", normalized_value)
    keys = ["table_name", "column_name", "plain"]
    most_frequent = F.min_by("value", F.struct(-F.col("row_count"), "value")).alias(
        "usual_value"
    )
    return (
        variants_df.join(variants_df.groupBy(*keys).agg(most_frequent), keys)
        .filter(F.col("value") != F.col("usual_value"))
        .select(*counts_df.columns, "usual_value")
    )


def _count_values(data: Dataset, table: str, columns: list[str]) -> DataFrame:
    return (
        data.table(table)
        .unpivot([], columns, "column_name", "value")
        .groupBy(F.lit(table).alias("table_name"), "column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("value", F.col("value").cast("string"))
    )
