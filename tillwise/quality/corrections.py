"""Validate order corrections, preview their impact and deduplicate resent orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import hour_of_day, is_valid_time, parse_date_strict
from tillwise.functions.money import TOTAL_TYPE, amount_or_zero
from tillwise.metrics.revenue import store_revenue
from tillwise.operators.aggregates import count_copies, union_by_name
from tillwise.operators.changes import (
    apply_changes,
    has_known_op,
    is_upsert,
    last_changes,
    usable_changes,
)
from tillwise.operators.filters import drop_nulls
from tillwise.runtime.scratch import materialize, scratch_scope
from tillwise.sinks.base import Sink

ACCEPTED_TABLE = "accepted_order_changes"
QUARANTINE_TABLE = "quarantined_order_changes"
ACCEPTED = "accepted"


def with_validation_status(changes: DataFrame) -> DataFrame:
    """Deduplicate raw changes, adding a ``deliveries`` count and the first failed check as ``status``."""
    status = (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(~has_known_op(), "bad_op")
        .when(is_upsert() & parse_date_strict(F.col("date")).isNull(), "bad_date")
        .when(is_upsert() & ~is_valid_time(), "bad_time")
        .otherwise(ACCEPTED)
    )
    deduplicated_df = count_copies(changes).withColumnRenamed("copies", "deliveries")
    return deduplicated_df.withColumn("status", status)


def validate_order_changes(changes: DataFrame, sink: Sink) -> DataFrame:
    """Publish valid changes with parsed dates, and quarantine invalid ones with their raw values.

    Returns the validation status of every change, read back from the two tables.
    """
    with scratch_scope():
        validated_df = materialize(with_validation_status(changes))
        is_accepted = F.col("status") == ACCEPTED
        sink.replace_tables(
            {
                ACCEPTED_TABLE: with_typed_date(validated_df.filter(is_accepted)),
                QUARANTINE_TABLE: validated_df.filter(~is_accepted),
            }
        )
    published_df = union_by_name(
        [sink.read(ACCEPTED_TABLE), with_typed_date(sink.read(QUARANTINE_TABLE))]
    )
    return published_df.select(
        "change_id", "order_id", "date", hour_of_day(), "status", "deliveries"
    )


def with_typed_date(changes: DataFrame) -> DataFrame:
    """Parse the change feed's ``date`` string to a date, or null if it is invalid."""
    return changes.withColumn("date", parse_date_strict(F.col("date")))


def get_effective_order_changes(changes: DataFrame) -> DataFrame:
    """Return the latest usable change for each order, with its date parsed."""
    return with_typed_date(
        last_changes(usable_changes(changes, "order_id"), ["order_id"])
    )


def store_revenue_diff(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the store revenue rows that the pending ``changes`` would add, remove or update."""
    corrected_df = apply_changes(
        orders, materialize(get_effective_order_changes(changes)), "order_id"
    )
    before_df = store_revenue(orders).withColumnRenamed("revenue", "old_revenue")
    after_df = store_revenue(corrected_df).withColumnRenamed("revenue", "new_revenue")
    old = F.col("old_revenue")
    new = F.col("new_revenue")
    status = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    difference = (amount_or_zero(new) - amount_or_zero(old)).cast(TOTAL_TYPE)
    return (
        before_df.join(after_df, ["date", "store_id"], "full")
        .filter(~old.eqNullSafe(new))
        .select("date", "store_id", status.alias("status"), old, new)
        .withColumn("difference", difference)
    )


def latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest loaded version of each order, with its ``copies`` and ``first_loaded_at``.

    Ties on ``loaded_at`` are broken by the remaining columns in descending order, so the result
    is deterministic regardless of input order.
    """
    value_columns = [
        name for name in orders.columns if name not in ("order_id", "loaded_at")
    ]
    return (
        drop_nulls(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.max(F.struct("loaded_at", *value_columns)).alias("latest"),
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .select("order_id", "latest.*", "copies", "first_loaded_at")
        .select(*orders.columns, "copies", "first_loaded_at")
    )
