"""Entry points for running data quality checks on a folder of Parquet tables or a loaded dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.quality import audit, corrections, reconciliation, values
from tillwise.sinks.base import Sink
from tillwise.sinks.folder import FolderSink
from tillwise.sources.dataset import DatasetLike, load


def validate_order_changes(
    spark: SparkSession, tables: DatasetLike, results: Sink | None = None
) -> DataFrame:
    """Split order corrections into accepted and quarantine tables, with rejection reasons."""
    changes = load(spark, tables).table("order_change")
    return corrections.validate_order_changes(
        changes, results or FolderSink.temporary(spark)
    )


def latest_orders(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the latest version of each order."""
    return corrections.latest_orders(
        load(spark, tables).table("order_record", arrival=True)
    )


def refresh_diff(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the store revenue rows that the pending order corrections would change."""
    data = load(spark, tables)
    return corrections.store_revenue_diff(data.orders, data.table("order_change"))


def source_audit(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Count the source rows that the metrics drop or double-count."""
    return audit.source_audit(load(spark, tables))


def source_dates(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Count rows per day, and unparseable values, for each source date column."""
    return audit.source_dates(load(spark, tables))


def late_arrivals(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Return the distribution of arrival delays, in days, for orders and order lines."""
    data = load(spark, tables)
    return audit.late_arrivals(
        data.table("order_record", arrival=True),
        data.table("purchase_record", arrival=True),
    )


def order_line_reconciliation(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Find orders that don't match their line totals, orders without lines, and orphaned lines."""
    data = load(spark, tables)
    return reconciliation.order_line_reconciliation(data.orders, data.lines)


def metric_reconciliation(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Reconcile each revenue table's daily total against the source revenue."""
    data = load(spark, tables)
    return reconciliation.metric_reconciliation(data.orders, data.members)


def hot_keys(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Find the order, member and product ids that account for at least 1% of a table's rows."""
    return values.hot_keys(load(spark, tables))


def lookalike_labels(spark: SparkSession, tables: DatasetLike) -> DataFrame:
    """Find spelling variants of site, source, location and gender labels that split their metrics."""
    return values.lookalike_labels(load(spark, tables))
