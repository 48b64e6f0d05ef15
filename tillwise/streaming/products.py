"""Live product tables from a stream of order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_online
from tillwise.metrics.products import build_item_lines
from tillwise.operators.aggregates import union_and_sum, union_by_name
from tillwise.operators.baskets import BASKET_KEYS, Baskets, filter_basket_lines
from tillwise.operators.catalog import unpivot_items, validate_item_dimensions
from tillwise.operators.filters import drop_nulls
from tillwise.operators.sizing import DAY_KEYS, Days
from tillwise.runtime.scratch import materialize
from tillwise.sinks.base import build_schema
from tillwise.sinks.folder import DraftRelease
from tillwise.sinks.merges import merge_increments
from tillwise.sinks.partitioning import partition_by_date
from tillwise.streaming.live import PartitionLayout, LiveTable, TableSpec
from tillwise.streaming.recall import union_with_stored_rows


def item_sales(
    lines_df: DataFrame,
    catalog: DataFrame,
    dimensions: Sequence[str],
    layout: PartitionLayout = PartitionLayout(),
) -> LiveTable:
    """Build a live table of daily sales, distinct orders and distinct buyers per channel and item.

    An order or buyer increments a count only if none of its earlier lines that day had the item. A
    single state table of lines deduplicates both counts across all item ``dimensions``.
    """
    dimensions, keys = validate_item_dimensions(dimensions), [
        "item",
        "date",
        "is_online",
        "item_id",
    ]

    def enrich_lines(df: DataFrame) -> DataFrame:
        return (
            build_item_lines(df, catalog)
            .withColumn("is_online", is_online())
            .drop("website_name")
        )

    measures_ddl = "sales decimal(28,2), orders bigint, buyers_count bigint"
    schema = build_schema(
        unpivot_items(enrich_lines(lines_df), dimensions), keys, measures_ddl
    )
    table = TableSpec("item_sales", schema, partition_by_date("date", layout.grain))
    state_table = TableSpec(
        "item_sales_lines",
        enrich_lines(lines_df).drop("sales").schema,
        table.partition_by,
    )

    def compute_increments(occurrences_df: DataFrame) -> DataFrame:
        """Compute increments from rows keyed by order or buyer. Only new order rows carry sales."""
        is_first_occurrence = F.every("is_new")
        increments_df = (
            unpivot_items(occurrences_df, dimensions)
            .groupBy(*keys, "order_id", "member_id")
            .agg(
                F.sum("sales").alias("sales"),
                (is_first_occurrence & F.isnotnull("order_id"))
                .cast("long")
                .alias("orders"),
                (is_first_occurrence & F.isnotnull("member_id"))
                .cast("long")
                .alias("buyers_count"),
            )
        )
        return union_and_sum([increments_df.drop("order_id", "member_id")], keys)

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        batch_df = materialize(enrich_lines(batch_df))
        partitions = draft.base.partitions_of(table.name, batch_df)
        stored_df = draft.base.read(state_table.name, partitions)
        order_lines_df = union_with_stored_rows(
            batch_df, stored_df, [*DAY_KEYS, "order_id"]
        ).drop("member_id")
        buyer_lines_df = union_with_stored_rows(
            drop_nulls(batch_df, "member_id"), stored_df, [*DAY_KEYS, "member_id"]
        )
        occurrences_df = union_by_name(
            [order_lines_df, buyer_lines_df.drop("order_id", "sales")]
        )
        splits = Days.of(batch_df, F.lit(2 * len(dimensions))).split(occurrences_df)
        merge_increments(
            draft,
            table.name,
            partitions,
            union_by_name(map(compute_increments, splits)),
            keys,
        )
        draft.append(state_table.name, batch_df.drop("sales"))

    return LiveTable(table, lines_df, merge_batch, [state_table])


def product_pairs(
    lines_df: DataFrame, layout: PartitionLayout = PartitionLayout()
) -> LiveTable:
    """Build a live table counting the orders that contain each product pair, per day and channel.

    Each batch combines its lines with the stored basket contents and counts only the pairs in
    which at least one product is new to the basket.
    """
    keys = ["date", "is_online", "product_1", "product_2"]
    basket_lines_df = filter_basket_lines(lines_df).select(*BASKET_KEYS, "product_id")
    pair_template_df = basket_lines_df.withColumns(
        {name: F.col("product_id") for name in keys[2:]}
    )
    schema = build_schema(pair_template_df, keys, "orders bigint")
    table = TableSpec(
        "product_concurrent", schema, partition_by_date("date", layout.grain)
    )
    state_table = TableSpec(
        "basket_contents", basket_lines_df.schema, table.partition_by
    )

    def merge_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        partitions = draft.base.partitions_of(table.name, batch_df)
        basket_items_df = materialize(
            union_with_stored_rows(
                batch_df, draft.base.read(state_table.name, partitions), BASKET_KEYS
            )
            .groupBy(*basket_lines_df.columns)
            .agg(F.every("is_new").alias("is_new"))
        )
        entries_df = basket_items_df.withColumn(
            "entry", F.struct("product_id", "is_new")
        )
        new_pairs_df = (
            Baskets.of(entries_df, ["entry"])
            .gather("entry")
            .pairs()
            .filter(F.col("item_1.is_new") | F.col("item_2.is_new"))
            .select(
                "date", "is_online", "item_1.product_id", "item_2.product_id", F.lit(1)
            )
            .toDF(*keys, "orders")
        )
        merge_increments(draft, table.name, partitions, new_pairs_df, keys)
        draft.append(state_table.name, basket_items_df.filter("is_new").drop("is_new"))

    return LiveTable(table, basket_lines_df, merge_batch, [state_table])
