"""Joins from order lines to the product catalog, and the resulting product dimensions.

The catalog grows with the business, so its joins have no broadcast hint. Spark broadcasts it while
it is small; beyond that, adaptive query execution splits the partitions skewed by best sellers.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwise.errors import ConfigurationError
from tillwise.functions.money import TOTAL_TYPE
from tillwise.operators.aggregates import count_copies
from tillwise.operators.filters import drop_nulls

# Product dimensions; each corresponds to an id column in the catalog.
ITEM_DIMENSIONS = ("product", "brand", "category", "business")


def validate_item_dimensions(names: Iterable[str | None]) -> tuple[str, ...]:
    """Return the distinct dimensions in ``names``, raising if any name is not an exact match."""
    names = set(names)
    unknown = ", ".join(sorted(map(repr, names.difference(ITEM_DIMENSIONS))))
    if unknown:
        raise ConfigurationError(
            f"unknown product item {unknown}; have {', '.join(ITEM_DIMENSIONS)}"
        )
    return tuple(item for item in ITEM_DIMENSIONS if item in names)


def id_column(item: str) -> str:
    """Return the id column name for a dimension."""
    return f"{item}_id"


def with_attributes(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join catalog attributes onto lines, repeating a line for each matching catalog row."""
    attributes = [name for name in catalog.columns if name != "product_id"]
    return lines.join(catalog, "product_id", "left").select(*lines.columns, *attributes)


def with_weighted_attributes(
    df: DataFrame, catalog: DataFrame, amounts: Sequence[str] = ("sales",)
) -> DataFrame:
    """Like `with_attributes`, but catalog duplicates scale ``amounts`` instead of adding rows."""
    joined = with_attributes(df, count_copies(drop_nulls(catalog, "product_id")))
    weight = F.coalesce("copies", F.lit(1))
    decimal_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    weighted = {
        name: (F.col(name) * weight).cast(
            TOTAL_TYPE if name in decimal_cols else "long"
        )
        for name in amounts
    }
    return joined.withColumns(weighted).drop("copies")


def with_categories(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each line to its product's distinct categories, dropping uncategorized lines."""
    return lines.join(get_product_categories(catalog), "product_id")


def get_product_categories(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null (``product_id``, ``category_id``) pairs."""
    categorized = drop_nulls(catalog, "product_id", "category_id")
    return categorized.select("product_id", "category_id").distinct()


def unpivot_items(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot the id columns of ``dimensions`` into ``item`` and ``item_id``, dropping null ids."""
    if not dimensions:
        return unpivot_items(df, ITEM_DIMENSIONS).filter(F.lit(False))
    id_cols = [id_column(item) for item in ITEM_DIMENSIONS]
    other_cols = [name for name in df.columns if name not in id_cols]
    values = [
        F.struct(F.lit(item).alias("item"), F.col(id_column(item)).alias("item_id"))
        for item in dimensions
    ]
    # Unlike unpivot, inline preserves the input partitioning.
    return drop_nulls(df.select(*other_cols, F.inline(F.array(*values))), "item_id")
