"""Validated input tables shared by all of a tenant's jobs."""

import os
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.catalog import (
    ITEM_DIMENSIONS,
    validate_item_dimensions,
    with_attributes,
)
from tillwise.sources.readers import FolderSource, Source
from tillwise.sources.schemas import (
    TABLE_SCHEMAS,
    conform_to_schema,
    get_expected_schema,
)


class Dataset:
    """A snapshot of a tenant's source tables.

    Each table is opened and validated on first use and never reopened, so a job requires only the
    tables it reads, and all results computed from one dataset are consistent.
    """

    def __init__(
        self, source: Source, text_ids: bool = False, text_dates: bool = False
    ):
        self._source = source
        self._text_ids = text_ids
        self._text_dates = text_dates
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in TABLE_SCHEMAS}

    def table(self, name: str, arrival: bool = False) -> DataFrame:
        """Return a source table's declared columns, plus ``loaded_at`` if ``arrival`` is set."""
        expected_schema = get_expected_schema(name, arrival, self._text_ids)
        return conform_to_schema(
            self._open(name), name, expected_schema, self._text_dates
        )

    def as_stored(self, name: str) -> DataFrame:
        """Return the same validated columns as `table`, without type conversion."""
        return self._open(name).select(*self.table(name).columns)

    def has_arrival(self, name: str) -> bool:
        """Return whether the table has a ``loaded_at`` ingestion timestamp."""
        return "loaded_at" in self._open(name).columns

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("order_record")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("purchase_record")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("product_info")

    @cached_property
    def members(self) -> DataFrame:
        return get_current_members(self.table("member_info"))

    @cached_property
    def purchases(self) -> DataFrame:
        """The order lines enriched with product brand, category and business line."""
        return with_attributes(self.lines, self.catalog)

    @cached_property
    def items(self) -> tuple[str, ...]:
        """The product dimensions that the tenant reports on. Unknown dimensions raise an error."""
        # With N known dimensions, N + 1 distinct values are enough to detect an invalid one.
        dimension_rows = (
            self.table("product_item").distinct().take(len(ITEM_DIMENSIONS) + 1)
        )
        return validate_item_dimensions(row.item for row in dimension_rows)

    def _open(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._source.read(name)
            return self._opened[name]


DatasetLike = str | os.PathLike | Dataset


def load(spark: SparkSession, tables: DatasetLike) -> Dataset:
    """Load a dataset from a Parquet folder, or return an existing `Dataset` unchanged."""
    if isinstance(tables, Dataset):
        return tables
    return Dataset(FolderSource(spark, os.fspath(tables)))


def get_current_members(customers: DataFrame) -> DataFrame:
    """Filter customers to current members and rename ``register_date`` to ``date``."""
    members = customers.filter(F.col("is_member")).drop("is_member")
    return members.withColumnRenamed("register_date", "date")
