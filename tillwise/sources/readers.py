"""Source table readers for Parquet folders, Spark catalogs and SQL databases."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import MissingTableError
from tillwise.runtime.database import Database
from tillwise.runtime.scratch import materialize
from tillwise.sources.schemas import get_expected_schema


class Source(Protocol):
    """Interface for reading a tenant's source tables."""

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""


@dataclass(frozen=True)
class FolderSource:
    """A folder with one Parquet file or directory, ``<table>.parquet``, per table.

    Spark lists a table's files once, at read time, which gives a snapshot without copying data.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise MissingTableError(
                    f"table {table} is missing from {self.folder}"
                ) from error
            raise


@dataclass(frozen=True)
class CatalogSource:
    """A source backed by a Spark catalog namespace.

    Tables are copied to scratch storage so that all metrics see the same snapshot. Disable
    ``snapshot`` to skip the copy when nothing writes to the tables during a job.
    """

    spark: SparkSession
    namespace: str
    snapshot: bool = True

    def read(self, table: str) -> DataFrame:
        qualified_name = f"{self.namespace}.{table}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise MissingTableError(f"table {qualified_name} is missing")
        df = _select_required_columns(self.spark.table(qualified_name), table)
        return materialize(df) if self.snapshot else df


@dataclass(frozen=True)
class DatabaseSource:
    """A source backed by a SQL database schema.

    Each table is read once, in parallel, into scratch storage. The database serves a single scan
    regardless of the number of metrics, and all metrics see the same snapshot.
    """

    database: Database
    schema: str = "info"

    def read(self, table: str) -> DataFrame:
        df = self.database.read_in_ranges(
            self.database.existing_table(self.schema, table)
        )
        return materialize(_select_required_columns(df, table))


def _select_required_columns(df: DataFrame, table: str) -> DataFrame:
    """Prune columns that no job reads, to avoid copying them, and lowercase the remaining names."""
    expected_schema = get_expected_schema(table, arrival=True)
    selected_columns = [
        name for name in df.columns if name.lower() in expected_schema
    ] or df.columns
    return df.select(*(df[name].alias(name.lower()) for name in selected_columns))
