"""The sink interface and shared helpers built on it."""

import logging
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.errors import SchemaError
from tillwise.operators.aggregates import union_by_name
from tillwise.runtime.session import create_empty_dataframe

log = logging.getLogger(__name__)


class Sink(Protocol):
    """A destination for a tenant's result tables."""

    spark: SparkSession

    def table_names(self) -> set[str]:
        """Return the names of the existing tables."""

    def read(self, name: str) -> DataFrame:
        """Read a published table, or raise `MissingTableError` if it does not exist."""

    def replace_tables(
        self, tables: Mapping[str, DataFrame], retired: Collection[str] = ()
    ) -> None:
        """Overwrite ``tables`` and remove all rows from the ``retired`` tables."""


class TableShape(NamedTuple):
    rows: int
    columns: int


def build_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Build a schema from ``columns`` of ``df``, followed by the columns in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )


def align_to_schema(df: DataFrame, name: str, target_schema: StructType) -> DataFrame:
    """Reorder and cast the columns of ``df`` to ``target_schema``, matching them by name.

    As in an INSERT, extra columns raise an error and missing columns are filled with nulls.
    """
    input_columns = {
        column.lower(): F.col(f"`{column.replace('`', '``')}`") for column in df.columns
    }
    extra_columns = sorted(
        set(input_columns).difference(column.lower() for column in target_schema.names)
    )
    if extra_columns:
        raise SchemaError(f"table {name} has no column {', '.join(extra_columns)}")
    return df.select(
        *(
            input_columns.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        )
    )


def replace_rows(sink: Sink, name: str, df: DataFrame) -> TableShape:
    """Overwrite an existing table, preserving its schema, and return its row and column counts."""
    sink.replace_tables({name: align_to_schema(df, name, sink.read(name).schema)})
    written_df = sink.read(name)
    shape = TableShape(written_df.count(), len(written_df.columns))
    log.info("%s: %d rows, %d columns", name, *shape)
    return shape


def get_table_shapes(sink: Sink, names: Collection[str]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``column_count`` for each table as published."""
    shape_dfs = [
        create_empty_dataframe(
            sink.spark, "table_name string, row_count bigint, column_count int"
        )
    ]
    for name in names:
        df = sink.read(name)
        shape_df = df.agg(F.lit(name), F.count("*"), F.lit(len(df.columns)))
        shape_dfs.append(shape_df.toDF(*shape_dfs[0].columns))
    return union_by_name(shape_dfs)
