"""Helpers for building synthetic documents and inspecting results."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.plans import find_scaling_issues
from tillwise.definitions import get_sql_definition

DOCS_SCHEMA = "doc_id long, text string"
# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "rank",
    "digest",
    "_key",
    "_FOUND",
    "_fields",
    "features",
    "a.b",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCS_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)}
    )


def keeps_clashing_columns(result: list[dict]) -> bool:
    return all(
        row[name] == "extra" for row in result for name in CONFLICTING_COLUMN_NAMES
    )


def find_plan_issues(df: DataFrame) -> set[str]:
    """Return scaling issues, allowing Python UDFs and broadcasts (operators bound their size)."""
    return set(find_scaling_issues(df)) - {
        "Python in a task",
        "a broadcast of unchecked size",
    }


def is_native(df: DataFrame) -> bool:
    return "Python in a task" not in find_scaling_issues(df)


def collect_records(result: DataFrame) -> list[dict]:
    assert not find_plan_issues(result)
    return result.toArrow().to_pylist()


def value_counts(result: DataFrame | list[dict], *columns: str) -> Counter:
    """Count rows per distinct combination of ``columns`` (all columns by default)."""
    rows = collect_records(result) if isinstance(result, DataFrame) else result
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql_definition(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    result = query(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_sql_definition(query))
        assert result.columns == expected.columns
        assert value_counts(result) == Counter(expected.fetchall())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_sentence(rng: random.Random, n_words: int) -> str:
    """Generate a sentence of ``n_words`` random words, with duplicates unlikely."""
    return (
        " ".join("".join(rng.choices("bdgklmnprt", k=7)) for _ in range(n_words)) + "."
    )
