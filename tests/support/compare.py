"""Compare query results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame

from tests.support.plans import find_scaling_issues
from tests.support.tables import connect_duckdb

_DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Assert the plan has no scaling issues, then collect rows as sorted tuples, nulls first."""
    assert not find_scaling_issues(df), find_scaling_issues(df)
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _sort_rows(zip(*columns))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, with a small tolerance for doubles only."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for index, (ours, theirs) in enumerate(zip(actual_rows, expected_rows)):
        is_match = len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
        assert (
            is_match
        ), f"row {index}: {ours} != {theirs} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the schema and rows match ``sql`` run in DuckDB on the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
        ]
        expected_schema = [
            (name, str(dtype).lower())
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_rows_equal(df, expected.fetchall())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
