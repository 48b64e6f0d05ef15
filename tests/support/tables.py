"""Write synthetic source tables for tests and query source folders with DuckDB."""

import datetime
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from tillwise.operators.catalog import ITEM_DIMENSIONS
from tillwise.sources.schemas import TABLE_SCHEMAS, get_expected_schema

TABLES_WITH_LOAD_TIME = ("order_record", "purchase_record")

# Default column values that tests can override; unlisted columns default to null.
DEFAULTS = {
    "order_record": {
        "order_id": 1,
        "date": "2024-01-01",
        "time": "12:00:00",
        "website_name": "web",
        "source": "ad",
        "is_member": True,
        "member_id": 1,
        "revenue": 10,
        "loaded_at": "2024-01-01 12:00",
    },
    "purchase_record": {
        "order_id": 1,
        "date": "2024-01-01",
        "website_name": "web",
        "member_id": 1,
        "product_id": 1,
        "sales": 10,
        "loaded_at": "2024-01-01 12:00",
    },
    "member_info": {
        "member_id": 1,
        "is_member": True,
        "register_date": "2023-01-01",
        "gender": "F",
        "website_name": "web",
    },
    "delivery_record": {"quantity": 1},
}


def build_arrow_table(
    table: str, rows: Iterable[Mapping], text_ids: bool = False
) -> pa.Table:
    """Build an Arrow table with the declared schema; dates and amounts may be passed as strings."""
    column_types = get_expected_schema(table, table in TABLES_WITH_LOAD_TIME, text_ids)
    schema = pa.schema(
        [(name, to_arrow_type(dtype)) for name, dtype in column_types.items()]
    )
    filled_rows = [{**DEFAULTS.get(table, {}), **row} for row in rows]
    typed_rows = [
        {f.name: _cast_value(row.get(f.name), f.type) for f in schema}
        for row in filled_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_tables(
    folder: Path, text_ids: bool = False, **rows: Iterable[Mapping]
) -> str:
    """Write every source table as Parquet.

    Omitted tables are empty, except ``product_item``, which defaults to all item dimensions.
    """
    folder.mkdir(parents=True, exist_ok=True)
    rows.setdefault("product_item", [{"item": item} for item in ITEM_DIMENSIONS])
    for table in TABLE_SCHEMAS:
        arrow_table = build_arrow_table(table, rows.get(table, []), text_ids)
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
    return connection


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def _cast_value(value, dtype: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if pa.types.is_string(dtype):
        return str(value)
    if isinstance(value, str):
        return (
            day(value)
            if pa.types.is_date(dtype)
            else datetime.datetime.fromisoformat(value)
        )
    return value
