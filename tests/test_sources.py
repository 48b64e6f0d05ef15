"""Tests for reading and validating source tables."""

import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import build_arrow_table, day, write_tables
from tillwise.errors import ConfigurationError, MissingTableError, SchemaError
from tillwise.registry import QUERIES
from tillwise.sources.dataset import Dataset, load
from tillwise.sources.readers import CatalogSource, FolderSource
from tillwise.sources.schemas import ORDER_SCHEMA
from tillwise.sources.streams import StreamingDataset


def write_order(folder, without=(), **overrides) -> str:
    order = build_arrow_table("order_record", [{}])
    base_columns = {
        name: order[name] for name in order.column_names if name not in without
    }
    pq.write_table(
        pa.table({**base_columns, **overrides}), folder / "order_record.parquet"
    )
    return str(folder)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="member_info"):
        load(spark, write_order(tmp_path)).table("member_info")


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    folder = write_order(tmp_path, without=["city"], revenue=["10"])
    message = "order_record: column city is missing; column revenue is string"
    with pytest.raises(SchemaError, match=message):
        load(spark, folder).table("order_record")
    with pytest.raises(SchemaError, match=message):
        StreamingDataset(FolderSource(spark, folder)).orders()


def test_ignores_extra_columns_and_requires_loaded_at_only_on_request(spark, tmp_path):
    data = load(spark, write_order(tmp_path, without=["loaded_at"], coupon=["spring"]))
    assert data.orders.columns == list(ORDER_SCHEMA)
    with pytest.raises(SchemaError, match="loaded_at"):
        data.table("order_record", arrival=True)


def test_compatible_types_are_cast_to_schema(spark, tmp_path):
    timestamp = datetime.datetime(2024, 2, 29, 9, 5, 0)
    folder = write_order(
        tmp_path,
        order_id=pa.array([7], pa.int32()),
        revenue=[1.25],
        date=[timestamp],
        time=[timestamp],
    )
    orders = load(spark, folder).orders
    assert {field.name: field.dataType for field in orders.schema} == ORDER_SCHEMA
    expected = [(7, day("2024-02-29"), "09:05:00", Decimal("1.25"))]
    assert_rows_equal(orders.select("order_id", "date", "time", "revenue"), expected)


def test_dataset_ignores_files_added_after_first_read(spark, tmp_path):
    landing = tmp_path / "order_record.parquet"
    landing.mkdir()
    pq.write_table(build_arrow_table("order_record", [{}]), landing / "first.parquet")
    data = load(spark, tmp_path)
    assert data.orders.count() == 1
    pq.write_table(build_arrow_table("order_record", [{}]), landing / "second.parquet")
    assert data.table("order_record", arrival=True).count() == 1
    assert load(spark, tmp_path).orders.count() == 2


def test_catalog_table_is_read_as_snapshot(spark, namespace):
    spark.sql(
        f"CREATE TABLE {namespace}.product_item USING parquet AS SELECT 'brand' AS ITEM"
    )
    data = Dataset(CatalogSource(spark, namespace))
    snapshot = data.table("product_item")
    spark.sql(f"INSERT OVERWRITE {namespace}.product_item VALUES ('product')")
    assert_rows_equal(snapshot, [("brand",)])
    with pytest.raises(MissingTableError, match="order_record"):
        data.table("order_record")


def test_item_dimensions_are_deduplicated(spark, tmp_path):
    items = [{"item": name} for name in ("brand", "product", "brand")]
    assert load(spark, write_tables(tmp_path, product_item=items)).items == (
        "product",
        "brand",
    )


@pytest.mark.parametrize("name", [None, "Brand", "brand ", "member", "x; DROP TABLE y"])
def test_rejects_unknown_item_dimension(spark, tmp_path, name):
    items = [
        {"item": item} for item in ("product", "brand", "category", "business", name)
    ]
    with pytest.raises(ConfigurationError, match="unknown product item"):
        list(load(spark, write_tables(tmp_path, product_item=items)).items)


def test_string_dates_are_parsed_only_when_enabled(spark, tmp_path):
    folder = write_tables(tmp_path)
    raw_dates = ["2024-02-29", "2023-02-29", "2024-1-5", "", None]
    orders = build_arrow_table("order_record", [{}] * len(raw_dates)).drop_columns(
        "date"
    )
    pq.write_table(
        orders.append_column("date", pa.array(raw_dates)),
        tmp_path / "order_record.parquet",
    )
    with pytest.raises(SchemaError, match="date is string"):
        load(spark, folder).table("order_record")
    source = FolderSource(spark, folder)
    data = Dataset(source, text_dates=True)
    assert_rows_equal(
        QUERIES["source_dates"](spark, data),
        [
            ("order_record", "date", day("2024-02-29"), 1, 0),
            ("order_record", "date", None, 4, 3),
        ],
    )
    assert_rows_equal(
        QUERIES["hourly_revenue"](spark, data), [(day("2024-02-29"), "web", 12, 10, 1)]
    )
    assert (
        StreamingDataset(source, text_dates=True).orders().schema == data.orders.schema
    )
