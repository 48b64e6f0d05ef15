"""Source table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillwise.errors import SchemaError
from tillwise.functions.dates import parse_date_strict
from tillwise.functions.money import AMOUNT_TYPE

ColumnTypes = Mapping[str, DataType]

ID_TYPE = LongType()
STRING_TYPE = StringType()
DATE_TYPE = DateType()
BOOLEAN_TYPE = BooleanType()
TIMESTAMP_NTZ_TYPE = TimestampNTZType()

ORDER_SCHEMA = {
    "order_id": ID_TYPE,
    "date": DATE_TYPE,
    "time": STRING_TYPE,
    "website_name": STRING_TYPE,
    "source": STRING_TYPE,
    "is_member": BOOLEAN_TYPE,
    "member_id": ID_TYPE,
    "city": STRING_TYPE,
    "region": STRING_TYPE,
    "revenue": AMOUNT_TYPE,
}
ORDER_LINE_SCHEMA = {
    "order_id": ID_TYPE,
    "date": DATE_TYPE,
    "website_name": STRING_TYPE,
    "member_id": ID_TYPE,
    "product_id": ID_TYPE,
    "sales": AMOUNT_TYPE,
}
CUSTOMER_SCHEMA = {
    "member_id": ID_TYPE,
    "is_member": BOOLEAN_TYPE,
    "register_date": DATE_TYPE,
    "gender": STRING_TYPE,
    "birth_date": DATE_TYPE,
    "city": STRING_TYPE,
    "region": STRING_TYPE,
    "website_name": STRING_TYPE,
}
DELIVERY_LINE_SCHEMA = {
    "delivery_id": ID_TYPE,
    "date": DATE_TYPE,
    "member_id": ID_TYPE,
    "product_id": ID_TYPE,
    "quantity": LongType(),
    "sales": AMOUNT_TYPE,
}
PRODUCT_SCHEMA = {
    "product_id": ID_TYPE,
    "brand_id": ID_TYPE,
    "category_id": ID_TYPE,
    "business_id": ID_TYPE,
}
CDC_METADATA_SCHEMA = {
    "change_id": LongType(),
    "changed_at": TIMESTAMP_NTZ_TYPE,
    "op": STRING_TYPE,
}

# Required on orders and order lines only by jobs that use ingestion time.
INGESTION_METADATA_SCHEMA = {"loaded_at": TIMESTAMP_NTZ_TYPE}

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "order_record": ORDER_SCHEMA,
    "purchase_record": ORDER_LINE_SCHEMA,
    "member_info": CUSTOMER_SCHEMA,
    "product_info": PRODUCT_SCHEMA,
    "product_item": {"item": STRING_TYPE},
    "order_change": {**CDC_METADATA_SCHEMA, **ORDER_SCHEMA, "date": STRING_TYPE},
    "member_change": {**CDC_METADATA_SCHEMA, **CUSTOMER_SCHEMA},
    "delivery_record": DELIVERY_LINE_SCHEMA,
}

_ID_COLUMNS = {"order_id", "delivery_id", "member_id", *PRODUCT_SCHEMA}
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

# Maps each expected type to the source types accepted for it.
_COMPATIBLE_TYPES = {
    LongType: (IntegralType,),
    StringType: (StringType,),
    BooleanType: (BooleanType,),
    DecimalType: (NumericType,),
    DateType: (DateType, *_TIMESTAMP_TYPES),
    TimestampNTZType: _TIMESTAMP_TYPES,
}


def get_expected_schema(
    table: str, arrival: bool = False, text_ids: bool = False
) -> ColumnTypes:
    """Return the required columns and types of ``table``, with string IDs if ``text_ids`` is set."""
    expected_schema = {
        **TABLE_SCHEMAS[table],
        **(INGESTION_METADATA_SCHEMA if arrival else {}),
    }
    if text_ids:
        expected_schema.update(
            {name: STRING_TYPE for name in expected_schema if name in _ID_COLUMNS}
        )
    return expected_schema


def parse_date_columns(df: DataFrame, expected_schema: ColumnTypes) -> DataFrame:
    """Parse date columns stored as strings. Anything but a valid ``yyyy-MM-dd`` becomes null."""
    string_date_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and expected_schema.get(name) == DATE_TYPE
    ]
    return df.withColumns(
        {name: parse_date_strict(F.col(name)) for name in string_date_columns}
    )


def conform_to_schema(
    df: DataFrame, table: str, expected_schema: ColumnTypes, text_dates: bool = False
) -> DataFrame:
    """Select the expected columns and cast them to their expected types.

    Raises a ``SchemaError`` listing every missing or incompatible column. Dates stored as strings
    are accepted only with ``text_dates``.
    """
    if text_dates:
        df = parse_date_columns(df, expected_schema)
    actual_schema = {field.name: field.dataType for field in df.schema}
    errors = []
    for name, expected_type in expected_schema.items():
        if name not in actual_schema:
            errors.append(f"column {name} is missing")
        elif not _is_compatible_type(name, actual_schema[name], expected_type):
            actual_type_name = actual_schema[name].simpleString()
            errors.append(
                f"column {name} is {actual_type_name}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.select(
        *(
            _cast_if_needed(name, actual_schema[name], expected_type).alias(name)
            for name, expected_type in expected_schema.items()
        )
    )


def _is_compatible_type(
    name: str, actual_type: DataType, expected_type: DataType
) -> bool:
    return _is_time_stored_as_timestamp(name, actual_type) or isinstance(
        actual_type, _COMPATIBLE_TYPES[type(expected_type)]
    )


def _is_time_stored_as_timestamp(name: str, actual_type: DataType) -> bool:
    """Check for a SQL TIME column, which Spark reads as a timestamp."""
    return name == "time" and isinstance(actual_type, _TIMESTAMP_TYPES)


def _cast_if_needed(
    name: str, actual_type: DataType, expected_type: DataType
) -> Column:
    if _is_time_stored_as_timestamp(name, actual_type):
        return F.date_format(name, "HH:mm:ss")
    return (
        F.col(name) if actual_type == expected_type else F.col(name).cast(expected_type)
    )
