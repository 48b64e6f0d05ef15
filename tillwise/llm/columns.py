"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes this matches any sequence of characters other than space, tab, line feed,
# vertical tab, form feed and carriage return.
WORD = r"\S+"


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of ``pattern`` in ``text``; 0 for null."""
    return F.regexp_count(coalesce_empty(text), F.lit(pattern)).cast("long")


def word_count(text: Column | str) -> Column:
    return count_matches(text, WORD)


def split_lines(text: Column | str) -> Column:
    return F.split(coalesce_empty(text), "\n")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column | str) -> Column:
    """Hash text to 16 bytes for use as a join or grouping key. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(coalesce_empty(text), 256), 1, 32))


def row_digest() -> Column:
    """Hash all columns of a row, for any schema."""
    return text_digest(F.to_json(F.struct("*")))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    with_struct_df = df.withColumn(temp_col, struct)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)
