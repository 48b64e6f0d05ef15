"""Serialize ID lists as strings, such as ``[2, 2, 10]``, for tables without array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "
EMPTY_LIST = "[]"


def format_list(values: Column | str) -> Column:
    """Format an array as a string; an empty or null array becomes ``[]``."""
    return F.concat(
        F.lit("["), F.concat_ws(SEPARATOR, _to_string_array(values)), F.lit("]")
    )


def parse_list(text: Column | str) -> Column:
    """Parse the output of `format_list` into an array of strings."""
    return F.from_json(text, "array<string>")


def _to_string_array(values: Column | str) -> Column:
    return (F.col(values) if isinstance(values, str) else values).cast("array<string>")
