"""Row filters used by the metrics. All support predicate pushdown to the file scan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_store


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(all_not_null(*columns))


def filter_by_membership(orders: DataFrame, is_member: bool) -> DataFrame:
    """Filter to member or non-member orders. Orders with null membership are always excluded."""
    return orders.filter(F.col("is_member") == is_member)


def filter_by_channel(df: DataFrame, online: bool) -> DataFrame:
    """Filter to online or store rows. Unknown sites count as online."""
    return df.filter(~is_store() if online else is_store())


def member_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose buyer was a member at the time of purchase."""
    return filter_by_membership(orders, True)


def filter_identified_member_orders(orders: DataFrame) -> DataFrame:
    """Return member orders with a non-null ``member_id`` and ``date``."""
    return drop_nulls(member_orders(orders), "member_id", "date")
