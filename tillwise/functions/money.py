"""Exact decimal sums of monetary amounts, and ratios that guard against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum an amount, optionally over rows matching ``condition``; 0 if there are no values."""
    return amount_or_zero(
        F.sum(amount if condition is None else F.when(condition, _to_column(amount)))
    )


def sum_or_null(amount: Column | str, condition: Column) -> Column:
    """Like `sum_or_zero`, but return null if no row matches, to distinguish no sales from a 0 total."""
    return F.sum(F.when(condition, F.coalesce(amount, F.lit(0)))).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double; null when the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def share_of_total(amount: Column | str, total: Column | str) -> Column:
    """Divide ``amount`` by ``total``; null unless the total is positive, as returns can make it negative."""
    return F.when(_to_column(total) > 0, safe_divide(amount, total))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
