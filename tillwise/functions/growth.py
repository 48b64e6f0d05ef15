"""Column expressions for period-over-period sales growth."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.dates import in_days_ending
from tillwise.functions.money import safe_divide, sum_or_null

PERIOD_DAYS = 90
GROWTH_FACTOR = Fraction(3, 2)


def in_current_period(end_date: Column, days: int = PERIOD_DAYS) -> Column:
    """Return whether ``date`` is in the period ending on ``end_date``."""
    return in_days_ending(end_date, days)


def in_previous_period(end_date: Column, days: int = PERIOD_DAYS) -> Column:
    """Return whether ``date`` is in the period immediately before the current one."""
    return in_days_ending(F.date_sub(end_date, days), days)


def period_sales(end_date: Column, days: int = PERIOD_DAYS) -> list[Column]:
    """Return the ``previous_sales`` and ``current_sales`` aggregates; null for an empty period."""
    return [
        sum_or_null("sales", in_previous_period(end_date, days)).alias(
            "previous_sales"
        ),
        sum_or_null("sales", in_current_period(end_date, days)).alias("current_sales"),
    ]


def growth_ratio() -> Column:
    """Return the ratio of current to previous sales; null when previous sales are 0."""
    return safe_divide(_coalesce_one("current_sales"), _coalesce_one("previous_sales"))


def is_growing(factor: Fraction = GROWTH_FACTOR) -> Column:
    """Return whether `growth_ratio` is at least ``factor`` or sales rose from exactly 0; never null.

    The comparison is cross-multiplied, so it is exact to the cent.
    """
    scaled_current = _coalesce_one("current_sales") * factor.denominator
    scaled_target = _coalesce_one("previous_sales") * factor.numerator
    return (
        F.when(scaled_target > 0, scaled_current >= scaled_target)
        .when(scaled_target < 0, scaled_current <= scaled_target)
        .otherwise(scaled_current > 0)
    )


def _coalesce_one(sales_col: str) -> Column:
    """Default sales to 1 for a period with no order lines, so new products can qualify as growing."""
    return F.coalesce(sales_col, F.lit(1))
