"""Strict date and time parsing, and time-zone-independent calendar arithmetic."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_date_strict(text: Column) -> Column:
    """Parse ``text`` as a date in exactly ``yyyy-MM-dd`` format; null for anything else."""
    return F.when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def is_valid_time(time_col: str = "time") -> Column:
    """Return whether the value is a valid time of day in exactly ``HH:mm:ss`` format; never null."""
    return F.coalesce(F.col(time_col).rlike(_TIME_PATTERN), F.lit(False))


def hour_of_day(time_col: str = "time") -> Column:
    """Extract the ``hour`` (0 to 23); null if the time is missing or malformed."""
    return F.when(is_valid_time(time_col), _extract_time_part(time_col, 0)).alias(
        "hour"
    )


def combine_date_time(date_col: str = "date", time_col: str = "time") -> Column:
    """Combine a date and a time of day into a ``timestamp_ntz``; null if the time is invalid."""
    since_midnight = F.make_dt_interval(
        F.lit(0), *(_extract_time_part(time_col, i) for i in range(3))
    )
    return F.when(
        is_valid_time(time_col), F.col(date_col).cast("timestamp_ntz") + since_midnight
    )


def month_start(date: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(date, "month").alias("month")


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def year_before(date: Column | str) -> Column:
    """Subtract one calendar year from a date; 29 February becomes the 28th."""
    return F.add_months(date, -12)


def in_year_ending(end_date: Column, date_col: str = "date") -> Column:
    """Return whether the date is in the trailing year ending on ``end_date``, inclusive."""
    return (F.col(date_col) > year_before(end_date)) & (F.col(date_col) <= end_date)


def in_days_ending(end_date: Column, days: int, date_col: str = "date") -> Column:
    """Return whether the date is in the window of ``days`` days ending on ``end_date``, inclusive."""
    return (F.col(date_col) > F.date_sub(end_date, days)) & (
        F.col(date_col) <= end_date
    )


def loaded_before(cutoff: datetime.datetime) -> Column:
    """Return whether ``loaded_at`` is before ``cutoff``, assuming both use the same time zone."""
    return F.col("loaded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _extract_time_part(time_col: str, part_index: int) -> Column:
    return F.substring(time_col, 3 * part_index + 1, 2).try_cast("int")
