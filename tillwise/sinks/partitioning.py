"""SQL partition expressions for stored tables."""

from tillwise.errors import ConfigurationError

GRAINS = ("day", "week", "month", "quarter", "year")


def partition_by_date(column: str = "date", grain: str = "month") -> str:
    """Partition by a date or timestamp column. Use a finer grain for higher daily volumes."""
    if grain not in GRAINS:
        raise ConfigurationError(
            f"grain must be one of {', '.join(GRAINS)}, not {grain!r}"
        )
    date_expr = f"CAST({column} AS DATE)"
    return date_expr if grain == "day" else f"trunc({date_expr}, '{grain}')"


def partition_by_hash(column: str, num_buckets: int) -> str:
    """Partition by hashing a key column evenly into ``num_buckets`` buckets."""
    return f"pmod(xxhash64({column}), {num_buckets:d})"
