"""Release markers that track which order load periods the stored revenue overview covers."""

import datetime
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKER_PREFIX = "revenue_overview/loaded/"
_ONE_MICROSECOND = datetime.timedelta(microseconds=1)

# Marker for the single period covered by a full refresh, which has no lower bound.
FULL_REFRESH_MARKER = _MARKER_PREFIX + datetime.datetime.min.isoformat()


class Period(NamedTuple):
    """A load time interval from ``since`` (inclusive) to ``before`` (exclusive)."""

    since: datetime.datetime
    before: datetime.datetime

    @classmethod
    def through(cls, df: DataFrame) -> "Period":
        """Return the period up to and including the latest ``loaded_at`` in ``df``."""
        latest = df.agg(F.max("loaded_at")).first()[0]
        return cls(
            datetime.datetime.min,
            latest + _ONE_MICROSECOND if latest else datetime.datetime.min,
        )

    @classmethod
    def all_in(cls, markers: Mapping[str, int]) -> Iterator["Period"]:
        for name, duration_micros in markers.items():
            if name.startswith(_MARKER_PREFIX):
                since = datetime.datetime.fromisoformat(
                    name.removeprefix(_MARKER_PREFIX)
                )
                yield cls(since, since + duration_micros * _ONE_MICROSECOND)

    @property
    def marks(self) -> dict[str, int]:
        return {
            _MARKER_PREFIX
            + self.since.isoformat(): (self.before - self.since) // _ONE_MICROSECOND
        }

    def overlaps(self, other: "Period") -> bool:
        return max(self.since, other.since) < min(self.before, other.before)
