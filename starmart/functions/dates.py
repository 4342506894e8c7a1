"""Time helpers: the open-ended window bounds and calendar-day differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of validity windows: an open version ends at END_OF_TIME, and the first
# version of an entity is published as starting at START_OF_TIME.
END_OF_TIME = dt.datetime(9999, 12, 31, 0, 0, 0)
START_OF_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def date_boundaries(start, end) -> Column:
    """Calendar-date boundaries crossed from ``start`` to ``end`` (dates of both)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s))
