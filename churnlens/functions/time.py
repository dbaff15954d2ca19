"""Calendar dates of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp.

    Works from the epoch microseconds, which do not depend on the session time
    zone, so the answer is the same on every cluster.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    whole_days = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    days = (whole_days / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
