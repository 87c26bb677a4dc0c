"""Zone-free time handling.

Store timestamps carry no zone, so every literal here is `timestamp_ntz` built
from text; a Python `datetime` passed to `lit` would be read in the session's
zone instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The reporting clock used when none is given: the first instant after the
# trading history in the store exports.
DEFAULT_AS_OF = "2024-07-01 00:00:00"


def _text(value: str | dt.datetime | dt.date) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def ts_literal(value: str | dt.datetime | dt.date | None) -> Column:
    """A `timestamp_ntz` literal; a date means its midnight. NULL stays NULL."""
    if value is None:
        return F.lit(None).cast(T.TimestampNTZType())
    return F.lit(_text(value)).cast(T.TimestampNTZType())


def date_literal(value: str | dt.datetime | dt.date | None) -> Column:
    if value is None:
        return F.lit(None).cast(T.DateType())
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(_text(value)).cast(T.DateType())


def days_between(earlier: Column, later: Column) -> Column:
    """Calendar days from the date of `earlier` to the date of `later` (midnights crossed)."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast(T.LongType())


def minus_days(ts: Column, days: int) -> Column:
    """Shift a timestamp back by whole days, keeping its time of day."""
    return ts - F.make_dt_interval(days=F.lit(days))


def period(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp; NULL for NULL."""
    return F.date_format(ts, "yyyy-MM")


def month_index(ts: Column) -> Column:
    """year · 100 + month, a sortable month key; NULL for NULL."""
    return (F.year(ts) * 100 + F.month(ts)).cast(T.LongType())
