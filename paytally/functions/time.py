"""Time zones and window bounds.

Timestamps are stored as ``TIMESTAMP_NTZ`` holding UTC wall time. Windows are
given as inclusive local days; they become half-open UTC bounds computed once
on the driver, so the scan filters are plain literals that reach the Parquet
reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UTC = ZoneInfo("UTC")


def given(value, default):
    """``value``, or ``default`` where none is given; a blank text is a value, and no valid day."""
    return default if value is None else value


def parse_day(value) -> dt.date:
    """A date from a ``date`` or a ``YYYY-MM-DD`` text, outer blanks aside; anything else raises."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str) and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value.strip()):
        try:
            return dt.date.fromisoformat(value.strip())
        except ValueError as e:
            raise ValueError(f"unparseable window bound: {value!r}") from e
    raise ValueError(f"unparseable window bound: {value!r}")


def local_midnight_utc(day: dt.date, zone: str) -> dt.datetime:
    """UTC wall time of 00:00 local time on ``day`` in ``zone`` (naive)."""
    local = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))
    return local.astimezone(_UTC).replace(tzinfo=None)


def day_range_utc(first_day, last_day, zone: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC bounds covering the inclusive local days [first, last]."""
    a, b = parse_day(first_day), parse_day(last_day)
    return (local_midnight_utc(a, zone),
            local_midnight_utc(b + dt.timedelta(days=1), zone))


def ntz(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (folded to a constant by the optimizer)."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def created_between(col: str | Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(lo)) & (c < ntz(hi))


def to_zone(col: str | Column, zone: str) -> Column:
    """UTC wall time to wall time in ``zone`` (daylight saving handled per row)."""
    c = F.col(col) if isinstance(col, str) else col
    if zone.upper() in ("UTC", "Z", "ETC/UTC"):
        return c
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end``; negative when end is earlier."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)
