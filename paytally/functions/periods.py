"""Calendar buckets and run windows.

Each rule exists twice: as a Column expression, so it can run over a whole
table of requests or facts, and as a scalar used to turn a job's parameters
into literal scan bounds. The scalar forms follow the same calendar rules
(Monday weeks, month arithmetic that clamps to the month's last day).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONE_DAY = dt.timedelta(days=1)


# ---------------------------------------------------------------- scalars
def monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def month_first(d: dt.date) -> dt.date:
    return d.replace(day=1)


def month_last(d: dt.date) -> dt.date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month shift; a day past the target month's end clamps to it."""
    m = d.month - 1 + n
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def bucket_of(d: dt.date, granularity: str) -> tuple[dt.date, dt.date]:
    check_granularity(granularity)
    if granularity == "D":
        return d, d
    if granularity == "W":
        s = monday(d)
        return s, s + dt.timedelta(days=6)
    return month_first(d), month_last(d)


def widen(start: dt.date, end: dt.date, granularity: str) -> tuple[dt.date, dt.date]:
    """The window grown to whole buckets of the granularity."""
    return bucket_of(start, granularity)[0], bucket_of(end, granularity)[1]


def update_window(h: dt.date, granularity: str) -> tuple[dt.date, dt.date]:
    """Trailing window an update recomputes from high-water mark ``h``.

    Days (and card days): [h minus one calendar month, h]. Weeks: from the
    Monday on or before h minus 30 days, to h. Months: the month holding h.
    """
    check_granularity(granularity)
    if granularity == "D":
        return add_months(h, -1), h
    if granularity == "W":
        return monday(h - dt.timedelta(days=30)), h
    return month_first(h), month_last(h)


def whole_buckets_between(after: dt.date, until: dt.date, granularity: str):
    """First start and last end of the whole buckets starting after ``after``
    and ending on or before ``until``; ``None`` when there are none."""
    check_granularity(granularity)
    first = after + _ONE_DAY
    if granularity == "W":
        first = monday(first) if first.weekday() == 0 else monday(first) + dt.timedelta(days=7)
    elif granularity == "M":
        first = first if first.day == 1 else add_months(month_first(first), 1)
    last_start = bucket_of(until, granularity)[0]
    last_end = bucket_of(until, granularity)[1]
    if last_end > until:
        last_end = last_start - _ONE_DAY
    if last_end < first:
        return None
    return first, last_end


def check_granularity(granularity: str) -> None:
    if granularity not in ("D", "W", "M"):
        raise ValueError(f"unknown granularity {granularity!r}; expected 'D', 'W' or 'M'")


# ---------------------------------------------------------------- columns
def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def bucket_start(day, granularity: str) -> Column:
    d = _c(day)
    check_granularity(granularity)
    if granularity == "D":
        return d
    return F.trunc(d, "week" if granularity == "W" else "month")


def bucket_end(day, granularity: str) -> Column:
    d = _c(day)
    check_granularity(granularity)
    if granularity == "D":
        return d
    if granularity == "W":
        return F.date_add(F.trunc(d, "week"), 6)
    return F.last_day(d)


_YMD_EXACT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_INT_PART = r"^\s*[0-9]+\s*$"


def repair_date(text) -> Column:
    """Date from raw ``year-month-day`` text, moving an impossible day to the
    month's last day.

    Exact ``YYYY-M-D`` text naming a real date gives that date. Otherwise text
    that splits on '-' into exactly three integers (spaces allowed around each)
    with year 1..9999 and month 1..12 gives the last day of that month. Anything
    else gives NULL.
    """
    s = _c(text)
    exact = F.when(s.rlike(_YMD_EXACT), F.try_to_date(s, "yyyy-M-d"))
    parts = F.split(s, "-", -1)
    ok_shape = (F.size(parts) == 3) & F.forall(parts, lambda p: p.rlike(_INT_PART))
    y = F.trim(parts.getItem(0)).try_cast("long")
    m = F.trim(parts.getItem(1)).try_cast("long")
    ym_ok = ok_shape & y.between(1, 9999) & m.between(1, 12)
    first = F.try_to_date(F.format_string("%04d-%02d-01", y, m), "yyyy-MM-dd")
    fallback = F.when(ym_ok, F.last_day(first))
    exact_ok = F.when(F.year(exact) >= 1, exact)
    return F.when(s.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(exact_ok, fallback))


def period_bounds(start, granularity) -> tuple[Column, Column]:
    """Half-open [start, end) of the bucket holding ``start``; NULL for an
    unknown granularity. ``granularity`` is a column or a literal text."""
    s, g = _c(start), (F.lit(granularity) if isinstance(granularity, str) and granularity in ("D", "W", "M") else _c(granularity))
    lo = (F.when(g == "D", s)
          .when(g == "W", F.trunc(s, "week"))
          .when(g == "M", F.trunc(s, "month")))
    hi = (F.when(g == "D", F.date_add(s, 1))
          .when(g == "W", F.date_add(F.trunc(s, "week"), 7))
          .when(g == "M", F.add_months(F.trunc(s, "month"), 1)))
    return lo, hi


def upload_window(as_of: dt.date, granularity: str) -> tuple[dt.date, dt.date]:
    """First and last day that a run on ``as_of`` loads: that day, or the whole week or month before its own."""
    if granularity == "D":
        return as_of, as_of
    before = widen(as_of, as_of, granularity)[0] - dt.timedelta(days=1)
    return widen(before, before, granularity)


def upload_window_cols(as_of, granularity, job) -> tuple[Column, Column]:
    """Window an upload covers. Summary jobs: D is the as-of day, W the whole
    week before the as-of week, M the month before the as-of month. Card jobs
    always take the as-of day."""
    a, g, j = _c(as_of), _c(granularity), _c(job)
    wk = F.trunc(a, "week")
    mo = F.trunc(a, "month")
    start = (F.when(j == "card", a)
             .when(j == "summary", F.when(g == "D", a)
                   .when(g == "W", F.date_sub(wk, 7))
                   .when(g == "M", F.add_months(mo, -1))))
    end = (F.when(j == "card", a)
           .when(j == "summary", F.when(g == "D", a)
                 .when(g == "W", F.date_sub(wk, 1))
                 .when(g == "M", F.date_sub(mo, 1))))
    return start, end


def update_window_cols(h, granularity) -> tuple[Column, Column]:
    """Column form of :func:`update_window`; ``granularity`` 'D' also serves cards."""
    hh, g = _c(h), _c(granularity)
    start = (F.when(g == "D", F.add_months(hh, -1))
             .when(g == "W", F.trunc(F.date_sub(hh, 30), "week"))
             .when(g == "M", F.trunc(hh, "month")))
    end = (F.when(g.isin("D", "W"), hh)
           .when(g == "M", F.last_day(hh)))
    return start, end
