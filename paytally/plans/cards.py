"""Maintenance jobs of the per-card summary (payins and payouts by card-zone day)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally import schemas
from paytally.config import DEFAULTS, PAYIN, PAYOUT, Settings
from paytally.functions import periods
from paytally.functions.time import given, parse_day
from paytally.operators import compare
from paytally.plans import build
from paytally.sinks.store import SummaryStore, card_scope
from paytally.sources import stored as S
from paytally.sources.tables import PaymentTables

ORDER_TYPES = (PAYOUT, PAYIN)
EMPTY_MARK = dt.date(2025, 2, 28)
_ONE_DAY = dt.timedelta(days=1)


def _write_days(tables: PaymentTables, store: SummaryStore, settings: Settings,
                windows: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    parts = [build.card_slice_rows(tables, settings, o, a, b) for o, (a, b) in windows.items()]
    if not parts:
        return tables.spark.createDataFrame([], schemas.CARD_SUMMARY)
    new = reduce(DataFrame.unionByName, parts)
    return store.replace(new, [card_scope(o, a, b) for o, (a, b) in windows.items()])


def upload(tables: PaymentTables, store: SummaryStore, order_type: str,
           settings: Settings = DEFAULTS, day=None) -> DataFrame:
    """Replace one card-zone day of one order type; returns the rows written."""
    d = parse_day(given(day, settings.run_day))
    return _write_days(tables, store, settings, {order_type: (d, d)})


def _update_window(rows: DataFrame, order_type: str):
    h = S.card_mark(rows, order_type)
    if h is None:
        raise ValueError(f"card summary has no rows for order type {order_type!r}; "
                         "load it with an upload before running an update")
    return h, periods.update_window(h, "D")


def _new_and_old(tables, rows, order_type, settings):
    _, (a, b) = _update_window(rows, order_type)
    new = build.card_slice_rows(tables, settings, order_type, a, b)
    return new, S.card_slice(rows, order_type, a, b)


def update(tables: PaymentTables, store: SummaryStore, order_type: str,
           settings: Settings = DEFAULTS) -> DataFrame:
    """Patch stored card rows of the last month whose tracked measures changed."""
    store.recover()
    new, old = _new_and_old(tables, store.read((("order_type", order_type),)), order_type, settings)
    changed = compare.changed_rows(new, old, schemas.CARD_KEY, schemas.CARD_TRACKED)
    return store.patch(changed, (("order_type", order_type),))


def full_cycle(tables: PaymentTables, store: SummaryStore, settings: Settings = DEFAULTS,
               day=None) -> DataFrame:
    """For payouts, then payins: patch the last month, then load the run day.

    A failure of one order type does not stop the other; it is raised after
    both have run. Returns the stored rows of each order type from its update
    window start through the run day."""
    d = parse_day(given(day, settings.run_day))
    store.recover()
    starts, errors = {}, []
    for o in ORDER_TYPES:
        try:
            _, (a, _) = _update_window(store.read((("order_type", o),)), o)
            starts[o] = a
            update(tables, store, o, settings)
            upload(tables, store, o, settings, d)
        except Exception as e:
            errors.append((o, e))
    if errors:
        raise RuntimeError("card cycle failed for " + ", ".join(o for o, _ in errors)) from errors[0][1]
    rows = store.read()
    cond = reduce(lambda x, y: x | y, [(F.col("order_type") == o) & F.col("date").between(F.lit(a), F.lit(d))
                                      for o, a in starts.items()])
    return rows.where(cond)


def backfill(tables: PaymentTables, store: SummaryStore, settings: Settings = DEFAULTS,
             first_day=None, last_day=None) -> DataFrame:
    a = parse_day(given(first_day, settings.history_first_day))
    b = parse_day(given(last_day, settings.history_last_day))
    return _write_days(tables, store, settings, {o: (a, b) for o in (PAYIN, PAYOUT)})


def catch_up(tables: PaymentTables, store: SummaryStore, settings: Settings = DEFAULTS,
             as_of=None) -> DataFrame:
    until = parse_day(given(as_of, settings.run_day))
    store.recover()
    marks = {r["order_type"]: r["max_date"] for r in S.card_marks(store.read()).collect()}
    windows = {}
    for o in (PAYIN, PAYOUT):
        first = (marks.get(o) or EMPTY_MARK) + _ONE_DAY
        if first <= until:
            windows[o] = (first, until)
    return _write_days(tables, store, settings, windows)


def diff(tables: PaymentTables, rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    marks = {r["order_type"] for r in S.card_marks(rows).collect()}
    parts = []
    for o in (PAYIN, PAYOUT):
        if o not in marks:
            continue
        new, old = _new_and_old(tables, rows, o, settings)
        p = compare.differing(compare.pairs(new, old, schemas.CARD_KEY, schemas.CARD_TRACKED),
                              schemas.CARD_TRACKED)
        parts.append(p.select(F.lit(o).alias("order_type"), "*"))
    if not parts:  # nothing is stored, so nothing is compared; the columns stay the same
        none = tables.spark.createDataFrame([], schemas.CARD_SUMMARY)
        p = compare.pairs(none, rows.limit(0), schemas.CARD_KEY, schemas.CARD_TRACKED)
        return p.select(F.lit("").alias("order_type"), "*")
    return reduce(DataFrame.unionByName, parts)


def record_activity(tables: PaymentTables, activity_path: str, settings: Settings = DEFAULTS,
                    since=None) -> DataFrame:
    """Append the card activity since a UTC start to its own table (never to
    the card summary) and return the appended rows, busiest first."""
    from paytally.plans.reports import card_activity_rows
    from paytally.operators.joins import materialize
    rows = materialize(card_activity_rows(tables, settings, given(since, settings.card_activity_start)))
    rows.write.mode("append").parquet(activity_path)
    return rows.orderBy(F.col("orders_count").desc(), F.col("created_at"), F.col("pan"))


def card_summary_diff(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = PaymentTables(spark, base_dir)
    return diff(t, t.card_summary(), settings)
