"""Maintenance jobs of the payments summary.

* upload: recompute a window (widened to whole buckets) and replace its buckets.
* full load, backfill, catch-up: the same over several slices in one write.
* update: recompute the trailing window behind the stored high-water mark and
  patch stored rows whose tracked measures changed late.
* diff and stale keys: what an update would change or leave alone, read-only.
* requested loads: work off a log of requested uploads.
* restore: rebuild the stored summary from the reporting warehouse's copy.
* reconcile: replace each slice's whole update window with a recomputation.
* late update: patch rows of any age whose payments finished after their bucket.

Jobs on invoices can be given the kept ``PayerHistory``; they then bring it up to date
and take the payers' counts from there instead of counting the whole history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally import schemas
from paytally.config import DEFAULTS, GRANULARITIES, INVOICE, PAYOUT, Settings
from paytally.functions import periods
from paytally.functions.measures import nan_to_null
from paytally.functions.time import given, ntz, parse_day, to_zone
from paytally.operators import compare
from paytally.operators.joins import materialize, small
from paytally.plans import build
from paytally.session import work_path
from paytally.sinks.payer_history import PayerHistory
from paytally.sinks.store import PAYMENTS, SummaryStore, null_safe_on, payment_scope
from paytally.sources import stored as S
from paytally.sources.tables import PaymentTables

# High-water mark assumed for a slice with nothing stored: the day before the facts begin.
EMPTY_MARK = dt.date(2025, 2, 28)


def _counts(tables: PaymentTables, history: PayerHistory | None) -> DataFrame | None:
    """The payers' counts from their kept history, up to date; None without one."""
    if history is None:
        return None
    history.refresh(tables)
    return history.counts()


def _write_slices(tables: PaymentTables, store: SummaryStore, settings: Settings, windows: dict,
                  history: PayerHistory | None = None, empty: bool = False) -> DataFrame:
    widened = {s: periods.widen(parse_day(a), parse_day(b), s[0]) for s, (a, b) in windows.items()}
    new = build.summary_slices(tables, settings, widened, _counts(tables, history))
    if new is None:
        return tables.spark.createDataFrame([], schemas.PAYMENT_SUMMARY)
    return store.replace(new, [payment_scope(g, o, a, b) for (g, o), (a, b) in widened.items()], empty)


def upload(tables: PaymentTables, store: SummaryStore, granularity: str, order_type: str,
           settings: Settings = DEFAULTS, first_day=None, last_day=None,
           history: PayerHistory | None = None) -> DataFrame:
    """Replace the buckets of one slice over a window; returns the rows written."""
    a = parse_day(given(first_day, settings.window_start))
    b = parse_day(given(last_day, settings.window_end))
    return _write_slices(tables, store, settings, {(granularity, order_type): (a, b)}, history)


def full_load(tables: PaymentTables, store: SummaryStore, settings: Settings = DEFAULTS,
              first_day=None, last_day=None, history: PayerHistory | None = None) -> DataFrame:
    """Daily and monthly slices of invoices and payouts for the reporting
    window, in one write."""
    a = parse_day(given(first_day, settings.window_start))
    b = parse_day(given(last_day, settings.window_end))
    slices = [("D", INVOICE), ("M", INVOICE), ("D", PAYOUT), ("M", PAYOUT)]
    return _write_slices(tables, store, settings, {s: (a, b) for s in slices}, history)


def backfill(tables: PaymentTables, store: SummaryStore, settings: Settings = DEFAULTS,
             first_day=None, last_day=None) -> DataFrame:
    """All six slices over the whole history, every bucket replaced."""
    a = parse_day(given(first_day, settings.history_first_day))
    b = parse_day(given(last_day, settings.history_last_day))
    return _write_slices(tables, store, settings, {s: (a, b) for s in build.ALL_SLICES})


def catch_up(tables: PaymentTables, store: SummaryStore, settings: Settings = DEFAULTS,
             as_of=None) -> DataFrame:
    """Every whole bucket missing after each slice's latest stored date, up to
    ``as_of``; a rerun finds nothing missing."""
    until = parse_day(given(as_of, settings.run_day))
    store.recover()
    marks = {(r["granularity"], r["order_type"]): r["max_date"]
             for r in S.payment_marks(store.read()).collect()}
    windows = {}
    for g, o in build.ALL_SLICES:
        span = periods.whole_buckets_between(marks.get((g, o)) or EMPTY_MARK, until, g)
        if span:
            windows[(g, o)] = span
    return _write_slices(tables, store, settings, windows)


def requested_loads(tables: PaymentTables, store: SummaryStore,
                    settings: Settings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """Load the period that each requested upload's run date calls for.

    Returns the rows written, and the requests not taken with the reason, which are also
    added to the table ``<store>.refused`` with the time of the run. A period requested several times is loaded once; one without facts keeps
    what is stored. Typed dates in a request are ignored."""
    r = tables.load_requests()

    def isnt(column, *values):
        return ~F.coalesce(F.col(column).isin(*values), F.lit(False))
    reason = F.when(isnt("job", "summary"), "another job").when(isnt("mode", "upload"), "not an upload") \
        .when(isnt("granularity", *GRANULARITIES), "unknown granularity") \
        .when(isnt("order_type", INVOICE, PAYOUT), "unknown order type").when(F.col("as_of").isNull(), "no run date")
    judged = r.withColumn("reason", reason)
    refused = materialize(judged.where(F.col("reason").isNotNull()))
    refused.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(f"{store.path}.refused")
    first, last = periods.upload_window_cols("as_of", "granularity", "job")
    wanted = materialize(judged.where(F.col("reason").isNull()).select(
        "granularity", "order_type", first.alias("date_start"), last.alias("_last")).distinct())
    asked = [(w["granularity"], w["order_type"], w["date_start"], w["_last"]) for w in wanted.collect()]
    spans = {}
    for g, o, a, b in asked:
        low, high = spans.get((g, o), (a, b))
        spans[g, o] = min(a, low), max(b, high)
    if not spans:
        return tables.spark.createDataFrame([], schemas.PAYMENT_SUMMARY), refused
    new = build.summary_slices(tables, settings, spans).join(
        small(wanted.drop("_last"), settings.broadcast_max_rows), ["granularity", "order_type", "date_start"], "left_semi")
    return store.replace(new, [payment_scope(*w) for w in asked]), refused


def restore(copy: DataFrame, path: str) -> tuple[SummaryStore, DataFrame]:
    """Write the warehouse's copy of the payments summary as a new store at ``path``.

    Counts must be whole numbers, and the number of orders must be there. Rows
    that break this are set aside whole in the table ``<path>.set_aside``, with their original values, and returned."""
    whole = [F.col(c).isNull() | (~F.isnan(c) & (F.col(c) == F.rint(c)) & (F.col(c) >= -2.0 ** 63) & (F.col(c) < 2.0 ** 63))
             for c in schemas.COUNTS]
    fits = F.col("orders_count").isNotNull() & reduce(lambda a, b: a & b, whole)
    good = schemas.conform(copy.where(fits), schemas.PAYMENT_SUMMARY).withColumn("avg_close_time", nan_to_null("avg_close_time"))
    store = SummaryStore.create(copy.sparkSession, good, path, PAYMENTS)
    aside = f"{store.path}.set_aside"
    copy.where(~fits).write.parquet(aside)
    return store, copy.sparkSession.read.schema(copy.schema).parquet(aside)


def _update_window(store_rows: DataFrame, granularity: str, order_type: str):
    h = S.payment_mark(store_rows, granularity, order_type)
    if h is None:
        raise ValueError(
            f"payments summary has no rows for granularity {granularity!r} and order type "
            f"{order_type!r}; load it with an upload before running an update")
    return h, periods.update_window(h, granularity)


def _new_and_old(tables: PaymentTables, stored_rows: DataFrame, granularity: str,
                 order_type: str, settings: Settings, counts=None):
    _, (a, b) = _update_window(stored_rows, granularity, order_type)
    new = build.summary_slices(tables, settings, {(granularity, order_type): (a, b)}, counts)
    old = S.payment_slice(stored_rows, granularity, order_type, a, b)
    return new, old


def changed_rows(tables: PaymentTables, stored_rows: DataFrame, granularity: str,
                 order_type: str, settings: Settings = DEFAULTS) -> DataFrame:
    new, old = _new_and_old(tables, stored_rows, granularity, order_type, settings)
    return compare.changed_rows(new, old, schemas.PAYMENT_KEY, schemas.PAYMENT_TRACKED)


def update(tables: PaymentTables, store: SummaryStore, granularity: str, order_type: str,
           settings: Settings = DEFAULTS) -> DataFrame:
    """Patch stored rows of one slice whose tracked measures changed; returns
    one row per changed key with the new values."""
    store.recover()
    rows = store.read((("granularity", granularity), ("order_type", order_type)))
    changed = changed_rows(tables, rows, granularity, order_type, settings)
    return store.patch(changed, (("granularity", granularity), ("order_type", order_type)))


def _each_slice(tables, stored_rows, settings, fn) -> DataFrame:
    """``fn(new, old)`` for every stored slice over its update window. The
    recomputations of all slices come from one plan, so each order type's
    facts are extracted and de-duplicated once, and are materialised so that
    each pairing is a small plan over summary rows."""
    marks = {(r["granularity"], r["order_type"]): r["max_date"]
             for r in S.payment_marks(stored_rows).collect()}
    windows = {s: periods.update_window(marks[s], s[0]) for s in build.ALL_SLICES if marks.get(s)}
    if not windows:  # nothing is stored, so nothing is compared; the columns stay the same
        none = tables.spark.createDataFrame([], schemas.PAYMENT_SUMMARY)
        return fn(none, stored_rows.limit(0)).select(F.lit("").alias("granularity"), F.lit("").alias("order_type"), "*")
    new_all = materialize(build.summary_slices(tables, settings, windows))
    parts = []
    for (g, o), (a, b) in windows.items():
        new = new_all.where((F.col("granularity") == g) & (F.col("order_type") == o))
        old = S.payment_slice(stored_rows, g, o, a, b)
        parts.append(fn(new, old).select(F.lit(g).alias("granularity"), F.lit(o).alias("order_type"), "*"))
    return reduce(DataFrame.unionByName, parts)


def diff(tables: PaymentTables, stored_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Old and new values of every differing (new, stored) pair, all slices."""
    key, tracked = schemas.PAYMENT_KEY, schemas.PAYMENT_TRACKED
    return _each_slice(tables, stored_rows, settings,
                       lambda n, o: compare.differing(compare.pairs(n, o, key, tracked), tracked))


def stale_keys(tables: PaymentTables, stored_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keys an update ignores because they are on one side only, all slices."""
    return _each_slice(tables, stored_rows, settings,
                       lambda n, o: compare.one_sided_keys(n, o, schemas.PAYMENT_KEY))


def reconcile(tables: PaymentTables, store: SummaryStore, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace each slice's update window with a fresh recomputation."""
    store.recover()
    marks = {(r["granularity"], r["order_type"]): r["max_date"]
             for r in S.payment_marks(store.read()).collect()}
    windows = {s: periods.update_window(marks[s], s[0]) for s in build.ALL_SLICES if marks.get(s)}
    return _write_slices(tables, store, settings, windows, empty=True)


def _days_finished_late(facts: DataFrame, settings: Settings, since: dt.datetime | None) -> tuple[dt.date, dt.date] | None:
    """First and last local day of the facts that finished on a later day (at ``since`` or after, UTC)."""
    created, finished = (F.to_date(to_zone(c, settings.report_zone)) for c in ("created_at", "finished_at"))
    late = facts.where(finished > created)
    if since is not None:
        late = late.where(F.col("finished_at") >= ntz(since))
    first, last = late.agg(F.min(created), F.max(created)).first()
    return (first, last) if first else None


def late_changes(tables: PaymentTables, stored_rows: DataFrame, settings: Settings = DEFAULTS,
                 since: dt.datetime | None = None) -> DataFrame:
    """New values of stored rows, of any age, that differ and hold a payment that finished after their bucket."""
    windows = {}
    for order_type, facts in ((INVOICE, tables.invoice()), (PAYOUT, tables.withdraw_engine())):
        if days := _days_finished_late(facts, settings, since):
            windows |= {(g, order_type): days for g in GRANULARITIES}
    if not windows:
        return tables.spark.createDataFrame([], schemas.PAYMENT_SUMMARY)
    new = build.summary_slices(tables, settings, windows, late_only=True)
    return compare.changed_rows(materialize(new), stored_rows, PAYMENTS.key, schemas.PAYMENT_TRACKED)


def late_update(tables: PaymentTables, store: SummaryStore, settings: Settings = DEFAULTS,
                since: dt.datetime | None = None) -> DataFrame:
    """Patch stored rows of every slice that a payment changed by finishing after their bucket had ended.

    The trailing updates miss those once the bucket is older than their window. With ``since``,
    only payments that finished at that instant (UTC) or later are looked for, such as those since
    the last run. Returns one row per changed key; a rerun finds none."""
    store.recover()
    return store.patch(late_changes(tables, store.read(), settings, since), ())


def update_rerun_check(spark: SparkSession, tables: PaymentTables, source: DataFrame,
                       granularity: str = "D", order_type: str = INVOICE,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Apply an update to a private copy of ``source``, run it again, and
    report (changed_first, changed_second, untouched_equal)."""
    store = SummaryStore.create(spark, source, work_path(spark, "rerun-check"), PAYMENTS)
    before = materialize(store.read())
    first = update(tables, store, granularity, order_type, settings)
    n_first = first.count()
    second = update(tables, store, granularity, order_type, settings)
    n_second = second.count()
    after = store.read()
    lay = PAYMENTS
    keys = first.select(*lay.key)

    def outside(df):
        return df.join(keys, null_safe_on(df, keys, lay.key), "left_anti")

    b_out, a_out = outside(before), outside(after)
    equal = b_out.exceptAll(a_out).isEmpty() and a_out.exceptAll(b_out).isEmpty()
    return spark.createDataFrame([(n_first, n_second, equal)],
                                 "changed_first bigint, changed_second bigint, untouched_equal boolean")


# ------------------------------------------------------------------ (spark, base_dir) views
def payments_summary_diff(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = PaymentTables(spark, base_dir)
    return diff(t, t.payment_summary(), settings)


def payments_summary_stale_keys(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    t = PaymentTables(spark, base_dir)
    return stale_keys(t, t.payment_summary(), settings)


def summary_update_rerun_check(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the daily invoice update twice on a private copy of the stored
    summary: the second run must find nothing, the real table is never touched."""
    t = PaymentTables(spark, base_dir)
    return update_rerun_check(spark, t, t.payment_summary(), "D", INVOICE, settings)


def summary_store_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payments summary as restored from the warehouse's copy into a new store."""
    store, _ = restore(PaymentTables(spark, base_dir).read("warehouse_payments"), work_path(spark, "restored-summary"))
    return store.read()
