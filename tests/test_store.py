"""Replace and patch semantics of the partitioned summary store."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from paytally import schemas
from paytally.config import DEFAULTS
from paytally.plans import cards, payments
from paytally.sinks.store import CARDS, PAYMENTS, SummaryStore
from paytally.sources.tables import PaymentTables

from tests.builders import GOLDEN_INVOICES, write_folder

D = dt.date


def _row(day, cluster, orders, g="D", o="invoice", avg=1.0, amount=1.0):
    return (day, day, "RUB", "PS_0", "BANK_0", "C_0", cluster, "engine_0", "client_a", orders, 0, 1,
            amount, 0.0, amount, avg, g, o)


def _store(spark, rows):
    df = spark.createDataFrame(rows, schemas.PAYMENT_SUMMARY)
    return SummaryStore.create(spark, df, tempfile.mkdtemp(prefix="run-") + "/s", PAYMENTS)


def _multiset(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                  key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    return PaymentTables(spark, write_folder(spark, invoices=GOLDEN_INVOICES))


def test_upload_replaces_window_and_is_idempotent(spark, tables):
    other = _row(D(2025, 8, 4), "1", 9, o="payout")
    stale = _row(D(2025, 8, 5), "1", 7)            # in the window, no facts now: removed
    outside = _row(D(2025, 7, 30), "1", 5)         # outside the window: kept
    store = _store(spark, [other, stale, outside, _row(D(2025, 8, 4), "old", 2)])
    written = payments.upload(tables, store, "D", "invoice", DEFAULTS, "2025-08-01", "2025-08-31")
    after = store.read()
    mine = after.where((F.col("granularity") == "D") & (F.col("order_type") == "invoice"))
    assert _multiset(mine.where(F.col("date_start") >= F.lit(D(2025, 8, 1)))) == _multiset(written)
    assert after.where((F.col("order_type") == "payout")).count() == 1
    assert mine.where(F.col("date_start") == F.lit(D(2025, 7, 30))).count() == 1
    assert mine.where(F.col("date_start") == F.lit(D(2025, 8, 5))).count() == 0
    first = _multiset(store.read())
    payments.upload(tables, store, "D", "invoice", DEFAULTS, "2025-08-01", "2025-08-31")
    assert _multiset(store.read()) == first


def test_upload_without_facts_writes_nothing(spark, tables):
    keep = _row(D(2025, 6, 5), "1", 7)
    store = _store(spark, [keep])
    written = payments.upload(tables, store, "D", "invoice", DEFAULTS, "2025-06-01", "2025-06-30")
    assert written.count() == 0
    assert store.read().count() == 1


def test_update_patches_tracked_measures_only(spark, tables):
    # Stored rows for 3 and 4 August: one stale key, one unpaired key, NaN average.
    new = payments.upload(tables, _store(spark, [_row(D(2025, 8, 1), "1", 1)]), "D", "invoice",
                          DEFAULTS, "2025-08-03", "2025-08-04").collect()
    k = [r for r in new if r.cluster == "3 - 5"][0]
    stale = list(k)
    stale[9] = 99                     # orders_count differs only: not a change on its own
    stale[13] = 1.0                   # success_amount_sum differs: a change
    stale[15] = float("nan")
    unpaired = _row(D(2025, 8, 4), "zz", 3)
    store = _store(spark, [tuple(stale), tuple(stale), unpaired] + [tuple(r) for r in new if r.cluster != "3 - 5"])
    changed = payments.update(tables, store, "D", "invoice").collect()
    assert [(r.cluster, r.success_amount_sum) for r in changed] == [("3 - 5", 100.0)]
    rows = store.read().collect()
    patched = [r for r in rows if r.cluster == "3 - 5"]
    assert len(patched) == 2 and all(r.orders_count == 99 and r.success_amount_sum == 100.0
                                     and r.avg_close_time == 37.75 for r in patched)
    assert [r.orders_count for r in rows if r.cluster == "zz"] == [3]
    assert payments.update(tables, store, "D", "invoice").count() == 0


def test_update_on_empty_slice_fails_clearly(spark, tables):
    store = _store(spark, [_row(D(2025, 8, 1), "1", 1, o="payout")])
    with pytest.raises(ValueError, match="no rows"):
        payments.update(tables, store, "D", "invoice")


def test_card_cycle_and_catch_up(spark, tables):
    df = spark.createDataFrame([(D(2025, 8, 3), "CARD-0", "RUB", 1, 0, 5.0, 0.0, 5.0, float("nan"), "payin")],
                               schemas.CARD_SUMMARY)
    store = SummaryStore.create(spark, df, tempfile.mkdtemp(prefix="run-") + "/c", CARDS)
    changed = cards.update(tables, store, "payin").collect()
    assert [(r.date, r.amount_sum) for r in changed] == [(D(2025, 8, 3), 10.0)]
    caught = cards.catch_up(tables, store, DEFAULTS, "2025-08-04").collect()
    assert {(r.order_type, r.date) for r in caught} == {("payin", D(2025, 8, 4))}
    assert cards.catch_up(tables, store, DEFAULTS, "2025-08-04").count() == 0


def test_diff_and_stale_keys(spark, tables):
    new = payments.upload(tables, _store(spark, [_row(D(2025, 8, 1), "1", 1)]), "D", "invoice",
                          DEFAULTS, "2025-08-03", "2025-08-04").collect()
    k = [r for r in new if r.cluster == "3 - 5"][0]
    same = tuple(k)
    moved = list(k)
    moved[12] = 170.004                # amount_sum: rounds to 170.0, differs from 175.0
    only_stored = _row(D(2025, 8, 4), "zz", 3)
    rest = [tuple(r) for r in new if r.cluster not in ("3 - 5", "2")]
    stored = spark.createDataFrame([same, tuple(moved), only_stored] + rest, schemas.PAYMENT_SUMMARY)
    d = payments.diff(tables, stored).collect()
    assert len(d) == 1
    assert (d[0].granularity, d[0].cluster, d[0].amount_sum_new, d[0].amount_sum_old) == ("D", "3 - 5", 175.0, 170.0)
    sides = {(r.cluster, r.side) for r in payments.stale_keys(tables, stored).collect()}
    assert sides == {("zz", "stored_only"), ("2", "new_only")}
