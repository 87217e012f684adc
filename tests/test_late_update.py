"""Patching of old summary rows after late payments, and what a replacement leaves alone."""

import datetime as dt

import pytest

from paytally.config import DEFAULTS, INVOICE
from paytally.plans import build, payments
from paytally.sinks.store import PAYMENTS, SummaryStore, payment_scope
from paytally.sources.tables import PaymentTables

from tests.builders import invoice_row, payout_row, write_folder

DAY = 86_400


def _tables(spark, finish, status):
    """One payment and one payout of May that are open or finished ``finish`` seconds after their start, and others."""
    return PaymentTables(spark, write_folder(
        spark,
        invoices=[invoice_row(1, 10, "2025-05-06 09:00:00", finish, status, 100, 1), invoice_row(2, 11, "2025-05-06 10:00:00", 30, 2, 7, 1, engine=1),
                  invoice_row(3, 12, "2025-08-20 10:00:00", 30, 2, 7, 1)],
        payouts=[payout_row(1, 1, "2025-05-06 09:00:00", finish, 4 if finish else 1, 40)]))


@pytest.mark.parametrize("days, slices", [(0, set()), (2, {"D"}), (6, {"D", "W"}), (60, {"D", "W", "M"})])
def test_rows_of_any_age_are_patched(spark, tmp_path, days, slices):
    store = SummaryStore(spark, str(tmp_path / "s"), PAYMENTS)
    payments.backfill(_tables(spark, None, 1), store)
    late = _tables(spark, days * DAY + 60, 2)
    before = {tuple(r) for r in store.read().collect()}
    changed = payments.late_update(late, store).collect()
    assert {(r["granularity"], r["order_type"]) for r in changed} == {(g, o) for g in slices for o in ("invoice", "payout")}
    assert all(r["success_orders_count"] == 1 and r["avg_close_time"] == days * DAY + 60 for r in changed)
    after = {tuple(r) for r in store.read().collect()}
    assert len(before) == len(after) == store.read().count() and len(after - before) == len(changed)
    assert payments.late_update(late, store).count() == 0


def test_only_payments_finished_since_the_last_run(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path / "s"), PAYMENTS)
    payments.backfill(_tables(spark, None, 1), store)
    late = _tables(spark, 60 * DAY, 2)
    assert payments.late_update(late, store, since=dt.datetime(2025, 7, 6)).count() == 0
    assert payments.late_update(late, store, since=dt.datetime(2025, 7, 5)).count() == 6


def test_equal_buckets_are_not_written_again(spark, tmp_path, monkeypatch):
    store, t = SummaryStore(spark, str(tmp_path / "s"), PAYMENTS), _tables(spark, 60, 2)
    payments.backfill(t, store)
    files = set(store.read().inputFiles())
    payments.backfill(t, store)
    assert set(store.read().inputFiles()) == files
    payments.backfill(_tables(spark, 61, 2), store)
    kept = files & set(store.read().inputFiles())
    assert kept and all("2025-08-" in f for f in kept)


def test_windows_without_facts_are_emptied_on_request_only(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path / "s"), PAYMENTS)
    payments.backfill(_tables(spark, 60, 2), store)
    none, scope = store.read().limit(0), [payment_scope("D", "invoice", dt.date(2025, 5, 1), dt.date(2025, 5, 31))]
    n = store.read().count()
    store.replace(none, scope)
    assert store.read().count() == n
    store.replace(none, scope, empty=True)
    assert store.read().count() == n - 2


def test_reconcile_empties_slices_whose_facts_are_gone(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path / "s"), PAYMENTS)
    payments.backfill(_tables(spark, 60, 2), store)
    payments.reconcile(PaymentTables(spark, write_folder(spark)), store)
    left = {(r["granularity"], r["order_type"], r["date_start"]) for r in store.read().collect()}
    assert left == {("D", "invoice", dt.date(2025, 5, 6)), ("W", "invoice", dt.date(2025, 5, 5)), ("M", "invoice", dt.date(2025, 5, 1))}


def test_repeated_invoices_count_once_and_move_only_to_their_payer(spark):
    row = invoice_row(1, 10, "2025-05-06 09:00:00", 60, 2, 100, 1)
    tables = PaymentTables(spark, write_folder(spark, invoices=[row, row, invoice_row(2, 10, "2025-05-06 09:00:00", 60, 2, 100, 1)]))
    may = (dt.date(2025, 5, 1), dt.date(2025, 5, 31))
    rows = build.summary_slices(tables, DEFAULTS, {(g, INVOICE): may for g in "DM"})
    assert [(r["orders_count"], r["user_count"], r["amount_sum"]) for r in rows.collect()] == [(2, 1, 200.0)] * 2
    assert "hashpartitioning(order_id" not in rows._jdf.queryExecution().executedPlan().toString()
