"""Maintenance jobs against small tables worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paytally import schemas
from paytally.config import DEFAULTS
from paytally.plans import cards, payments
from paytally.sinks.store import CARDS, PAYMENTS, SummaryStore
from paytally.sources.tables import PaymentTables

from tests.builders import GOLDEN_INVOICES, payout_row, write_folder

DAY = dt.date(2025, 8, 4)


@pytest.fixture(scope="module")
def tables(spark):
    payouts = [payout_row(1, 1, "2025-08-03 10:00:00", 10, 4, 20), payout_row(2, 1, "2025-08-04 10:00:00", 10, 3, 30)]
    return PaymentTables(spark, write_folder(spark, invoices=GOLDEN_INVOICES, payouts=payouts, withdraws=[(1, "CARD-9")]))


def _stored(spark, path, day, cluster):
    row = (day, day, "RUB", "PS_0", "BANK_0", "C_0", cluster, "engine_0", "client_a", 7, 7, 7, 7.0, 7.0, 7.0, 7.0, "D", "invoice")
    return SummaryStore.create(spark, spark.createDataFrame([row], schemas.PAYMENT_SUMMARY), str(path), PAYMENTS)


def _daily(df):
    rows = df.where((F.col("granularity") == "D") & (F.col("order_type") == "invoice")).collect()
    return {(r.date_start, r.cluster): (r.orders_count, r.success_orders_count, r.user_count, r.amount_sum) for r in rows
            if r.amount_sum}


WANTED = {(DAY, "3 - 5"): (3, 1, 1, 175.0), (DAY, "2"): (1, 1, 1, 10.0)}


def test_reconcile_recomputes_the_window_and_drops_vanished_keys(spark, tables, tmp_path):
    store = _stored(spark, tmp_path / "s", DAY, "vanished")
    payments.reconcile(tables, store)
    assert _daily(store.read()) == WANTED


def test_catch_up_loads_what_is_missing_once(spark, tables, tmp_path):
    store = _stored(spark, tmp_path / "s", dt.date(2025, 8, 3), "1")
    assert _daily(payments.catch_up(tables, store, DEFAULTS, DAY)) == WANTED
    assert payments.catch_up(tables, store, DEFAULTS, DAY).count() == 0


def test_card_cycle_patches_the_month_and_loads_the_day(spark, tables, tmp_path):
    before = dt.date(2025, 8, 3)
    old = [(before, "CARD-9", "RUB", 1, 1, 5.0, 5.0, 0.0, 1.0, "payout"), (before, "CARD-0", "RUB", 1, 1, 5.0, 5.0, 0.0, 1.0, "payin")]
    store = SummaryStore.create(spark, spark.createDataFrame(old, schemas.CARD_SUMMARY), str(tmp_path / "c"), CARDS)
    rows = cards.full_cycle(tables, store, DEFAULTS, DAY).collect()
    assert {(r.order_type, r.date, r.pan): (r.amount_sum, r.success_amount_sum) for r in rows} == {
        ("payout", before, "CARD-9"): (20.0, 20.0), ("payout", DAY, "CARD-9"): (30.0, 0.0),
        ("payin", before, "CARD-0"): (10.0, 10.0), ("payin", DAY, "CARD-0"): (175.0, 100.0)}


def test_nothing_differs_from_an_empty_summary(spark, tables):
    none = spark.createDataFrame([], schemas.PAYMENT_SUMMARY)
    assert payments.diff(tables, none).count() == 0 and payments.stale_keys(tables, none).count() == 0
    assert cards.diff(tables, spark.createDataFrame([], schemas.CARD_SUMMARY)).count() == 0
