"""The kept payer counts against a full recount, as invoices arrive late, repeated and without a payer."""

import datetime as dt

from paytally.config import DEFAULTS
from paytally.operators.payers import payer_order_counts
from paytally.plans import payments
from paytally.sinks.payer_history import PayerHistory
from paytally.sinks.store import PAYMENTS, SummaryStore
from paytally.sources.tables import PaymentTables

from tests.builders import invoice_row, write_folder


def _row(id, payer, created):
    return invoice_row(id, payer, created, 30, 2, 10, 1)


FIRST = [_row(1, 10, "2025-08-04 09:00:00"), _row(2, 10, "2025-08-05 09:00:00"), _row(3, 20, "2025-08-05 22:30:00"),
         _row(4, None, "2025-08-06 01:00:00"), _row(5, 20, "2025-03-31 20:59:59"), _row(6, 20, "2025-03-31 21:00:00")]
# A late row, a copy of an old one, and a new day.
LATER = [_row(7, 10, "2025-08-04 10:00:00"), FIRST[1], _row(8, 30, "2025-08-09 10:00:00"), _row(9, None, "2025-08-09 11:00:00")]


def _counts(df):
    return {r["payer_id"]: r["orders_count"] for r in df.collect()}


def test_counts_follow_new_late_and_repeated_invoices(spark, tmp_path):
    history = PayerHistory(spark, str(tmp_path / "payers"))
    seen = []
    for rows in (FIRST, LATER, [LATER[0]]):
        seen += rows
        t = PaymentTables(spark, write_folder(spark, invoices=seen))
        days = history.refresh(t)
        assert _counts(history.counts()) == _counts(payer_order_counts(t, DEFAULTS))
        if rows is LATER:
            assert days == [dt.date(2025, 8, 4), dt.date(2025, 8, 9)]
    assert days == []


def test_upload_with_kept_counts_equals_a_recount(spark, tmp_path):
    t = PaymentTables(spark, write_folder(spark, invoices=FIRST + LATER))
    stores = [SummaryStore(spark, str(tmp_path / name), PAYMENTS) for name in ("kept", "recounted")]
    period = ("2025-08-04", "2025-08-09")
    payments.upload(t, stores[0], "W", "invoice", DEFAULTS, *period, PayerHistory(spark, str(tmp_path / "payers")))
    payments.upload(t, stores[1], "W", "invoice", DEFAULTS, *period)
    kept, recounted = (sorted(s.read().collect()) for s in stores)
    assert kept == recounted and {r["cluster"] for r in kept} == {"-", "1", "2", "3 - 5"}
