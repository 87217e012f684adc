"""Cross-checks of the summaries against totals worked out by hand."""

from paytally.plans import reports

from tests.builders import GOLDEN_INVOICES, payout_row, write_folder

# Made-up attempts: one paid, one failed and without a withdrawal, one of a merchant that isn't reported.
PAYOUTS = [payout_row(1, 7, "2025-08-04 09:00:00", 5, 4, 30.00), payout_row(2, None, "2025-07-31 22:00:00", 5, 3, 2.50),
           payout_row(3, 8, "2025-08-04 09:00:00", 5, 4, 99.00, client=4000)]


def test_granularities_agree_on_totals(spark):
    folder = write_folder(spark, invoices=GOLDEN_INVOICES, payouts=PAYOUTS)
    rows = {tuple(r) for r in reports.granularity_consistency_check(spark, folder).collect()}
    assert rows == {("invoice", g, 6, 3, 190.0, 115.0, 75.0, True) for g in "DWM"} \
        | {("payout", g, 1, 1, 32.5, 30.0, 2.5, True) for g in "DWM"}


def test_cards_reconcile_with_payments(spark):
    folder = write_folder(spark, invoices=GOLDEN_INVOICES, payouts=PAYOUTS, withdraws=[(7, "CARD-7")])
    rows = {tuple(r) for r in reports.card_payments_reconcile(spark, folder).collect()}
    assert rows == {("payin", "RUB", 6, 5, 190.0, 190.0), ("payout", "RUB", 2, 1, 32.5, 30.0)}
