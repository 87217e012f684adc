"""Library queries against reference SQL in DuckDB, on the small scales and on
the table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from paytally.config import DEFAULTS
from paytally.plans import build, insights, payer_reports, payments, reference_sql as R, reports
from paytally.sources.tables import PaymentTables

from tests.compare import duck, rows_equal

SCALES = ["sf0.001", "sf0.01", "odd"]
AUG = R.MOSCOW_AUGUST_2025["D"]
UTC_AUG = ("2025-08-01 00:00:00", "2025-09-01 00:00:00")


def _folder(root, scale):
    f = f"{root}/{scale}"
    if not os.path.isdir(f):
        pytest.skip(f"{f} missing")
    return f


CASES = {
    "extract_invoices": (reports.extract_invoices, lambda: R.extract("h2h_invoice_extract", *AUG)),
    "extract_payouts": (reports.extract_payouts, lambda: R.extract("payout_attempt_extract", *AUG)),
    "extract_card_payins": (reports.extract_card_payins, lambda: R.extract("card_payin_extract", *UTC_AUG)),
    "extract_card_payouts": (reports.extract_card_payouts, lambda: R.extract("card_payout_extract", *UTC_AUG)),
    "payer_order_counts": (reports.payer_order_counts, lambda: R.text("payer_history_counts")),
    "payer_clusters": (reports.payer_clusters, lambda: R.text("payer_frequency_buckets")),
    "payer_lookup": (reports.payer_lookup, lambda: R.text("listed_payer_counts")),
    "card_activity": (reports.card_activity, lambda: R.text("card_token_activity")),
    "invoice_bin_info": (reports.invoice_bin_info, lambda: R.text("invoice_payload_fields")),
    "high_water_marks": (reports.high_water_marks, lambda: R.text("stored_marks")),
    "window_distinct_payers": (reports.window_distinct_payers, lambda: R.text("window_payers")),
    "orphan_reference_audit": (reports.orphan_reference_audit, lambda: R.text("orphan_references")),
    "summary_slice": (reports.summary_slice, lambda: R.text("stored_payment_slice")),
    "payer_cluster_distribution": (reports.payer_cluster_distribution, lambda: R.text("payer_bucket_sizes")),
    "engine_daily_success": (reports.engine_daily_success, lambda: R.text("engine_day_success")),
    "cluster_migration": (reports.cluster_migration, lambda: R.text("payer_bucket_moves")),
    "invoice_payer_clusters": (reports.invoice_payer_clusters, lambda: R.text("invoice_history_buckets")),
    "load_audit": (reports.load_audit, lambda: R.text("extract_day_counts")),
    "payer_list_ingest": (reports.payer_list_ingest, lambda: R.text("payer_list_values")),
    "card_summary_slice": (reports.card_summary_slice, lambda: R.text("stored_card_slice")),
    "payments_summary_duplicate_keys": (reports.payments_summary_duplicate_keys, lambda: R.text("stored_duplicate_keys")),
    "stored_summary_validation": (reports.stored_summary_validation, lambda: R.text("stored_invariants")),
    "request_upload_windows": (reports.request_upload_windows, lambda: R.text("request_run_windows")),
    "merchant_daily_balance": (insights.merchant_daily_balance, lambda: R.text("merchant_balances")),
    "payer_retention": (insights.payer_retention, lambda: R.text("payer_cohorts")),
    "payments_breakdown": (insights.payments_breakdown, R.dimension_totals),
    "withdrawal_outcomes": (insights.withdrawal_outcomes, lambda: R.text("withdrawal_attempts")),
    "summary_store_restore": (payments.summary_store_restore, lambda: R.text("restored_summary")),
    "payout_payers": (payer_reports.payout_payers, lambda: R.text("payout_card_payers")),
    "payer_purchases": (payer_reports.payer_purchases, lambda: R.text("payment_tries")),
    "processor_routing": (payer_reports.processor_routing, lambda: R.text("processor_ranks")),
    "request_update_windows": (reports.request_update_windows, lambda: R.text("request_update_spans")),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, root, scale, name):
    folder = _folder(root, scale)
    fn, sql = CASES[name]
    got, want = rows_equal(fn(spark, folder), duck(folder), sql())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("order_type", ["payin", "payout"])
def test_card_summary_matches_reference(spark, root, scale, order_type):
    folder = _folder(root, scale)
    df = build.card_slice_rows(PaymentTables(spark, folder), DEFAULTS, order_type, "2025-08-01", "2025-08-31")
    got, want = rows_equal(df, duck(folder), R.card_summary_days(order_type, *UTC_AUG))
    assert len(got) == len(want)
    assert got == want
