"""CSV exports round-trip exactly; estimates stay within their error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from paytally.config import DEFAULTS
from paytally.functions.measures import nan_to_null
from paytally.plans import build, exports, reports
from paytally.sources.tables import PaymentTables


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def folder(request, root):
    f = f"{root}/{request.param}"
    if not os.path.isdir(f):
        pytest.skip(f"{f} missing")
    return f


def test_csv_exports_round_trip(spark, folder, tmp_path):
    t = PaymentTables(spark, folder)
    got = exports.payments_summary_csv_export(spark, folder, out_dir=str(tmp_path / "p"))
    want = t.payment_summary().withColumn("avg_close_time", nan_to_null("avg_close_time"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got = exports.card_summary_csv_export(spark, folder, out_dir=str(tmp_path / "c"), confirm=True)
    want = t.card_summary().withColumn("avg_close_time", nan_to_null("avg_close_time"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_card_export_needs_confirmation(spark, folder):
    with pytest.raises(PermissionError):
        exports.card_summary_csv_export(spark, folder)


def test_estimates_within_bounds(spark, folder):
    keys = ["date_start", "currency", "payment_system", "bank_name", "bank_country", "cluster",
            "engine", "client_name"]
    approx = reports.approx_invoice_user_count(spark, folder).select(*keys, F.col("user_count").alias("est"))
    exact = build.summary_slice_rows(PaymentTables(spark, folder), DEFAULTS, "D", "invoice")
    j = exact.join(approx, [F.col(k).eqNullSafe(approx[k]) for k in keys] and keys, "left")
    bad = j.where(F.col("est").isNull() | ((F.col("user_count") <= 10) & (F.col("est") != F.col("user_count")))
                  | (F.abs(F.col("est") - F.col("user_count")) > 0.05 * F.col("user_count")))
    assert j.count() == exact.count() and bad.count() == 0
    t = PaymentTables(spark, folder)
    parts = []
    for o in ("payin", "payout"):
        f, _, _ = build.card_facts(t, DEFAULTS, o, DEFAULTS.history_first_day, DEFAULTS.history_last_day)
        parts.append(f.where(F.col("pan").isNotNull()).select(F.lit(o).alias("order_type"),
                                                              F.to_date("created_at").alias("date"), "pan"))
    exact_cards = parts[0].unionByName(parts[1]).groupBy("order_type", "date").agg(
        F.count_distinct("pan").alias("n"))
    est = reports.approx_daily_distinct_cards(spark, folder)
    j = exact_cards.join(est, ["order_type", "date"], "full")
    assert j.where(F.col("n").isNull() | F.col("distinct_cards").isNull()
                   | (F.abs(F.col("distinct_cards") - F.col("n")) > 0.05 * F.col("n"))).count() == 0
