"""The worked example of seven invoices, checked row by row."""

import datetime as dt

import pytest

from paytally.config import DEFAULTS
from paytally.plans import build
from paytally.sources.tables import PaymentTables

from tests.builders import GOLDEN_INVOICES, invoice_row, write_folder


@pytest.fixture(scope="module")
def golden(spark):
    return PaymentTables(spark, write_folder(spark, invoices=GOLDEN_INVOICES))


def test_daily_summary_of_4_august(golden):
    rows = build.summary_slice_rows(golden, DEFAULTS, "D", "invoice", "2025-08-04", "2025-08-04").collect()
    got = {(r.cluster, r.bank_name): (r.orders_count, r.success_orders_count, r.user_count, r.amount_sum,
                                      r.success_amount_sum, r.reject_amount_sum, r.avg_close_time)
           for r in rows}
    assert got == {
        ("3 - 5", "BANK_0"): (3, 1, 1, 175.0, 100.0, 75.0, 37.75),
        ("2", "BANK_0"): (1, 1, 1, 10.0, 10.0, 0.0, 10.0),
        ("-", "-"): (1, 0, 0, 0.0, 0.0, 0.0, None),
    }
    assert {r.date_start for r in rows} == {dt.date(2025, 8, 4)}
    assert all(r.granularity == "D" and r.order_type == "invoice" for r in rows)


def test_card_summary_of_3_and_4_august(golden):
    rows = build.card_slice_rows(golden, DEFAULTS, "payin", "2025-08-03", "2025-08-04").collect()
    got = {(r.date, r.pan): (r.orders_count, r.success_orders_count, r.amount_sum, r.success_amount_sum,
                             r.reject_amount_sum, r.avg_close_time) for r in rows}
    assert got == {
        (dt.date(2025, 8, 3), "CARD-0"): (1, 1, 10.0, 10.0, 0.0, 10.0),
        (dt.date(2025, 8, 4), "CARD-0"): (3, 1, 175.0, 100.0, 75.0, 37.75),
    }


def test_repeated_ids_count_once(spark):
    dup = GOLDEN_INVOICES + [GOLDEN_INVOICES[0], GOLDEN_INVOICES[0]]
    t = PaymentTables(spark, write_folder(spark, invoices=dup))
    rows = build.summary_slice_rows(t, DEFAULTS, "D", "invoice", "2025-08-04", "2025-08-04").collect()
    assert sum(r.orders_count for r in rows) == 5
    assert sum(r.amount_sum for r in rows) == 185.0


def test_mean_close_time_rounds_half_to_even(spark):
    # 0.125 s and 0.135 s means: ties go to the even hundredth.
    inv = [invoice_row(11, 1, "2025-08-10 09:00:00", 0.125, 2, 1, 1),
           invoice_row(12, 2, "2025-08-11 09:00:00", 0.135, 2, 1, 1),
           invoice_row(13, 3, "2025-08-12 09:00:00", -0.125, 2, 1, 1)]
    t = PaymentTables(spark, write_folder(spark, invoices=inv))
    rows = build.summary_slice_rows(t, DEFAULTS, "D", "invoice", "2025-08-10", "2025-08-12").collect()
    got = {r.date_start.day: r.avg_close_time for r in rows}
    assert got == {10: 0.12, 11: 0.14, 12: -0.12}


def test_order_type_filter_is_latin_and_case_insensitive(spark):
    inv = [invoice_row(21, 1, "2025-08-10 09:00:00", 1, 2, 1, 1),
           invoice_row(22, 1, "2025-08-10 09:00:00", 1, 2, 1, 2),
           invoice_row(23, 1, "2025-08-10 09:00:00", 1, 2, 1, 5),
           invoice_row(24, 1, "2025-08-10 09:00:00", 1, 2, 1, 6),
           invoice_row(25, 1, "2025-08-10 09:00:00", 1, 2, 1, None),
           invoice_row(26, 1, "2025-08-10 09:00:00", 1, 2, 1, 99)]
    t = PaymentTables(spark, write_folder(spark, invoices=inv))
    from paytally.operators import extracts
    ids = {r.order_id for r in extracts.extract_invoices(t, DEFAULTS).collect()}
    assert ids == {21, 22}


def test_moscow_day_boundaries(spark):
    inv = [invoice_row(31, 1, "2025-07-31 20:59:59.999999", 1, 2, 1, 1),
           invoice_row(32, 1, "2025-07-31 21:00:00", 1, 2, 1, 1),
           invoice_row(33, 1, "2025-08-31 20:59:59.999999", 1, 2, 1, 1),
           invoice_row(34, 1, "2025-08-31 21:00:00", 1, 2, 1, 1)]
    t = PaymentTables(spark, write_folder(spark, invoices=inv))
    from paytally.operators import extracts
    rows = {r.order_id: r.processing_date for r in extracts.extract_invoices(t, DEFAULTS).collect()}
    assert rows == {32: dt.date(2025, 8, 1), 33: dt.date(2025, 8, 31)}


def test_closed_card_days_drop_the_last_half_second(spark):
    inv = [invoice_row(41, 1, "2025-08-10 23:59:59.500000", 1, 2, 1, 1),
           invoice_row(42, 1, "2025-08-10 23:59:59", 1, 2, 1, 1)]
    t = PaymentTables(spark, write_folder(spark, invoices=inv))
    from paytally.operators import extracts
    half_open = {r.order_id for r in extracts.extract_card_payins(t, DEFAULTS, "2025-08-10", "2025-08-10").collect()}
    closed = {r.order_id for r in extracts.extract_card_payins(t, DEFAULTS, "2025-08-10", "2025-08-10",
                                                                closed_days=True).collect()}
    assert half_open == {41, 42} and closed == {42}


def test_card_activity_appends_to_its_own_table(spark, golden, tmp_path):
    from paytally.plans import cards
    path = str(tmp_path / "activity")
    first = cards.record_activity(golden, path, DEFAULTS).collect()
    cards.record_activity(golden, path, DEFAULTS)
    assert spark.read.parquet(path).count() == 2 * len(first)
    assert [r.orders_count for r in first] == sorted((r.orders_count for r in first), reverse=True)


def test_conform_casts_known_columns(spark):
    from paytally import schemas
    df = spark.createDataFrame([("1", "x", "2.5")], "orders_count string, other string, amount_sum string")
    out = schemas.conform(df, schemas.PAYMENT_SUMMARY)
    assert dict(out.dtypes) == {"orders_count": "bigint", "other": "string", "amount_sum": "double"}
    bad = spark.createDataFrame([("n/a",)], "orders_count string")
    assert schemas.conform(bad, schemas.PAYMENT_SUMMARY, lenient=True).first().orders_count is None
