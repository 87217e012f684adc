"""Validation of the uploaded payer list and the lookup built on it."""

from paytally.plans import reports
from paytally.sources import payer_list as PL

from tests.builders import invoice_row, write_folder


def test_ingest_rules(spark):
    raw = ["123", " 123 ", "\t42\n", "123.0", "n/a", "", None, "-1", "99999999999999999999", "+5", "1 2"]
    df = spark.createDataFrame([(v,) for v in raw], "payer_id string")
    got = [(r.raw, r.payer_id, r.valid) for r in PL.ingest(df).collect()]
    assert got == [("123", 123, True), (" 123 ", 123, True), ("\t42\n", 42, True), ("123.0", None, False),
                   ("n/a", None, False), ("", None, False), (None, None, False), ("-1", -1, True),
                   ("99999999999999999999", None, False), ("+5", None, False), ("1 2", None, False)]


def test_lookup_counts_listed_payers_strictly_after_start(spark):
    inv = [invoice_row(1, 10, "2025-03-31 21:00:00", 1, 2, 1, 4),   # at the start: not after it
           invoice_row(2, 10, "2025-03-31 21:00:01", 1, 2, 1, 4),
           invoice_row(3, 10, "2025-05-01 00:00:00", 1, None, 1, None),
           invoice_row(3, 10, "2025-05-01 00:00:00", 1, None, 1, None),
           invoice_row(4, 11, "2025-05-01 00:00:00", 1, 2, 1, 1),
           invoice_row(5, 12, "2025-05-01 00:00:00", 1, 2, 1, 1)]
    folder = write_folder(spark, invoices=inv, payer_list=["10", " 10", "12", "13", "n/a", None])
    got = sorted((r.payer_id, r.orders_count) for r in reports.payer_lookup(spark, folder).collect())
    assert got == [(10, 2), (12, 1)]
