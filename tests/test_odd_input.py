"""Blank window bounds, malformed payloads, texts that are hard to write as CSV, and late days in streams."""

import pytest
from pyspark.sql import types as T

from paytally.functions.json_fields import json_ok, parse_payload
from paytally.plans import reports
from paytally.session import work_path
from paytally.sinks.csv_export import export
from paytally.sinks.store import PAYMENTS, SummaryStore
from paytally.streaming import jobs
from tests.builders import invoice_row, write_folder


@pytest.mark.parametrize("bound", ["", " ", "20250801", "2025-W31-5"])
def test_unparseable_bounds_raise(spark, bound):
    folder = write_folder(spark, [invoice_row(1, 10, "2025-08-04 09:00:00", 30, 2, 100, 1)])
    for report in (reports.extract_invoices, reports.window_distinct_payers, reports.load_audit):
        with pytest.raises(ValueError, match="unparseable window bound"):
            report(spark, folder, first_day=bound)


def test_payloads_must_be_one_json_value(spark):
    # Deliberately malformed payloads, made up for the test.
    ok = '{"binInfo": {"bankName": "B"}}'
    said = {ok: True, ok + " xyz": False, ok + " " + ok: False, ok.replace('"', "'"): False, '{"a": "x\ny"}': False,
            '{"a": 1, "a": 2}': True, '{"a": "it\'s \\" so"}': True, "": False, ok[:-3]: False, "null": True}
    rows = spark.createDataFrame([(k,) for k in said], "extra string")
    got = {r[0]: (r[1], r[2]) for r in rows.select("extra", json_ok("extra"), parse_payload("extra")["binInfo"]["bankName"]).collect()}
    assert {k: v[0] for k, v in got.items()} == said
    assert [k for k, v in got.items() if v[1]] == [ok]


def test_csv_keeps_every_text(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("avg_close_time", T.DoubleType())])
    rows = [("a\nb", 1.0), ("", 2.0), (None, 3.0), ('q"x"', 4.0), ("back\\slash\\", 5.0), (" pad ", 6.0), ("a,b\r\nc", 7.0)]
    got = export(spark, spark.createDataFrame([*rows, ("nan", float("nan"))], schema), schema, work_path(spark, "csv"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*rows, ("nan", None)], key=str)


def test_stream_stores_days_after_the_reported_ones(spark):
    folder = write_folder(spark, [invoice_row(1, 10, "2025-08-04 09:00:00", 30, 2, 100, 1),
                                  invoice_row(2, 10, "2025-09-10 09:00:00", 30, 2, 100, 1)])
    work = work_path(spark, "late-days")
    reported = jobs.invoice_daily_summary_stream(spark, folder, work_dir=work)
    assert [str(r["date_start"]) for r in reported.collect()] == ["2025-08-04"]
    stored = SummaryStore(spark, f"{work}/summary", PAYMENTS).read_or_empty()
    assert sorted(str(r["date_start"]) for r in stored.collect()) == ["2025-08-04", "2025-09-10"]
