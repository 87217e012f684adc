"""The command-line entry runs jobs and reports against a built folder."""

import datetime as dt
from decimal import Decimal

import pytest

from paytally import schemas
from paytally.__main__ import main

from tests.builders import GOLDEN_INVOICES, write_folder


def test_cli_store_upload_and_report(spark, tmp_path, capsys):
    folder = write_folder(spark, invoices=GOLDEN_INVOICES)
    export = str(tmp_path / "export.parquet")
    spark.createDataFrame([(dt.date(2025, 8, 1), dt.date(2025, 8, 1), "RUB", "PS_0", "BANK_0", "C_0", "1",
                            "engine_0", "client_a", 1, 0, 1, 1.0, 0.0, 1.0, None, "D", "invoice")],
                          schemas.PAYMENT_SUMMARY).write.parquet(export)
    store = str(tmp_path / "store")
    assert main(["init-store", "--kind", "payments", "--source", export, "--tables", folder, "--store", store]) == 0
    assert main(["payments-upload", "--tables", folder, "--store", store, "--granularity", "D",
                 "--order-type", "invoice", "--first", "2025-08-04", "--last", "2025-08-04"]) == 0
    assert main(["report", "payer_clusters", "--tables", folder, "--out", str(tmp_path / "r")]) == 0
    assert main(["report", "no_such_report", "--tables", folder, "--out", str(tmp_path / "x")]) == 2
    out = capsys.readouterr().out
    assert "init-store: 1 rows" in out and "payments-upload: 3 rows" in out and "report: 2 rows" in out
    assert spark.read.parquet(store).count() == 4


def test_cli_takes_periods_from_the_day_of_the_run(spark, tmp_path, capsys):
    folder = write_folder(spark, invoices=GOLDEN_INVOICES)
    store = str(tmp_path / "store")
    upload = ["payments-upload", "--tables", folder, "--store", store, "--order-type", "invoice", "--granularity"]
    assert main([*upload, "W", "--as-of", "2025-08-13"]) == 0
    assert {(r.date_start, r.date_end) for r in spark.read.parquet(store).collect()} \
        == {(dt.date(2025, 8, 4), dt.date(2025, 8, 10))}
    for undated in (upload + ["D"], ["cards-upload", "--tables", folder], ["cards-catch-up", "--tables", folder],
                    upload + ["D", "--first", "2025-08-04"]):
        with pytest.raises(SystemExit):
            main(undated)


def test_cli_looks_up_payers_of_a_csv(spark, tmp_path):
    folder = write_folder(spark, invoices=GOLDEN_INVOICES)
    (tmp_path / "payers.csv").write_text("payer_id\n 20 \nnobody\n")
    assert main(["report", "payer_lookup", "--tables", folder, "--payers", str(tmp_path / "payers.csv"),
                 "--out", str(tmp_path / "found")]) == 0
    assert [(r.payer_id, r.orders_count) for r in spark.read.parquet(str(tmp_path / "found")).collect()] == [(20, 2)]


def test_cli_loads_requests_and_restores(spark, tmp_path, capsys):
    folder = write_folder(spark, invoices=GOLDEN_INVOICES)
    now, day = dt.datetime(2025, 8, 13), dt.date(2025, 8, 13)
    spark.createDataFrame([(1, now, "summary", "upload", "W", "invoice", "typed", None, day),
                           (2, now, "summary", "upload", "W", "invoice", None, None, day),
                           (3, now, "summary", "upload", "Q", "invoice", None, None, day),
                           (4, now, None, "upload", "D", "invoice", None, None, day)],
                          schemas.LOAD_REQUESTS).write.mode("overwrite").parquet(f"{folder}/load_requests.parquet")
    store = str(tmp_path / "store")
    assert main(["payments-requested", "--tables", folder, "--store", store]) == 0
    assert {r.date_start for r in spark.read.parquet(store).collect()} == {dt.date(2025, 8, 4)}

    def stored(orders, successes):
        return (day, day, " RUB", *["-"] * 6, orders, successes, None, Decimal("1.10"), None, None, float("nan"), "D", "invoice")
    spark.createDataFrame([stored(2.0, None), stored(2.0, None), stored(2.5, 1.0), stored(None, 1.0), stored(2.0, float("nan"))],
                          schemas.WAREHOUSE_PAYMENTS).write.parquet(f"{folder}/warehouse_payments.parquet")
    again = str(tmp_path / "restored")
    assert main(["payments-restore", "--tables", folder, "--store", again]) == 0
    rows = spark.read.parquet(again).collect()
    assert [(r.currency, r.orders_count, r.success_orders_count, r.amount_sum, r.avg_close_time) for r in rows] == [(" RUB", 2, None, 1.1, None)] * 2
    out = capsys.readouterr().out
    assert "unknown granularity: 1" in out and "another job: 1" in out and "set aside: 3 rows" in out
