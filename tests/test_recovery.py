"""Writes that a crash cuts off, and writes of very uneven buckets."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paytally import schemas
from paytally.sinks import pending
from paytally.sinks import store as stores
from paytally.sinks.store import PAYMENTS, SummaryStore
from paytally.streaming.state import PayerDays

INVOICES = (("granularity", "D"), ("order_type", "invoice"))


def _row(day, cluster, amount):
    d = dt.date(2025, 8, day)
    return (d, d, "RUB", "PS_0", "BANK_0", "C_0", cluster, "engine_0", "client_a", 1, 0, 1, amount, 0.0, amount, 1.0,
            "D", "invoice")


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.PAYMENT_SUMMARY)


def _lose_a_folder_and_stop(pattern):
    """Stands in for a crash between the removal of old files and the arrival of new ones."""
    def crash(spark, table):
        shutil.rmtree(next(Path(table.removeprefix("file:")).glob(pattern)))
        raise RuntimeError("crash")
    return crash


def test_next_writer_completes_a_summary_write(spark, tmp_path, monkeypatch):
    store = SummaryStore.create(spark, _rows(spark, _row(4, "1", 1.0), _row(4, "2", 2.0), _row(5, "1", 3.0)),
                                str(tmp_path / "s"), PAYMENTS)
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="crash"):
        m.setattr(pending, "finish", _lose_a_folder_and_stop("*/*/date_start=2025-08-04"))
        store.patch(_rows(spark, _row(4, "1", 9.0)), INVOICES)
    again = SummaryStore(spark, store.path, PAYMENTS)
    again.patch(_rows(spark, _row(5, "1", 8.0)), INVOICES)
    assert sorted((r.date_start.day, r.cluster, r.amount_sum) for r in again.read().collect()) \
        == [(4, "1", 9.0), (4, "2", 2.0), (5, "1", 8.0)]


def test_restarted_stream_finds_every_payer(spark, tmp_path, monkeypatch):
    added = spark.range(50).select(F.col("id").alias("payer_id"))
    day = F.lit(dt.date(2025, 8, 4))
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="crash"):
        m.setattr(pending, "finish", _lose_a_folder_and_stop("bucket=*"))
        PayerDays(spark, str(tmp_path / "days")).add(added, day)
    assert PayerDays(spark, str(tmp_path / "days"))._read().select("payer_id").distinct().count() == 50


def test_only_a_large_bucket_is_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_FILE", 50)
    store = SummaryStore.create(spark, _rows(spark, *[_row(1, str(k), 1.0) for k in range(400)],
                                             *[_row(d, "1", 1.0) for d in range(2, 29)]), str(tmp_path / "s"), PAYMENTS)
    files = {d: len(list(Path(store.path).glob(f"*/*/date_start=2025-08-{d:02}/*.parquet"))) for d in range(1, 29)}
    assert files[1] >= 4 and {files[d] for d in range(2, 29)} == {1}
    assert store.read().count() == 427
