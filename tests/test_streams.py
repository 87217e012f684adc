"""Streaming jobs end with exactly the batch results, across several
micro-batches, repeated ids, late rows and a restart."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paytally.config import DEFAULTS
from paytally.plans import build, reports
from paytally.sources.tables import PaymentTables
from paytally.streaming import jobs

from tests.compare import _key, _norm

STATIC = ("withdraw", "client", "engine", "currency_list", "invoice_order_type_list",
          "payer_list", "payment_summary", "card_summary", "load_requests")


def _chunks(table: pa.Table, n: int) -> list[pa.Table]:
    size = -(-table.num_rows // n)
    parts = [table.slice(i * size, size) for i in range(n)]
    # Repeat some rows of the first file in the last one (copies of the same id).
    return parts[:-1] + [pa.concat_tables([parts[-1], parts[0].slice(0, 25)])]


def _source(root: str, files: int, upto: int) -> str:
    src = f"{root}/sf0.001"
    if not os.path.isdir(src):
        pytest.skip("sf0.001 missing")
    folder = tempfile.mkdtemp(prefix="run-")
    for t in STATIC:
        shutil.copy(f"{src}/{t}.parquet", f"{folder}/{t}.parquet")
    for name in ("invoice", "withdraw_engine"):
        os.makedirs(f"{folder}/{name}.parquet")
        for i, part in enumerate(_chunks(pq.read_table(f"{src}/{name}.parquet"), files)[:upto]):
            pq.write_table(part, f"{folder}/{name}.parquet/part-{i:03d}.parquet")
    return folder


def _add_rest(folder: str, root: str, files: int, start: int) -> None:
    src = f"{root}/sf0.001"
    for name in ("invoice", "withdraw_engine"):
        for i, part in enumerate(_chunks(pq.read_table(f"{src}/{name}.parquet"), files)):
            if i >= start:
                pq.write_table(part, f"{folder}/{name}.parquet/part-{i:03d}.parquet")


def _rows(df):
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def test_invoice_daily_stream_with_restart(spark, root):
    folder = _source(root, 4, 2)
    work = tempfile.mkdtemp(prefix="run-")
    jobs.invoice_daily_summary_stream(spark, folder, work_dir=work)
    _add_rest(folder, root, 4, 2)
    got = jobs.invoice_daily_summary_stream(spark, folder, work_dir=work)
    t = PaymentTables(spark, folder)
    want = build.summary_slice_rows(t, DEFAULTS, "D", "invoice", DEFAULTS.history_first_day,
                                    DEFAULTS.history_last_day)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_card_and_payout_streams(spark, root):
    folder = _source(root, 3, 3)
    got = jobs.card_summary_stream(spark, folder)
    t = PaymentTables(spark, folder)
    a, b = DEFAULTS.history_first_day, DEFAULTS.history_last_day
    want = build.card_slice_rows(t, DEFAULTS, "payin", a, b).unionByName(
        build.card_slice_rows(t, DEFAULTS, "payout", a, b))
    assert _rows(got.select(*want.columns)) == _rows(want)
    got = jobs.payout_daily_summary_stream(spark, folder)
    want = build.summary_slice_rows(t, DEFAULTS, "D", "payout", a, b)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_count_streams(spark, root):
    folder = _source(root, 3, 3)
    got = jobs.payer_order_counts_stream(spark, folder)
    assert _rows(got) == _rows(reports.payer_clusters(spark, folder))
    got = jobs.card_activity_stream(spark, folder)
    assert _rows(got) == _rows(reports.card_activity(spark, folder))
    clean = jobs.invoice_stream_ingest(spark, folder)
    inv = spark.read.parquet(f"{folder}/invoice.parquet")
    expected_ids = (reports.invoice_bin_info(spark, folder)
                    .join(inv.select("id", "extra").dropDuplicates(["id"]), "id")
                    .where(F.col("json_ok") | F.col("extra").isNull()).select("id"))
    assert clean.count() == clean.select("id").distinct().count()
    assert sorted(r.id for r in clean.select("id").collect()) == sorted(r.id for r in expected_ids.collect())


def test_replayed_batch_counts_once(spark, tmp_path):
    from pyspark.sql import functions as F
    from paytally import schemas
    from paytally.streaming.landing import LandedTable
    from paytally.streaming.state import PayerCounts, PayerDays
    from tests.builders import invoice_row
    rows = [invoice_row(1, 10, "2025-05-01 10:00:00", 1, 2, 1, 1),
            invoice_row(2, 10, "2025-05-02 10:00:00", 1, 2, 1, 1),
            invoice_row(2, 10, "2025-05-02 10:00:00", 1, 2, 1, 1),
            invoice_row(3, 11, "2025-05-02 10:00:00", 1, 2, 1, 1)]
    batch = spark.createDataFrame(rows, schemas.INVOICE)
    landed = LandedTable(spark, str(tmp_path / "landed"), schemas.INVOICE)
    counts = PayerCounts(spark, str(tmp_path / "counts"))
    days = PayerDays(spark, str(tmp_path / "days"))
    for attempt in range(2):
        added = landed.added_by(7, landed.land(batch, 7))
        fresh, moved, save = counts.advance(added, 7, DEFAULTS)
        days.add(added, F.to_date("created_at"))
        if attempt == 0:
            assert sorted(r.payer_id for r in moved.collect()) == [10, 11]
        else:
            assert fresh.count() == 0 and moved.count() == 0
        save()
    assert landed.read().count() == 3
    assert sorted((r.payer_id, r.orders_count) for r in counts.read().collect()) == [(10, 2), (11, 1)]
    got = sorted(r.day.isoformat() for r in days.days_of(spark.createDataFrame([(10,)], "payer_id long"), 1000).collect())
    assert got == ["2025-05-01", "2025-05-02"]
    nxt = spark.createDataFrame([invoice_row(4, 10, "2025-05-03 10:00:00", 1, 2, 1, 1)], schemas.INVOICE)
    added = landed.added_by(8, landed.land(nxt, 8))
    fresh, moved, save = counts.advance(added, 8, DEFAULTS)
    assert [(r.payer_id, r.orders_count) for r in fresh.collect()] == [(10, 3)]
    assert [r.payer_id for r in moved.collect()] == [10]
