"""Streaming maintenance of the summaries.

Facts are read as a file stream. Every micro-batch is landed exactly once
(see ``landing``), then the buckets it can have changed are recomputed from
the landed table with the same batch code the upload jobs use, and replaced
in the output table. Late rows simply make their (older) bucket part of the
batch's affected set, so nothing is dropped and no watermark is needed.

For invoices, a new row can also move its payer to another frequency bucket,
which changes keys on every day that payer has facts. Payer counts are kept
as a table advanced by each batch's landed rows, and the days each payer has
facts on as a small (payer, day) table, so a batch reads only its own rows
and the state of the payers it touches, never the whole fact history. Only
payers whose bucket label actually changes cause extra days to be
recomputed; a payer above the top bucket never does again. The summary is
rewritten before the counts are saved, and each payer's count remembers the
last batch applied, so a batch replayed after a failure finds the same moved
payers, rewrites the same days and counts nothing twice.

A micro-batch of a file source re-reads the same files if it is evaluated
again, so batches are not copied before use.

All progress lives under ``work_dir`` (checkpoints, landed facts, counts,
outputs), by default a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally import schemas
from paytally.config import DEFAULTS, INVOICE, PAYIN, PAYOUT, Settings
from paytally.functions.measures import cluster_label
from paytally.functions.time import ntz, to_zone
from paytally.operators.joins import small
from paytally.plans import build, reports
from paytally.session import work_path
from paytally.sinks.store import (CARDS, PAYMENTS, Layout, Scope, SummaryStore, card_scope,
                                  payment_scope)
from paytally.sources.tables import PaymentTables
from paytally.streaming.landing import LandedTable, split_malformed
from paytally.streaming.state import PayerCounts, PayerDays

ACTIVITY = Layout(
    T.StructType(list(schemas.CARD_ACTIVITY.fields) + [T.StructField("created_day", T.DateType())]),
    ("created_day",), "created_day", ("pan", "created_at"), ())


def fact_stream(spark: SparkSession, tables: PaymentTables, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one source table, with its fixed schema. A table
    stored as a folder streams its files; a single file streams from its
    folder through a file-name filter. ``max_files_per_trigger`` bounds a
    micro-batch; without it each one takes all files that have arrived."""
    path = tables.path(name)
    reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and not os.path.isdir(local):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, fn, checkpoint: str, trigger: dict | None) -> None:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _days(df: DataFrame, day_col) -> list:
    return sorted(d for (d,) in df.select(day_col.alias("d")).distinct().collect() if d is not None)


def _in_history(rows: DataFrame, day: str, settings: Settings) -> DataFrame:
    """The reported days; the stored summary itself holds every day that has arrived."""
    return rows.where(F.col(day).between(F.lit(settings.history_first_day), F.lit(settings.history_last_day)))


def invoice_daily_summary_stream(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                                 work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Daily H2H invoice summary kept current from an invoice stream."""
    work = work_dir or work_path(spark, "invoice-daily-stream")
    tables = PaymentTables(spark, base_dir)
    landed = LandedTable(spark, f"{work}/invoice_landed", schemas.INVOICE)
    counts = PayerCounts(spark, f"{work}/payer_counts")
    payer_days = PayerDays(spark, f"{work}/payer_days")
    store = SummaryStore(spark, f"{work}/summary", PAYMENTS)
    local_day = F.to_date(to_zone("created_at", settings.report_zone))

    def batch(df: DataFrame, batch_id: int) -> None:
        added = landed.added_by(batch_id, landed.land(df, batch_id))
        fresh, moved, save_counts = counts.advance(added, batch_id, settings)
        payer_days.add(added, local_day)
        moved_days = payer_days.days_of(moved, settings.broadcast_max_rows)
        days = _days(df.select(local_day.alias("day")).unionByName(moved_days), F.col("day"))
        if days:
            t = tables.with_table("invoice", landed.read(days))
            new = build.summary_slices(t, settings, {("D", INVOICE): (days[0], days[-1])},
                                       counts=counts.merged(fresh))
            new = new.where(F.col("date_start").isin(days))
            store.replace(new, [payment_scope("D", INVOICE, d, d) for d in days])
        save_counts()

    _run(fact_stream(spark, tables, "invoice"), batch, f"{work}/checkpoints/invoice", trigger)
    return _in_history(store.read_or_empty(), "date_start", settings) \
        .where((F.col("granularity") == "D") & (F.col("order_type") == INVOICE))


def payout_daily_summary_stream(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                                work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Daily payout summary kept current from a payout-attempt stream."""
    work = work_dir or work_path(spark, "payout-daily-stream")
    tables = PaymentTables(spark, base_dir)
    landed = LandedTable(spark, f"{work}/payout_landed", schemas.WITHDRAW_ENGINE)
    store = SummaryStore(spark, f"{work}/summary", PAYMENTS)
    local_day = F.to_date(to_zone("created_at", settings.report_zone))

    def batch(df: DataFrame, batch_id: int) -> None:
        landed.land(df, batch_id)
        days = _days(df.where(F.col("client_id").isin(list(settings.payout_clients))), local_day)
        if days:
            t = tables.with_table("withdraw_engine", landed.read(days))
            new = build.summary_slices(t, settings, {("D", PAYOUT): (days[0], days[-1])})
            new = new.where(F.col("date_start").isin(days))
            store.replace(new, [payment_scope("D", PAYOUT, d, d) for d in days])

    _run(fact_stream(spark, tables, "withdraw_engine"), batch, f"{work}/checkpoints/payout", trigger)
    return _in_history(store.read_or_empty(), "date_start", settings) \
        .where((F.col("granularity") == "D") & (F.col("order_type") == PAYOUT))


def card_summary_stream(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                        work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-card daily summary of payins and payouts kept current from two streams."""
    work = work_dir or work_path(spark, "card-stream")
    tables = PaymentTables(spark, base_dir)
    store = SummaryStore(spark, f"{work}/summary", CARDS)
    day = F.to_date(to_zone("created_at", settings.card_zone))
    for order_type, name, schema in ((PAYIN, "invoice", schemas.INVOICE),
                                     (PAYOUT, "withdraw_engine", schemas.WITHDRAW_ENGINE)):
        landed = LandedTable(spark, f"{work}/{name}_landed", schema)

        def batch(df: DataFrame, batch_id: int, landed=landed, order_type=order_type, name=name) -> None:
            landed.land(df, batch_id)
            days = _days(df, day)
            if days:
                t = tables.with_table(name, landed.read(days))
                new = build.card_slice_rows(t, settings, order_type, days[0], days[-1])
                new = new.where(F.col("date").isin(days))
                store.replace(new, [card_scope(order_type, d, d) for d in days])

        _run(fact_stream(spark, tables, name), batch, f"{work}/checkpoints/{name}", trigger)
    return _in_history(store.read_or_empty(), "date", settings)


def card_activity_stream(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                         work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-card, per-instant H2H invoice counts since the start, from a stream."""
    work = work_dir or work_path(spark, "card-activity-stream")
    tables = PaymentTables(spark, base_dir)
    landed = LandedTable(spark, f"{work}/invoice_landed", schemas.INVOICE)
    store = SummaryStore(spark, f"{work}/activity", ACTIVITY)
    start = settings.card_activity_start

    def batch(df: DataFrame, batch_id: int) -> None:
        landed.land(df, batch_id)
        days = sorted(d for (d,) in df.where(F.col("created_at") >= ntz(start))
                      .select(F.to_date("created_at")).distinct().collect())
        if days:
            t = tables.with_table("invoice", landed.read(days).where(F.to_date("created_at").isin(days)))
            rows = reports.card_activity_rows(t, settings, start)
            new = rows.withColumn("created_day", F.to_date("created_at"))
            store.replace(new, [Scope((), d, d) for d in days])

    _run(fact_stream(spark, tables, "invoice"), batch, f"{work}/checkpoints/invoice", trigger)
    return store.read_or_empty().drop("created_day")


def payer_order_counts_stream(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                              work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Each payer's history count and frequency bucket, from an invoice stream."""
    work = work_dir or work_path(spark, "payer-counts-stream")
    tables = PaymentTables(spark, base_dir)
    landed = LandedTable(spark, f"{work}/invoice_landed", schemas.INVOICE)
    counts = PayerCounts(spark, f"{work}/payer_counts")

    def batch(df: DataFrame, batch_id: int) -> None:
        added = landed.added_by(batch_id, landed.land(df, batch_id))
        _, _, save_counts = counts.advance(added, batch_id, settings)
        save_counts()

    _run(fact_stream(spark, tables, "invoice"), batch, f"{work}/checkpoints/invoice", trigger)
    c = counts.read()
    return c.select("payer_id", "orders_count", cluster_label("orders_count").alias("cluster"))


def invoice_stream_ingest(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                          work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Clean invoice table (one row per id, payload NULL or well-formed) and a
    quarantine table of ids with malformed payloads, from a stream."""
    work = work_dir or work_path(spark, "invoice-ingest")
    tables = PaymentTables(spark, base_dir)
    clean = LandedTable(spark, f"{work}/invoice_clean", schemas.INVOICE)
    quarantine = LandedTable(spark, f"{work}/invoice_quarantine", schemas.INVOICE)

    def batch(df: DataFrame, batch_id: int) -> None:
        good, bad = split_malformed(df)
        clean.land(good, batch_id)
        quarantine.land(bad, batch_id)

    _run(fact_stream(spark, tables, "invoice"), batch, f"{work}/checkpoints/invoice", trigger)
    return clean.read()
