"""Each payer's invoices per day, kept so that uploads needn't recount the whole history.

Payment ids rise as rows are inserted, so the rows above the largest id counted so
far are the new ones, whatever day they belong to. Only the days they fall on are
counted again, whole. A repeated row has its first copy's day, so it never counts twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.config import DEFAULTS, Settings
from paytally.functions.time import created_between, day_range_utc, to_zone
from paytally.sinks.store import Layout, SummaryStore
from paytally.sources.tables import PaymentTables

PAYER_DAYS = Layout(
    T.StructType([T.StructField("payer_id", T.LongType()), T.StructField("orders_count", T.LongType()),
                  T.StructField("last_id", T.LongType()), T.StructField("day", T.DateType())]),
    ("day",), "day", ("day", "payer_id"), ("orders_count", "last_id"))


def _runs(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each unbroken run of days."""
    out: list[tuple[dt.date, dt.date]] = []
    for day in sorted(days):
        if out and day - out[-1][1] == dt.timedelta(days=1):
            out[-1] = out[-1][0], day
        else:
            out.append((day, day))
    return out


class PayerHistory:
    """The table at ``path``: one row per payer and reporting-zone day, one folder per day.

    Invoices without a payer are kept as a payer NULL, which no count reports."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self.store, self.settings = SummaryStore(spark, path, PAYER_DAYS), settings

    def refresh(self, tables: PaymentTables) -> list[dt.date]:
        """Count the days again that have new invoices; returns these days."""
        self.store.recover()
        invoices, zone = tables.invoice(), self.settings.report_zone
        day = F.to_date(to_zone("created_at", zone))
        last = self.store.read_or_empty().agg(F.max("last_id")).first()[0]
        new = invoices if last is None else invoices.where(F.col("id") > last)
        days = [r["day"] for r in new.select(day.alias("day")).distinct().collect()]
        if days:
            touched = [created_between("created_at", *day_range_utc(a, b, zone)) for a, b in _runs(days)]
            rows = invoices.where(reduce(lambda a, b: a | b, touched)).groupBy(day.alias("day"), "payer_id") \
                .agg(F.count_distinct("id").alias("orders_count"), F.max("id").alias("last_id"))
            self.store.replace(rows, [])
        return sorted(days)

    def counts(self) -> DataFrame:
        """``payer_id`` and ``orders_count`` since the history start, as a full recount would give them."""
        return self.store.read_or_empty().where(F.col("payer_id").isNotNull() & (F.col("day") >= F.lit(self.settings.history_start))) \
            .groupBy("payer_id").agg(F.sum("orders_count").alias("orders_count"))
