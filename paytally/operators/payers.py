"""Payer history: order counts since the history start and frequency buckets.

The count is over the whole invoice table (every order type and status), so
it is an aggregate joined back to the windowed facts, never a window over
them. ``count_distinct(id)`` per payer runs as two aggregations: first on
(payer_id, id), which spreads even the hottest payer evenly, then per payer on
already de-duplicated, partially counted rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.config import Settings
from paytally.functions.measures import cluster_label
from paytally.functions.time import local_midnight_utc, ntz
from paytally.operators.joins import left_join_hot
from paytally.sources.tables import PaymentTables


#: Payments that one task adds up by payer; this bounds its memory.
PAYMENTS_A_TASK = 100_000


def tasks_for(invoices: DataFrame) -> int:
    """In how many tasks to add up these invoices by payer: in proportion to their number."""
    return max(invoices.sparkSession.sparkContext.defaultParallelism, -(-invoices.count() // PAYMENTS_A_TASK))


def history_start_utc(settings: Settings) -> dt.datetime:
    return local_midnight_utc(settings.history_start, settings.report_zone)


def payer_order_counts(tables: PaymentTables, settings: Settings,
                       strictly_after: bool = False,
                       until_local_day: dt.date | None = None,
                       invoices: DataFrame | None = None) -> DataFrame:
    """(payer_id, orders_count): distinct invoice ids per non-NULL payer created
    at (or, with ``strictly_after``, after) the history start and, when
    ``until_local_day`` is given, before 00:00 local time of that day."""
    inv = invoices if invoices is not None else tables.invoice()
    start = ntz(history_start_utc(settings))
    cond = (F.col("created_at") > start) if strictly_after else (F.col("created_at") >= start)
    if until_local_day is not None:
        cond = cond & (F.col("created_at") < ntz(local_midnight_utc(until_local_day, settings.report_zone)))
    return (inv.where(cond & F.col("payer_id").isNotNull())
            .groupBy("payer_id")
            .agg(F.count_distinct("id").alias("orders_count")))


def payer_clusters(tables: PaymentTables, settings: Settings,
                   counts: DataFrame | None = None) -> DataFrame:
    c = counts if counts is not None else payer_order_counts(tables, settings)
    return c.select("payer_id", "orders_count", cluster_label("orders_count").alias("cluster"))


def hot_payers(counts: DataFrame, settings: Settings) -> DataFrame:
    """At most ``settings.hot_payers`` payers with the largest history counts,
    each with its salt bucket count: one bucket per ``rows_per_salt`` history
    rows, between ``salt_buckets`` and ``max_salt_buckets``."""
    n = F.ceil(F.col("orders_count") / F.lit(settings.rows_per_salt))
    buckets = F.least(F.greatest(n, F.lit(settings.salt_buckets)), F.lit(settings.max_salt_buckets))
    return (counts.where(F.col("orders_count") >= settings.hot_payer_min_orders)
            .orderBy(F.col("orders_count").desc(), F.col("payer_id"))
            .limit(settings.hot_payers)
            .select("payer_id", buckets.cast("int").alias("_buckets")))


def attach_history(facts: DataFrame, counts: DataFrame, settings: Settings,
                   row_id: str = "order_id", tasks: int | None = None, copies: bool = False) -> DataFrame:
    """Facts with their payer's ``orders_count`` (NULL when none) and
    ``cluster`` ('-' when the payer is NULL or has no history). ``tasks`` and ``copies``: see ``left_join_hot``."""
    out = left_join_hot(facts, counts, "payer_id", row_id,
                        hot_payers(counts, settings), settings.salt_buckets, tasks, copies)
    return out.withColumn(
        "cluster", F.coalesce(cluster_label("orders_count"), F.lit(settings.missing)))


def invoice_payer_clusters(facts: DataFrame, counts: DataFrame, settings: Settings) -> DataFrame:
    out = attach_history(facts.select("order_id", "payer_id"), counts, settings)
    return out.select("order_id", "payer_id", "orders_count", "cluster")
