"""Row-level extracts of invoices and payout attempts for a window.

Each extract reads only the columns it needs, filters ``created_at`` with
literal UTC bounds (pushed into the Parquet scan), keeps one row per id,
parses the JSON payload once, and looks up names in small broadcast tables.

A repeated id is an exact copy of its row, so one row per id is a
``distinct()`` over the projected columns: a hash aggregation with map-side
partial de-duplication, where ``dropDuplicates(id)`` would sort the window
(its ``first()`` over text columns cannot run as a hash aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.config import Settings
from paytally.functions import json_fields as J
from paytally.functions.time import given, created_between, day_range_utc, micros_between, to_zone
from paytally.operators.joins import left_join_spread_nulls, small
from paytally.sources.tables import PaymentTables


def reported_order_types(tables: PaymentTables, settings: Settings) -> DataFrame:
    """Ids of order types whose name contains the pattern in any letter case."""
    t = tables.order_types()
    return (t.where(F.lower(F.col("system_name")).contains(settings.order_type_pattern.lower()))
            .select("id"))


def _lookup(tables: PaymentTables, settings: Settings, name: str, value: str,
            alias: str) -> DataFrame:
    df = tables.read(name).select(F.col("id").alias(f"_{alias}_id"),
                                  F.col(value).alias(alias))
    return small(df, settings.broadcast_max_rows, tables.memo_key(name))


def _enrich(df: DataFrame, tables: PaymentTables, settings: Settings) -> DataFrame:
    """Left-join client, currency and engine names; unknown ids give NULL."""
    for name, value, alias, fk in (("client", "name", "client_name", "client_id"),
                                   ("currency_list", "system_name", "currency", "currency_id"),
                                   ("engine", "display_name", "engine", "engine_id")):
        lk = _lookup(tables, settings, name, value, alias)
        df = df.join(lk, df[fk] == lk[f"_{alias}_id"], "left").drop(f"_{alias}_id")
    return df


def h2h_invoices(tables: PaymentTables, settings: Settings, lo, hi) -> DataFrame:
    """Distinct invoices of reported order types created in [lo, hi) UTC."""
    inv = tables.invoice().where(created_between("created_at", lo, hi))
    types = small(reported_order_types(tables, settings), settings.broadcast_max_rows,
                  tables.memo_key("invoice_order_type_list"))
    return inv.join(types, inv["order_type_id"] == types["id"], "left_semi")


def invoice_facts(tables: PaymentTables, settings: Settings, first_day, last_day,
                  utc_bounds=None, with_payer_ip: bool = True, copies: bool = False) -> DataFrame:
    """Enriched H2H invoices of the inclusive local days [first_day, last_day]
    (or of explicit half-open ``utc_bounds``).

    Columns: the public extract's columns plus ``currency_id``,
    ``created_utc`` and ``close_us`` (microseconds to finish). Without
    ``with_payer_ip`` the payer IP is NULL and stays out of the de-duplicating
    shuffle (summaries never use it). With ``copies``, repeated rows stay, for a later step to drop.
    """
    lo, hi = utc_bounds or day_range_utc(first_day, last_day, settings.report_zone)
    payload = J.parse_payload("extra")
    ip = F.col("payer_ip") if with_payer_ip else F.lit(None).cast("string").alias("payer_ip")
    rows = (h2h_invoices(tables, settings, lo, hi)
            .select(F.col("id").alias("order_id"), "amount", "payer_id", ip,
                    "created_at", "finished_at", "client_id", "status_id", "engine_id",
                    "currency_id", *J.bin_info(payload)))
    rows = _enrich(rows if copies else rows.distinct(), tables, settings)
    zone = settings.report_zone
    return rows.select(
        "order_id", "amount", "payer_id", "payer_ip",
        to_zone("created_at", zone).alias("created_local"),
        to_zone("finished_at", zone).alias("finished_local"),
        "client_id", "status_id", "engine_id", "client_name", "currency", "engine",
        "bank_name", "payment_system", "bank_country",
        F.to_date(to_zone("created_at", zone)).alias("processing_date"),
        "currency_id", F.col("created_at").alias("created_utc"),
        micros_between("created_at", "finished_at").alias("close_us"),
    )


INVOICE_EXTRACT_COLUMNS = (
    "order_id", "amount", "payer_id", "payer_ip", "created_at", "finished_at",
    "client_id", "status_id", "engine_id", "client_name", "currency", "engine",
    "bank_name", "payment_system", "bank_country", "processing_date")


def extract_invoices(tables: PaymentTables, settings: Settings,
                     first_day=None, last_day=None) -> DataFrame:
    """H2H invoices of a window of local days, with names and card-issuer
    fields; timestamps shown in the reporting zone."""
    f = invoice_facts(tables, settings, given(first_day, settings.window_start),
                      given(last_day, settings.window_end))
    return f.select(*[F.col(c) for c in INVOICE_EXTRACT_COLUMNS[:4]],
                    F.col("created_local").alias("created_at"),
                    F.col("finished_local").alias("finished_at"),
                    *INVOICE_EXTRACT_COLUMNS[6:])


def payout_facts(tables: PaymentTables, settings: Settings, first_day, last_day,
                 utc_bounds=None) -> DataFrame:
    """Enriched payout attempts of allow-listed merchants in local days (or
    of explicit half-open ``utc_bounds``)."""
    lo, hi = utc_bounds or day_range_utc(first_day, last_day, settings.report_zone)
    payload = J.parse_payload("extra")
    we = tables.withdraw_engine().where(
        created_between("created_at", lo, hi)
        & F.col("client_id").isin(list(settings.payout_clients)))
    rows = (we.select(F.col("id").alias("attempt_id"), "order_id", "amount", "created_at",
                      "finished_at", "client_id", "status_id", "engine_id", "currency_id",
                      *J.bin_info(payload))
            .distinct())
    rows = _enrich(rows, tables, settings)
    zone = settings.report_zone
    return rows.select(
        "attempt_id", "order_id", "amount",
        to_zone("created_at", zone).alias("created_local"),
        to_zone("finished_at", zone).alias("finished_local"),
        "client_id", "status_id", "engine_id", "client_name", "currency", "engine",
        "bank_name", "payment_system", "bank_country",
        F.to_date(to_zone("created_at", zone)).alias("processing_date"),
        "currency_id", F.col("created_at").alias("created_utc"),
        micros_between("created_at", "finished_at").alias("close_us"),
    )


def extract_payouts(tables: PaymentTables, settings: Settings,
                    first_day=None, last_day=None) -> DataFrame:
    """Payout attempts of allow-listed merchants in a window of local days."""
    f = payout_facts(tables, settings, given(first_day, settings.window_start),
                     given(last_day, settings.window_end))
    return f.select("attempt_id", "order_id", "amount",
                    F.col("created_local").alias("created_at"),
                    F.col("finished_local").alias("finished_at"),
                    "client_id", "status_id", "engine_id", "client_name", "currency",
                    "engine", "bank_name", "payment_system", "bank_country",
                    "processing_date")


def _known_currency(tables: PaymentTables, settings: Settings) -> DataFrame:
    c = tables.currencies().select(F.col("id").alias("_cur_id"),
                                   F.col("system_name").alias("currency"))
    return small(c, settings.broadcast_max_rows, tables.memo_key("currency_list"))


def _card_days(settings: Settings, first_day, last_day, closed_days: bool):
    """UTC bounds of card-zone days, and the extra per-day filter that ends each
    day at 23:59:59 when ``closed_days`` is set (the rest of that last second
    is then left out)."""
    lo, hi = day_range_utc(given(first_day, settings.window_start),
                           given(last_day, settings.window_end), settings.card_zone)
    extra = None
    if closed_days:
        local = to_zone("created_at", settings.card_zone)
        extra = local <= F.timestamp_add("SECOND", F.lit(86399),
                                        F.to_date(local).cast("timestamp_ntz"))
    return lo, hi, extra


def extract_card_payins(tables: PaymentTables, settings: Settings,
                        first_day=None, last_day=None, closed_days: bool = False) -> DataFrame:
    """H2H invoices with a known currency and their card token, over card-zone days."""
    lo, hi, closed = _card_days(settings, first_day, last_day, closed_days)
    payload = J.parse_payload("extra")
    inv = h2h_invoices(tables, settings, lo, hi)
    if closed is not None:
        inv = inv.where(closed)
    rows = (inv
            .select(F.col("id").alias("order_id"), "amount", "payer_id", "created_at",
                    "status_id", "engine_id", "finished_at", "currency_id",
                    J.card_pan(payload).alias("pan"))
            .distinct())
    cur = _known_currency(tables, settings)
    rows = rows.join(cur, rows["currency_id"] == cur["_cur_id"], "inner")
    return rows.select("order_id", "amount", "payer_id", "created_at", "status_id",
                       "engine_id", "finished_at", "currency", "pan")


def extract_card_payouts(tables: PaymentTables, settings: Settings,
                         first_day=None, last_day=None, closed_days: bool = False) -> DataFrame:
    """Allow-listed payout attempts with a known currency; the card token is
    the recipient of the withdrawal the attempt belongs to."""
    lo, hi, closed = _card_days(settings, first_day, last_day, closed_days)
    we = tables.withdraw_engine().where(
        created_between("created_at", lo, hi)
        & F.col("client_id").isin(list(settings.payout_clients)))
    if closed is not None:
        we = we.where(closed)
    rows = (we.select(F.col("id").alias("attempt_id"), "order_id", "amount", "created_at",
                      "client_id", "status_id", "finished_at", "currency_id")
            .distinct())
    cur = _known_currency(tables, settings)
    rows = rows.join(cur, rows["currency_id"] == cur["_cur_id"], "inner")
    wd = small(tables.withdraw().select(F.col("id").alias("_wd_id"),
                                        F.col("recipient").alias("pan")),
               settings.broadcast_max_rows)
    rows = left_join_spread_nulls(rows, wd, "order_id", "_wd_id", "attempt_id",
                                  settings.salt_buckets)
    return rows.select("attempt_id", "order_id", "amount", "created_at", "client_id",
                       "status_id", "finished_at", "currency", "pan")
