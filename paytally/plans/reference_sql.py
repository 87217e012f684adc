"""Reference SQL of the core queries, for DuckDB over the same tables.

The files in ``sql/`` state what a query returns in plain SQL, written from
the rules rather than from the Spark code; tests run both and compare. The
tables are registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

_INVOICE_FACTS = """SELECT DISTINCT id, id AS counted, amount, payer_id, created_at, finished_at, client_id,
         status_id, engine_id, currency_id, extra
  FROM invoice
  WHERE created_at >= TIMESTAMP '{lo}' AND created_at < TIMESTAMP '{hi}'
    AND order_type_id IN (SELECT id FROM h2h)"""

_PAYOUT_FACTS = """SELECT DISTINCT id, order_id AS counted, amount, CAST(NULL AS BIGINT) AS payer_id,
         created_at, finished_at, client_id, status_id, engine_id, currency_id, extra
  FROM withdraw_engine
  WHERE created_at >= TIMESTAMP '{lo}' AND created_at < TIMESTAMP '{hi}'
    AND client_id IN (3960, 3949)"""

_CARD_PAYIN_FACTS = """SELECT DISTINCT i.id, i.id AS counted, i.amount, i.created_at, i.finished_at, i.status_id,
         cur.system_name AS currency,
         CASE WHEN json_valid(i.extra) THEN json_extract_string(i.extra, '$.cardDetails.pan') END AS pan
  FROM invoice i JOIN currency_list cur ON cur.id = i.currency_id
  WHERE i.created_at >= TIMESTAMP '{lo}' AND i.created_at < TIMESTAMP '{hi}'
    AND i.order_type_id IN (SELECT id FROM h2h)"""

_CARD_PAYOUT_FACTS = """SELECT DISTINCT we.id, we.order_id AS counted, we.amount, we.created_at, we.finished_at,
         we.status_id, cur.system_name AS currency, w.recipient AS pan
  FROM withdraw_engine we JOIN currency_list cur ON cur.id = we.currency_id
  LEFT JOIN withdraw w ON w.id = we.order_id
  WHERE we.created_at >= TIMESTAMP '{lo}' AND we.created_at < TIMESTAMP '{hi}'
    AND we.client_id IN (3960, 3949)"""

_BUCKETS = {
    "D": ("d", "d"),
    "W": ("CAST(date_trunc('week', d) AS DATE)", "CAST(date_trunc('week', d) AS DATE) + 6"),
    "M": ("CAST(date_trunc('month', d) AS DATE)", "last_day(d)"),
}

# Half-open UTC bounds of the Moscow days of August 2025, widened to whole buckets.
MOSCOW_AUGUST_2025 = {
    "D": ("2025-07-31 21:00:00", "2025-08-31 21:00:00"),
    "W": ("2025-07-27 21:00:00", "2025-08-31 21:00:00"),
    "M": ("2025-07-31 21:00:00", "2025-08-31 21:00:00"),
}


def text(name: str) -> str:
    return resources.files("paytally.plans").joinpath("sql", f"{name}.sql").read_text()


def extract(name: str, lo: str, hi: str) -> str:
    return text(name).replace("{lo}", lo).replace("{hi}", hi)


def _filled(name: str, order_type: str, lo: str, hi: str, **more: str) -> str:
    facts = (_INVOICE_FACTS if order_type == "invoice" else _PAYOUT_FACTS)
    cluster = ("CASE WHEN h.n IS NULL THEN '-' WHEN h.n = 1 THEN '1' WHEN h.n = 2 THEN '2' "
               "WHEN h.n <= 5 THEN '3 - 5' WHEN h.n <= 10 THEN '6 - 10' ELSE '10+' END"
               if order_type == "invoice" else "'-'")
    values = {"facts": facts, "cluster": cluster, **more, "success": "2" if order_type == "invoice" else "4",
              "order_type": order_type, "lo": lo, "hi": hi}
    sql = text(name)
    for k, v in values.items():
        sql = sql.replace("{" + k + "}", v)
    return sql


def payments_summary_slice(granularity: str, order_type: str, lo: str, hi: str) -> str:
    start, end = _BUCKETS[granularity]
    return _filled("payments_summary_slice", order_type, lo, hi, bucket_start=start, bucket_end=end, granularity=granularity)


def card_summary_days(order_type: str, lo: str, hi: str) -> str:
    facts = _CARD_PAYIN_FACTS if order_type == "payin" else _CARD_PAYOUT_FACTS
    sql = text("card_summary_days")
    for k, v in (("{facts}", facts), ("{success}", "2" if order_type == "payin" else "4"),
                 ("{order_type}", order_type), ("{lo}", lo), ("{hi}", hi)):
        sql = sql.replace(k, v)
    return sql


# Half-open UTC bounds of the whole history (Moscow days 2025-03-01..2025-08-31), widened to whole buckets.
MOSCOW_HISTORY_2025 = {
    "D": ("2025-02-28 21:00:00", "2025-08-31 21:00:00"),
    "W": ("2025-02-23 21:00:00", "2025-08-31 21:00:00"),
    "M": ("2025-02-28 21:00:00", "2025-08-31 21:00:00"),
}


def payments_slices(slices, bounds) -> str:
    """UNION ALL of payment-summary slices; ``bounds`` maps granularity to UTC bounds."""
    return "\nUNION ALL\n".join(f"({payments_summary_slice(g, o, *bounds[g])})" for g, o in slices)


def card_days_union(order_types, lo: str, hi: str) -> str:
    return "\nUNION ALL\n".join(f"({card_summary_days(o, lo, hi)})" for o in order_types)


# Bounds that leave no fact out.
EVER = ("0001-01-01 00:00:00", "9999-12-31 00:00:00")


def dimension_totals() -> str:
    return "\nUNION ALL\n".join(f"({_filled('month_dimension_totals', o, *EVER)})" for o in ("invoice", "payout"))


def requested_periods() -> str:
    """Summary rows of the periods that the log's valid upload requests call for."""
    rows = payments_slices([(g, o) for o in ("invoice", "payout") for g in "DWM"], dict.fromkeys("DWM", EVER))
    return f"""SELECT * FROM ({rows}) WHERE (granularity, order_type, date_start) IN (
  SELECT (granularity, order_type, CAST(CASE granularity WHEN 'D' THEN as_of
            WHEN 'W' THEN date_trunc('week', as_of) - INTERVAL 7 DAY
            ELSE date_trunc('month', as_of) - INTERVAL 1 MONTH END AS DATE))
  FROM load_requests WHERE job = 'summary' AND mode = 'upload' AND granularity IN ('D', 'W', 'M')
    AND order_type IN ('invoice', 'payout') AND as_of IS NOT NULL)"""
