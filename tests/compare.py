"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("invoice", "withdraw_engine", "withdraw", "client", "engine", "currency_list",
          "invoice_order_type_list", "payer_list", "payment_summary", "card_summary",
          "load_requests", "warehouse_payments")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_df, con, sql, columns=None):
    cols = columns or spark_df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()), key=_key)
    rel = con.sql(sql)
    names = rel.columns
    want = sorted((tuple(_norm(r[names.index(c)]) for c in cols) for r in rel.fetchall()), key=_key)
    return got, want
