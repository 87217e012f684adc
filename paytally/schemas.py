"""Fixed schemas of the source tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEC = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INVOICE = _schema(
    ("id", T.LongType()), ("amount", _DEC), ("payer_id", T.LongType()),
    ("payer_ip", T.StringType()), ("created_at", _TS), ("finished_at", _TS),
    ("client_id", T.LongType()), ("status_id", T.IntegerType()),
    ("engine_id", T.LongType()), ("currency_id", T.LongType()),
    ("order_type_id", T.LongType()), ("extra", T.StringType()),
)

WITHDRAW_ENGINE = _schema(
    ("id", T.LongType()), ("order_id", T.LongType()), ("amount", _DEC),
    ("created_at", _TS), ("finished_at", _TS), ("client_id", T.LongType()),
    ("status_id", T.IntegerType()), ("engine_id", T.LongType()),
    ("currency_id", T.LongType()), ("extra", T.StringType()),
)

WITHDRAW = _schema(("id", T.LongType()), ("recipient", T.StringType()))
ORDER_TYPES = _schema(("id", T.LongType()), ("system_name", T.StringType()))
CURRENCIES = _schema(("id", T.LongType()), ("system_name", T.StringType()))
CLIENTS = _schema(("id", T.LongType()), ("name", T.StringType()))
ENGINES = _schema(("id", T.LongType()), ("display_name", T.StringType()))
PAYER_LIST = _schema(("payer_id", T.StringType()))

LOAD_REQUESTS = _schema(
    ("request_id", T.LongType()), ("requested_at", _TS), ("job", T.StringType()),
    ("mode", T.StringType()), ("granularity", T.StringType()),
    ("order_type", T.StringType()), ("date_start", T.StringType()),
    ("date_end", T.StringType()), ("as_of", T.DateType()),
)

# Payments summary: bucket, seven dimensions, seven measures, slice.
DIMENSIONS = ("currency", "payment_system", "bank_name", "bank_country",
              "cluster", "engine", "client_name")
PAYMENT_MEASURES = ("orders_count", "success_orders_count", "user_count",
                    "amount_sum", "success_amount_sum", "reject_amount_sum",
                    "avg_close_time")
# Measures an update compares and rewrites; orders_count is left alone.
PAYMENT_TRACKED = PAYMENT_MEASURES[1:]
PAYMENT_KEY = ("date_start", "date_end") + DIMENSIONS

PAYMENT_SUMMARY = _schema(
    ("date_start", T.DateType()), ("date_end", T.DateType()),
    *[(d, T.StringType()) for d in DIMENSIONS],
    ("orders_count", T.LongType()), ("success_orders_count", T.LongType()),
    ("user_count", T.LongType()), ("amount_sum", T.DoubleType()),
    ("success_amount_sum", T.DoubleType()), ("reject_amount_sum", T.DoubleType()),
    ("avg_close_time", T.DoubleType()), ("granularity", T.StringType()),
    ("order_type", T.StringType()),
)

COUNTS = ("orders_count", "success_orders_count", "user_count")
SUMS = ("amount_sum", "success_amount_sum", "reject_amount_sum")
# The warehouse's copy of the payments summary, with the types it has there.
WAREHOUSE_PAYMENTS = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name in COUNTS else _DEC if f.name in SUMS else f.dataType, True)
    for f in PAYMENT_SUMMARY.fields])

CARD_MEASURES = ("orders_count", "success_orders_count", "amount_sum",
                 "success_amount_sum", "reject_amount_sum", "avg_close_time")
CARD_TRACKED = CARD_MEASURES[1:]
CARD_KEY = ("date", "pan", "currency")

CARD_SUMMARY = _schema(
    ("date", T.DateType()), ("pan", T.StringType()), ("currency", T.StringType()),
    ("orders_count", T.LongType()), ("success_orders_count", T.LongType()),
    ("amount_sum", T.DoubleType()), ("success_amount_sum", T.DoubleType()),
    ("reject_amount_sum", T.DoubleType()), ("avg_close_time", T.DoubleType()),
    ("order_type", T.StringType()),
)

CARD_ACTIVITY = _schema(("pan", T.StringType()), ("created_at", _TS),
                        ("orders_count", T.LongType()))

SOURCE_SCHEMAS = {
    "invoice": INVOICE,
    "withdraw_engine": WITHDRAW_ENGINE,
    "withdraw": WITHDRAW,
    "invoice_order_type_list": ORDER_TYPES,
    "currency_list": CURRENCIES,
    "client": CLIENTS,
    "engine": ENGINES,
    "payer_list": PAYER_LIST,
    "payment_summary": PAYMENT_SUMMARY,
    "card_summary": CARD_SUMMARY,
    "load_requests": LOAD_REQUESTS,
    "warehouse_payments": WAREHOUSE_PAYMENTS,
}


def conform(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Cast the columns of ``df`` that ``schema`` knows to its types, leaving
    other columns as they are and skipping absent ones. A value that does not
    convert fails the job, or becomes NULL with ``lenient``."""
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        if name in types:
            c = F.col(name).try_cast(types[name]) if lenient else F.col(name).cast(types[name])
            cols.append(c.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
