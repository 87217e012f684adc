"""Reads of stored summary rows: slices, high-water marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally import schemas
from paytally.functions.measures import nan_to_null


def without_nan(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_close_time", nan_to_null("avg_close_time"))


def payment_slice(stored: DataFrame, granularity: str, order_type: str,
                  first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Stored rows of one slice lying wholly inside [first_day, last_day];
    repeats kept, NaN averages read as NULL."""
    rows = stored.where(
        (F.col("granularity") == granularity) & (F.col("order_type") == order_type)
        & (F.col("date_start") >= F.lit(first_day)) & (F.col("date_end") <= F.lit(last_day)))
    return without_nan(rows).select(*schemas.PAYMENT_SUMMARY.names)


def card_slice(stored: DataFrame, order_type: str, first_day: dt.date,
               last_day: dt.date) -> DataFrame:
    rows = stored.where((F.col("order_type") == order_type)
                        & F.col("date").between(F.lit(first_day), F.lit(last_day)))
    return without_nan(rows).select(*schemas.CARD_SUMMARY.names)


def payment_marks(stored: DataFrame) -> DataFrame:
    """Latest stored ``date_end`` per (granularity, order_type)."""
    return (stored.groupBy("granularity", "order_type")
            .agg(F.max("date_end").alias("max_date")))


def card_marks(stored: DataFrame) -> DataFrame:
    """Latest stored ``date`` per order_type."""
    return stored.groupBy("order_type").agg(F.max("date").alias("max_date"))


def high_water_marks(payments: DataFrame, cards: DataFrame) -> DataFrame:
    p = payment_marks(payments).select(F.lit("payments").alias("target"), "granularity",
                                       "order_type", "max_date")
    c = card_marks(cards).select(F.lit("cards").alias("target"),
                                 F.lit(None).cast("string").alias("granularity"),
                                 "order_type", "max_date")
    return p.unionByName(c)


def payment_mark(stored: DataFrame, granularity: str, order_type: str) -> dt.date | None:
    """The latest stored ``date_end`` of one slice (a one-row aggregate)."""
    row = (stored.where((F.col("granularity") == granularity) & (F.col("order_type") == order_type))
           .agg(F.max("date_end").alias("h")).first())
    return row["h"] if row else None


def card_mark(stored: DataFrame, order_type: str) -> dt.date | None:
    row = stored.where(F.col("order_type") == order_type).agg(F.max("date").alias("h")).first()
    return row["h"] if row else None
