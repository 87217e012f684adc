"""The uploaded payer list: raw text values validated into payer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally import schemas

_EDGE_SPACE = r"^\s+|\s+$"
_INTEGER = r"^-?[0-9]+$"


def read_payer_csv(spark, path: str) -> DataFrame:
    """A payer CSV with a header, read with a fixed text schema (no inference)."""
    return (spark.read.schema(schemas.PAYER_LIST)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def ingest(raw: DataFrame) -> DataFrame:
    """(raw, payer_id, valid) for every listed value, repeats kept.

    A value is valid when, without surrounding white space, it is an optional
    minus sign followed by digits that fit a 64-bit integer. Invalid values
    keep their raw text so they can be set aside and reported.
    """
    text = F.regexp_replace(F.col("payer_id"), _EDGE_SPACE, "")
    pid = F.when(text.rlike(_INTEGER), text.try_cast(T.LongType()))
    return raw.select(F.col("payer_id").alias("raw"), pid.alias("payer_id")).select(
        "raw", "payer_id", F.col("payer_id").isNotNull().alias("valid"))


def valid_payers(ingested: DataFrame) -> DataFrame:
    return ingested.where("valid").select("payer_id").distinct()


def quarantined(ingested: DataFrame) -> DataFrame:
    return ingested.where(~F.col("valid")).select("raw")
