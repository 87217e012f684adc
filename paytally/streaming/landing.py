"""Landing streamed facts in a clean table, one row per id.

Each micro-batch is de-duplicated and anti-joined with the rows already
landed on the same UTC days (a repeated id is an exact copy, so it has the
same creation day); only the rest is appended, tagged with the batch id. A
replayed batch therefore adds nothing twice, and the rows a batch added can
be found again by its id. The table is partitioned by creation day, so the
anti-join and the batch lookup read only the days the batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.functions import json_fields as J
from paytally.operators.joins import materialize

DAY = "created_day"
BATCH = "batch_id"


class LandedTable:
    """An append-only table of distinct fact rows at ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._stored = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType()),
                                                           T.StructField(DAY, T.DateType())])

    def exists(self) -> bool:
        try:
            self.spark.read.schema(self._stored).parquet(self.path).limit(0).collect()
            return True
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return False
            raise

    def _all(self) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(self.path)

    def read(self, days: list | None = None) -> DataFrame:
        """The landed rows, or those of the given days in any time zone: only
        the folders of these days and their neighbours are read."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        rows = self._all()
        if days is not None:
            near = {d + dt.timedelta(days=k) for d in days for k in (-1, 0, 1)}
            rows = rows.where(F.col(DAY).isin(sorted(near)))
        return rows.select(*self.schema.names)

    def days_of(self, batch: DataFrame) -> list:
        return [r[0] for r in batch.select(F.to_date("created_at")).distinct().collect()]

    def land(self, batch: DataFrame, batch_id: int = 0) -> list:
        """Append the batch's rows whose id is not landed yet; returns the
        UTC days the batch touches."""
        rows = batch.select(*self.schema.names).distinct().withColumn(DAY, F.to_date("created_at"))
        days = self.days_of(batch)
        if not days:
            return days
        if self.exists():
            have = self._all().where(F.col(DAY).isin(days)).select("id", DAY)
            rows = materialize(rows.join(have, ["id", DAY], "left_anti"))
        cores = self.spark.sparkContext.defaultParallelism
        (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).select(*self._stored.names)
         .repartition(4 * cores, DAY, F.pmod("id", F.lit(-(-4 * cores // len(days)))))
         .write.mode("append").partitionBy(DAY).parquet(self.path))
        return days

    def added_by(self, batch_id: int, days: list) -> DataFrame:
        """The rows batch ``batch_id`` landed (also after a replay of it)."""
        if not days or not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return (self._all().where(F.col(DAY).isin(days) & (F.col(BATCH) == batch_id))
                .select(*self.schema.names))


def split_malformed(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, malformed): rows whose ``extra`` is NULL or well-formed JSON,
    and rows whose ``extra`` is malformed."""
    bad = F.col("extra").isNotNull() & ~J.json_ok("extra")
    return batch.where(~bad), batch.where(bad)
