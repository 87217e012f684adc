"""Per-payer state kept as tables and advanced batch by batch.

* ``PayerCounts``: each payer's history count. A batch adds the distinct
  invoices it landed; each payer row remembers the last batch applied to it,
  so replaying a batch leaves it unchanged.
* ``PayerDays``: the distinct (payer, local day) pairs of the landed
  invoices, so the days a payer has facts on are found without reading facts.

Both are partitioned by a hash bucket of ``payer_id``; only touched buckets
are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.config import Settings
from paytally.functions.measures import cluster_label
from paytally.functions.time import ntz
from paytally.operators import payers
from paytally.operators.joins import materialize, saved, small
from paytally.sinks import pending

BUCKETS = 64


def _bucket(col="payer_id") -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


class _BucketedTable:
    schema: T.StructType

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        if left := pending.unfinished(spark, self.path):  # a crash cut the last write off
            self._overwrite(left[0])

    def exists(self) -> bool:
        try:
            self.spark.read.schema(self.schema).parquet(self.path).limit(0).collect()
            return True
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return False
            raise

    def _read(self, buckets=None) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df if buckets is None else df.where(F.col("bucket").isin(buckets))

    def _overwrite(self, path: str) -> None:
        """Put the rows saved at ``path`` in place of their buckets'."""
        pending.begin(self.spark, self.path, path)
        tasks = min(BUCKETS, 4 * self.spark.sparkContext.defaultParallelism)
        (self.spark.read.schema(self.schema).parquet(path).repartition(tasks, "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.path))
        pending.finish(self.spark, self.path)


class PayerCounts(_BucketedTable):
    schema = T.StructType([T.StructField("payer_id", T.LongType()),
                           T.StructField("orders_count", T.LongType()),
                           T.StructField("applied_batch", T.LongType()),
                           T.StructField("bucket", T.IntegerType())])

    def read(self) -> DataFrame:
        return self._read().select("payer_id", "orders_count")

    def advance(self, added: DataFrame, batch_id: int, settings: Settings):
        """Counts after adding the invoices ``added`` by batch ``batch_id``.

        Returns (fresh, moved, save): the new counts of the payers this batch
        changes, the payers whose frequency bucket changes, and a function
        that writes the new state. A batch already applied changes nothing."""
        start = ntz(payers.history_start_utc(settings))
        inc = (added.where((F.col("created_at") >= start) & F.col("payer_id").isNotNull())
               .groupBy("payer_id").agg(F.count_distinct("id").alias("_inc"))
               .withColumn("bucket", _bucket()))
        inc = materialize(inc)
        buckets = [r[0] for r in inc.select("bucket").distinct().collect()]
        old = materialize(self._read(buckets))
        j = old.join(inc.drop("bucket"), "payer_id", "full")
        apply = F.col("_inc").isNotNull() & (F.col("applied_batch").isNull()
                                             | (F.col("applied_batch") < F.lit(batch_id)))
        new = j.select(
            "payer_id",
            F.when(apply, F.coalesce("orders_count", F.lit(0)) + F.col("_inc"))
             .otherwise(F.col("orders_count")).alias("orders_count"),
            F.when(apply, F.lit(batch_id).cast("long")).otherwise(F.col("applied_batch")).alias("applied_batch"),
            _bucket().alias("bucket"),
            apply.alias("_changed"), F.col("orders_count").alias("_old"))
        new = materialize(new)
        changed = new.where("_changed")
        fresh = changed.select("payer_id", "orders_count")
        moved = changed.where(~cluster_label("orders_count").eqNullSafe(cluster_label("_old"))).select("payer_id")

        def save() -> None:
            if buckets:
                self._overwrite(saved(new.select(*self.schema.names)))

        return fresh, moved, save

    def merged(self, fresh: DataFrame) -> DataFrame:
        """All counts, with ``fresh`` replacing the stored value of its payers."""
        return self.read().join(fresh.select("payer_id"), "payer_id", "left_anti").unionByName(fresh)


class PayerDays(_BucketedTable):
    schema = T.StructType([T.StructField("payer_id", T.LongType()),
                           T.StructField("day", T.DateType()),
                           T.StructField("bucket", T.IntegerType())])

    def add(self, added: DataFrame, day: Column) -> None:
        pairs = (added.where(F.col("payer_id").isNotNull())
                 .select("payer_id", day.alias("day")).distinct().withColumn("bucket", _bucket()))
        pairs = materialize(pairs)
        buckets = [r[0] for r in pairs.select("bucket").distinct().collect()]
        if not buckets:
            return
        self._overwrite(saved(self._read(buckets).unionByName(pairs).distinct().select(*self.schema.names)))

    def days_of(self, payer_ids: DataFrame, max_broadcast_rows: int) -> DataFrame:
        """Distinct days on which any of ``payer_ids`` has landed invoices."""
        ids = materialize(payer_ids.select("payer_id").distinct().withColumn("bucket", _bucket()))
        buckets = [r[0] for r in ids.select("bucket").distinct().collect()]
        if not buckets:
            return self.spark.createDataFrame([], "day date")
        return (self._read(buckets).join(small(ids, max_broadcast_rows), ["payer_id", "bucket"], "left_semi")
                .select("day").distinct())
