"""Summary tables stored as partitioned Parquet.

The payments summary is partitioned by (granularity, order_type, date_start)
and the card summary by (order_type, date): one folder per bucket of a slice.
That makes both maintenance writes local to the buckets they touch:

* replace: new rows of a window overwrite exactly the bucket partitions they
  fill (dynamic partition overwrite); buckets of the window left without new
  rows are overwritten with an empty set. Nothing is written when a window has
  no new rows at all.
* patch: the stored rows of the buckets holding changed keys are rewritten
  with the new measures, unchanged rows included, so nothing is inserted or
  deleted.

Every write first saves its rows in the shared checkpoint folder, so a write
never reads the partitions it is replacing and a lost executor recomputes from
the saved rows rather than from a half-written table. A write that a crash
cuts off is completed from them by the next one (``recover``). A rerun of the
same write leaves the same table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally import schemas
from paytally.operators.joins import materialize, saved
from paytally.sinks import pending


# Rows per file before a bucket folder is split over several files.
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Scope:
    """Buckets of one slice whose bucket date lies in [first, last]."""
    slice_values: tuple[tuple[str, str], ...]
    first: dt.date
    last: dt.date


@dataclass(frozen=True)
class Layout:
    schema: T.StructType
    partition_cols: tuple[str, ...]
    bucket_col: str
    key: tuple[str, ...]
    tracked: tuple[str, ...]


PAYMENTS = Layout(schemas.PAYMENT_SUMMARY, ("granularity", "order_type", "date_start"),
                  "date_start", ("granularity", "order_type") + schemas.PAYMENT_KEY,
                  schemas.PAYMENT_TRACKED)
CARDS = Layout(schemas.CARD_SUMMARY, ("order_type", "date"), "date",
               ("order_type",) + schemas.CARD_KEY, schemas.CARD_TRACKED)


def null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


class SummaryStore:
    """A summary table at ``path`` with a fixed layout."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout

    # ---------------------------------------------------------- creation
    @classmethod
    def create(cls, spark: SparkSession, rows: DataFrame, path: str, layout: Layout) -> "SummaryStore":
        """Write ``rows`` (e.g. an export of an existing summary) as a new store."""
        store = cls(spark, path, layout)
        store._write(materialize(rows.select(*layout.schema.names)), mode="errorifexists")
        return store

    # ---------------------------------------------------------- reads
    def read(self, slice_values: tuple[tuple[str, str], ...] = ()) -> DataFrame:
        """All stored rows, or those of one slice. A slice is read from its own
        sub-folder, so only that slice's bucket folders are listed."""
        reader = self.spark.read.schema(self.layout.schema)
        if slice_values:
            values = dict(slice_values)
            lead = []
            for c in self.layout.partition_cols:
                if c not in values:
                    break
                lead.append(f"{c}={values[c]}")
            if lead:
                sub = "/".join([self.path] + lead)
                try:
                    df = reader.option("basePath", self.path).parquet(sub)
                    df.limit(0).collect()
                except Exception as e:
                    if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                        raise
                    return self.spark.createDataFrame([], self.layout.schema)
                for c, v in slice_values:
                    df = df.where(F.col(c) == F.lit(v))
                return df.select(*self.layout.schema.names)
        df = reader.parquet(self.path)
        for c, v in slice_values:
            df = df.where(F.col(c) == F.lit(v))
        return df.select(*self.layout.schema.names)

    def _partition_dir(self, values: dict) -> str:
        parts = []
        for c in self.layout.partition_cols:
            v = values[c]
            parts.append(f"{c}={v.isoformat() if isinstance(v, dt.date) else v}")
        return "/".join([self.path] + parts)

    def _write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Write ``rows`` (already materialised) into their bucket folders;
        with the default mode, a dynamic overwrite of exactly those folders.

        A bucket holding more than ROWS_PER_FILE rows is spread over as many
        files as its own size asks for, by a hash of its key columns. Small
        buckets share tasks, a few per core, so one task doesn't write every
        folder in turn."""
        lay = self.layout
        sizes = rows.groupBy(*lay.partition_cols).agg(F.count(F.lit(1)).alias("_rows")) \
            .withColumn("_files", F.ceil(F.col("_rows") / F.lit(ROWS_PER_FILE)).cast("long"))
        n = sizes.agg(F.count(F.lit(1)).alias("buckets"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
                      F.count_if(F.col("_files") > 1).alias("large")).first()
        out, spread = rows.select(*lay.schema.names), F.lit(0)
        if n["large"]:
            large = materialize(sizes.where(F.col("_files") > 1))
            keys = [out[c] for c in lay.key if c not in lay.partition_cols]
            out = out.join(F.broadcast(large), null_safe_on(out, large, lay.partition_cols), "left").select(
                *[out[c] for c in lay.schema.names],
                F.pmod(F.xxhash64(*keys), F.coalesce("_files", F.lit(1))).alias("_file"))
            spread = F.col("_file")
        cores = self.spark.sparkContext.defaultParallelism
        tasks = max(1, min(n["buckets"], 4 * cores), -(-n["rows"] // ROWS_PER_FILE))
        out = out.repartition(tasks, *lay.partition_cols, spread).drop("_file")
        writer = out.write.mode(mode)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*lay.partition_cols).parquet(self.path)

    def _overwrite(self, path: str, emptied: list[str] = ()) -> None:
        """Put the rows saved at ``path`` in place of their buckets', and empty some folders."""
        pending.begin(self.spark, self.path, path, emptied)
        self._write(self.spark.read.schema(self.layout.schema).parquet(path))
        self._clear(emptied)
        pending.finish(self.spark, self.path)

    def recover(self) -> None:
        """Complete the last write if a crash cut it off. Jobs call this before they read what they update."""
        if left := pending.unfinished(self.spark, self.path):
            self._overwrite(*left)

    def _clear(self, folders: list[str]) -> None:
        data_cols = [f for f in self.layout.schema.fields if f.name not in self.layout.partition_cols]
        empty = self.spark.createDataFrame([], T.StructType(data_cols))
        for folder in folders:
            empty.write.mode("overwrite").parquet(folder)

    # ---------------------------------------------------------- writes
    def replace(self, new_rows: DataFrame, scopes: list[Scope], empty: bool = False) -> DataFrame:
        """Make each scope's buckets hold exactly its new rows; scopes with no
        new rows are left untouched, or emptied with ``empty``. Returns the new rows.

        Buckets that hold the same rows already are not written again."""
        self.recover()
        path = saved(new_rows.select(*self.layout.schema.names))
        rows = self.spark.read.schema(self.layout.schema).parquet(path)
        pcols = list(self.layout.partition_cols)
        new = {tuple(r[c] for c in pcols): (r["_rows"], r["_sum"]) for r in self._sums(rows).collect()}
        if not new and not empty:
            return rows
        live = [s for s in scopes if empty or any(self._scope_has(s, dict(zip(pcols, p))) for p in new)]
        stale, same = [], set()
        stored = self._stored({s.slice_values for s in live}) if live else None
        if stored is not None:
            held = [reduce(lambda a, b: a & b, [F.col(c) == v for c, v in s.slice_values],
                           F.col(self.layout.bucket_col).between(F.lit(s.first), F.lit(s.last))) for s in live]
            for r in self._sums(stored.where(reduce(lambda a, b: a | b, held))).collect():
                key = tuple(r[c] for c in pcols)
                if key not in new:
                    stale.append(dict(zip(pcols, key)))
                elif new[key] == (r["_rows"], r["_sum"]):
                    same.add(key)
        if same:
            other = self.spark.createDataFrame([k for k in new if k not in same],
                                               T.StructType([self.layout.schema[c] for c in pcols]))
            path = saved(rows.join(F.broadcast(other), pcols, "left_semi").select(*self.layout.schema.names))
        if stale or len(same) < len(new):
            self._overwrite(path, [self._partition_dir(v) for v in stale])
        return rows

    def _stored(self, slices: set) -> DataFrame | None:
        """The stored rows, of one slice if only one is asked for; None before the first write."""
        try:
            return self.read(*slices) if len(slices) == 1 else self.read()
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def _sums(self, rows: DataFrame) -> DataFrame:
        """Number of rows of each bucket and a checksum of them that doesn't depend on their order."""
        return rows.groupBy(*self.layout.partition_cols).agg(
            F.count(F.lit(1)).alias("_rows"), F.sum(F.xxhash64(*self.layout.schema.names).cast("decimal(20,0)")).alias("_sum"))

    def read_or_empty(self) -> DataFrame:
        stored = self._stored(set())
        return self.spark.createDataFrame([], self.layout.schema) if stored is None else stored

    def _scope_has(self, scope: Scope, values: dict) -> bool:
        if any(values[c] != v for c, v in scope.slice_values):
            return False
        return scope.first <= values[self.layout.bucket_col] <= scope.last

    def patch(self, changed: DataFrame, slice_values: tuple[tuple[str, str], ...]) -> DataFrame:
        """Set the tracked measures of every stored row whose key is in
        ``changed`` (one row per key, new values); keep every other column and
        row. Returns ``changed``."""
        lay = self.layout
        self.recover()
        changed = materialize(changed.select(*lay.schema.names))
        buckets = [r[0] for r in changed.select(lay.bucket_col).distinct().collect()]
        if not buckets:
            return changed
        old = self.read(slice_values).where(F.col(lay.bucket_col).isin(buckets))
        new = changed.select(*lay.key, *[F.col(m).alias(f"_new_{m}") for m in lay.tracked],
                             F.lit(True).alias("_hit"))
        j = old.join(new, null_safe_on(old, new, lay.key), "left")
        self._overwrite(saved(j.select(*[
            (F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(old[c]).alias(c)
             if c in lay.tracked else old[c].alias(c))
            for c in lay.schema.names])))
        return changed


def payment_scope(granularity: str, order_type: str, first: dt.date, last: dt.date) -> Scope:
    return Scope((("granularity", granularity), ("order_type", order_type)), first, last)


def card_scope(order_type: str, first: dt.date, last: dt.date) -> Scope:
    return Scope((("order_type", order_type),), first, last)
