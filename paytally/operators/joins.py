"""Join helpers that keep skew and broadcast sizes under control.

* ``small``: broadcast a side only after counting that it is within a row
  bound; a bigger side falls back to a shuffle join.
* ``left_join_hot``: a left join on a key where a few values may carry a large
  share of the left rows (one payer can hold a third of all invoices). The
  hottest keys are taken from the right side's own counts, a top-K of bounded
  size; left rows of those keys are spread over salt buckets and the matching
  right rows are replicated once per bucket, so no task receives a hot key's
  rows alone.
* NULL keys of a left join never match but would still hash to one task;
  they are spread by the same salt column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = _SALT = "_salt"
_HOT = "_hot"
_FITS: dict[tuple, bool] = {}
#: Folders written since the innermost ``working_tables`` began.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def fits(df: DataFrame, max_rows: int, memo_key: tuple | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows+1).

    With ``memo_key`` (e.g. a lookup table's path) the answer is remembered
    for the life of the Spark application; give none for a table that grows."""
    if memo_key is not None:
        key = (df.sparkSession.sparkContext.applicationId, max_rows) + tuple(memo_key)
        if key not in _FITS:
            _FITS[key] = df.limit(max_rows + 1).count() <= max_rows
        return _FITS[key]
    return df.limit(max_rows + 1).count() <= max_rows


def small(df: DataFrame, max_rows: int, memo_key: tuple | None = None) -> DataFrame:
    """``df`` marked for broadcast when its size is within the bound."""
    return F.broadcast(df) if fits(df, max_rows, memo_key) else df


def saved(df: DataFrame) -> str:
    """Folder under the shared checkpoint folder to which ``df`` was written as Parquet."""
    from paytally.session import work_path
    path = work_path(df.sparkSession, "materialized")
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return path


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Removes the tables that ``materialize`` writes inside the block when the block ends.

    Gives a function that materializes a table which stays, for results: nothing else that
    was built on the block's tables can be read afterwards."""
    outer, own = _WRITTEN.get(), []
    token = _WRITTEN.set(own)

    def keep(df: DataFrame) -> DataFrame:
        inner = _WRITTEN.set(outer)
        try:
            return materialize(df)
        finally:
            _WRITTEN.reset(inner)
    try:
        yield keep
    finally:
        _WRITTEN.reset(token)
        for folder in own:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as a Parquet table in the shared
    checkpoint folder, then read back.

    The plan runs a single time; the result's lineage starts at those files,
    so it survives the loss of the executors that computed it and a later
    write never re-reads the inputs it replaces."""
    return df.sparkSession.read.schema(df.schema).parquet(saved(df))


def _spread(row_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(buckets)).cast("int")


def left_join_hot(left: DataFrame, right: DataFrame, key: str, row_id: str,
                  hot_keys: DataFrame, buckets: int, tasks: int | None = None, copies: bool = False) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (key), salting hot and NULL keys.

    ``hot_keys`` holds ``key`` and ``_buckets`` (salt buckets for that key)
    with a bounded number of rows (a top-K); it is broadcast. A hot key's left
    rows are spread over its ``_buckets`` by a hash of ``row_id`` and its right
    row is repeated once per bucket; NULL keys are spread over ``buckets``.
    With ``tasks`` the join runs in so many tasks and its rows keep their bucket as ``SALT``:
    rows of one key and bucket then lie together, so grouping by both (and more) moves no rows.
    With ``copies`` too, left rows that are equal in all columns are joined once; they meet in one task anyway.
    """
    hot = F.broadcast(hot_keys.select(key, F.col("_buckets").cast("int").alias(_HOT)))
    l = left.join(hot, key, "left")
    l = l.withColumn(
        _SALT,
        F.when(F.col(_HOT).isNotNull(), F.pmod(F.xxhash64(F.col(row_id)), F.col(_HOT)).cast("int"))
         .when(F.col(key).isNull(), _spread(F.col(row_id), buckets))
         .otherwise(F.lit(0)))
    r = right.join(hot, key, "left").withColumn(
        _SALT,
        F.explode(F.when(F.col(_HOT).isNotNull(), F.sequence(F.lit(0), F.col(_HOT) - 1))
                  .otherwise(F.array(F.lit(0)))))
    l = l.drop(_HOT)
    if tasks:
        l, r = (side.repartition(tasks, key, _SALT) for side in (l, r.drop(_HOT)))
        return (l.distinct() if copies else l).join(r, [key, _SALT], "left")
    return l.join(r.drop(_HOT), [key, _SALT], "left").drop(_SALT)


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str,
                           right_key: str, row_id: str, buckets: int) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, where the right key
    is unique and the left key is often NULL: NULL-key rows are spread over
    ``buckets`` shuffle keys instead of landing in one task."""
    l = left.withColumn(
        _SALT, F.when(F.col(left_key).isNull(), _spread(F.col(row_id), buckets))
                .otherwise(F.lit(0)))
    r = right.withColumn(_SALT, F.lit(0))
    cond = (l[left_key] == r[right_key]) & (l[_SALT] == r[_SALT])
    return l.join(r, cond, "left").drop(l[_SALT]).drop(r[_SALT])
