"""The latest value before each row of a time series, without a task per series.

A window over a key sorts all its rows in one task, and one card or payer may hold a
third of them. Here a window only covers an hour of a key; what it takes over from
earlier comes from one row per key and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.time import ntz

_EPOCH = dt.datetime(1970, 1, 1)


def with_latest(rows: DataFrame, name: str, value: Column, keys: list[str], time: str, then: tuple[str, ...] = (),
                before: bool = False) -> DataFrame:
    """``rows`` with a column ``name``: the last ``value`` that isn't NULL among the rows of the same keys
    up to each row (``before``: up to the one before it), ordered by ``time`` and ``then``.

    Keys and times must not be NULL; the order must be total for the result to be fixed. ``rows`` is read
    twice, so it should be a table."""
    hour, own, earlier = "_hour", "_value", "_earlier"
    rows = rows.withColumn(hour, F.timestamp_diff("HOUR", ntz(_EPOCH), F.col(time))).withColumn(own, value)
    order = F.when(F.col(own).isNotNull(), F.struct(time, *then))
    so_far = Window.partitionBy(*keys).orderBy(hour).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*keys, hour).agg(F.max_by(own, order).alias(own)) \
        .select(*keys, hour, F.last(own, ignorenulls=True).over(so_far).alias(earlier))
    within = Window.partitionBy(*keys, hour).orderBy(time, *then).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return rows.withColumn(name, F.last(own, ignorenulls=True).over(within)).join(hours, [*keys, hour]) \
        .withColumn(name, F.coalesce(name, earlier)).drop(hour, own, earlier)
