"""Summary aggregates of the payment and card facts.

Money is summed as DECIMAL and durations as integer microseconds, then each
is rounded once, exactly, half to even. The result does not depend on the
order rows are combined in, so recomputing a bucket gives the same doubles
and a diff reports only real changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally import schemas
from paytally.config import INVOICE, PAYOUT, Settings
from paytally.functions import periods
from paytally.functions.measures import mean_seconds_2dp, money_2dp
from paytally.functions.time import micros_between, to_zone
from paytally.operators.joins import SALT

_MICROS = T.DecimalType(38, 0)
#: What the payments summary uses of an invoice, besides its payer's cluster.
FACT_COLUMNS = ("order_id", "payer_id", "processing_date", *[d for d in schemas.DIMENSIONS if d != "cluster"],
                "status_id", "amount", "close_us", "finished_local")


def _measures(ok: Column, count_col: str, users: str | None) -> list[Column]:
    """Aggregates of a summary; ``users`` is 'distinct' (count distinct payers),
    'zero' (a constant 0) or None (no user_count column)."""
    amount = F.col("amount")
    aggs = [
        F.count(F.col(count_col)).alias("orders_count"),
        F.count_if(ok).alias("success_orders_count"),
    ]
    if users == "distinct":
        aggs.append(F.count_distinct("payer_id").alias("user_count"))
    elif users == "zero":
        aggs.append(F.lit(0).cast("long").alias("user_count"))
    aggs += [
        F.sum(amount).alias("_amount"),
        F.sum(F.when(ok, amount)).alias("_success"),
        F.sum(F.when(~ok, amount)).alias("_reject"),
        F.sum(F.col("close_us").cast(_MICROS)).alias("_close_sum"),
        F.count("close_us").alias("_close_n"),
    ]
    return aggs


def _finish() -> list[Column]:
    return [
        money_2dp("_amount").alias("amount_sum"),
        money_2dp("_success").alias("success_amount_sum"),
        money_2dp("_reject").alias("reject_amount_sum"),
        mean_seconds_2dp("_close_sum", "_close_n").alias("avg_close_time"),
    ]


def _bucketed(facts: DataFrame, granularity: str, order_type: str, settings: Settings, kept: list[str] = ()) -> DataFrame:
    """The facts with their bucket, the seven dimensions without NULLs, and what the measures need."""
    periods.check_granularity(granularity)
    is_invoice = order_type == INVOICE
    if order_type not in (INVOICE, PAYOUT):
        raise ValueError(f"unknown order_type {order_type!r}")
    success = settings.invoice_success if is_invoice else settings.payout_success
    day = F.col("processing_date")
    dims = [F.coalesce(F.col(d), F.lit(settings.missing)).alias(d)
            for d in schemas.DIMENSIONS if d != "cluster"]
    cluster = (F.coalesce(F.col("cluster"), F.lit(settings.missing)) if is_invoice
               else F.lit(settings.missing)).alias("cluster")
    return facts.select(
        periods.bucket_start(day, granularity).alias("date_start"),
        periods.bucket_end(day, granularity).alias("date_end"),
        *dims, cluster,
        F.col("order_id"),
        (F.col("payer_id") if is_invoice else F.lit(None).cast("long")).alias("payer_id"),
        F.col("status_id").eqNullSafe(F.lit(success)).alias("_ok"),
        "amount", "close_us", "finished_local", *kept)


def payments_summary(facts: DataFrame, granularity: str, order_type: str,
                     settings: Settings, keep_exact: bool = False,
                     user_count: str = "exact") -> DataFrame:
    """One row per bucket and combination of the seven dimensions.

    ``facts`` come from ``invoice_facts`` (with ``cluster`` attached) or
    ``payout_facts``. NULL dimensions become the missing marker.
    ``user_count='approx'`` estimates distinct payers with HyperLogLog++
    (mergeable partial sketches, no per-payer shuffle); ``keep_exact`` adds
    the DECIMAL money sums before rounding.
    """
    rows, is_invoice = _bucketed(facts, granularity, order_type, settings), order_type == INVOICE
    users = ("zero" if not is_invoice else "approx" if user_count == "approx" else "distinct")
    aggs = _measures(F.col("_ok"), "order_id", "distinct" if users == "distinct" else "zero")
    keys = ["date_start", "date_end", *schemas.DIMENSIONS]
    if users == "approx":
        aggs[2] = F.coalesce(estimated_distinct("payer_id", settings), F.lit(0)).cast("long").alias("user_count")
    return _published(rows.groupBy(*keys).agg(*aggs), F.lit(granularity), order_type, keep_exact)


def _published(agg: DataFrame, granularity: Column, order_type: str, keep_exact: bool) -> DataFrame:
    return agg.select(
        "date_start", "date_end", *schemas.DIMENSIONS,
        "orders_count", "success_orders_count", "user_count", *_finish(),
        granularity.alias("granularity"), F.lit(order_type).alias("order_type"),
        *([F.coalesce("_amount", F.lit(0)).alias("amount_exact"),
           F.coalesce("_success", F.lit(0)).alias("success_amount_exact"),
           F.coalesce("_reject", F.lit(0)).alias("reject_amount_exact")] if keep_exact else []))


#: Sums that rows of the same group add up to.
_SUMS = ("orders_count", "success_orders_count", "_amount", "_success", "_reject", "_close_sum", "_close_n")


def _added(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUMS], *more)


def _per_payer(facts: DataFrame, granularity: str, order_type: str, settings: Settings) -> DataFrame:
    """Sums per bucket, dimensions and payer, and the last day on which one of the facts finished.

    Facts that keep the salt of their join with the payers' history are added up where they
    lie; a payer whose facts are spread then has a row in each place."""
    kept = [c for c in facts.columns if c == SALT]
    return _bucketed(facts, granularity, order_type, settings, kept) \
        .groupBy("date_start", *schemas.DIMENSIONS, "payer_id", *kept) \
        .agg(*_measures(F.col("_ok"), "order_id", None), F.max(F.to_date("finished_local")).alias("finished")).drop(*kept)


def payments_rollup(facts: DataFrame, order_type: str, spans: dict, settings: Settings,
                    keep_exact: bool = False, late_only: bool = False) -> DataFrame:
    """The rows of ``payments_summary`` for several granularities, from one pass over the facts.
    With ``late_only``, only those with a fact that finished after the bucket's last day.

    ``spans`` maps each granularity to its first and last day. The facts are added up per
    day, dimensions and payer. These sums move once, to their month and dimensions, where days,
    weeks and months are built from them; a week that two months share gets its own copy. A payer
    counts on the first of its days in each bucket, so distinct payers are counted exactly."""
    last = F.max("finished").alias("finished")
    days = _per_payer(facts, "D", order_type, settings).withColumnRenamed("date_start", "day")
    monday = periods.bucket_start("day", "W")
    shared = F.trunc(monday, "month") != F.trunc(periods.bucket_end("day", "W"), "month")
    week_asked = F.col("day").between(*map(F.lit, spans["W"])) if "W" in spans else F.lit(False)
    cells = F.array(F.struct(F.lit(False).alias("week"), F.trunc("day", "month").alias("first")),
                    F.when(shared & week_asked, F.struct(F.lit(True).alias("week"), monday.alias("first"))))
    placed = days.select(F.explode(F.array_compact(cells)).alias("_cell"), "*") \
        .select(F.col("_cell.week").alias("_week"), F.col("_cell.first").alias("_first"), *days.columns) \
        .repartition("_week", "_first", *schemas.DIMENSIONS)
    if order_type == INVOICE:
        before = F.lag("day").over(Window.partitionBy("_week", "_first", *schemas.DIMENSIONS, "payer_id").orderBy("day"))
    else:
        before = F.lit(None).cast("date")
    seen = placed.withColumn("_before", before)
    buckets = F.array(*[
        F.when(F.col("day").between(F.lit(a), F.lit(b)) & (F.col("_week") == (shared if g == "W" else F.lit(False))), F.struct(
            F.lit(g).alias("granularity"), periods.bucket_start("day", g).alias("date_start"), periods.bucket_end("day", g).alias("date_end")))
        for g, (a, b) in spans.items()])
    rows = seen.select(F.explode(F.array_compact(buckets)).alias("_bucket"), *[c for c in seen.columns if c != "day"])
    first = F.col("payer_id").isNotNull() & (F.col("_before").isNull() | (F.col("_before") < F.col("date_start")))
    whole = _added(rows.select("_bucket.*", *rows.columns[1:]), ["_week", "_first", "granularity", "date_start", "date_end", *schemas.DIMENSIONS],
                   last, F.count_if(first).alias("user_count"))
    if late_only:
        whole = whole.where(F.col("finished") > F.col("date_end"))
    return _published(whole, F.col("granularity"), order_type, keep_exact)


def dimension_totals(facts: DataFrame, granularity: str, order_type: str, settings: Settings, tasks: int) -> DataFrame:
    """The measures of each bucket for every value of each dimension, and for
    all its facts (dimension 'total', value NULL).

    The facts are added up per dimensions and payer first. Each payer's sums then move to one of
    ``tasks`` tasks, which counts the payer once for each value; sums without a payer are spread."""
    sides = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in schemas.DIMENSIONS]
    total = F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"))
    keys = ["date_start", "dimension", "value"]
    rows = _per_payer(facts, granularity, order_type, settings)
    if order_type == INVOICE:
        rows = rows.withColumn("_place", F.coalesce("payer_id", F.xxhash64(*schemas.DIMENSIONS))).repartition(tasks, "date_start", "_place")
    else:
        rows = rows.withColumn("_place", F.lit(None).cast("long"))
    rows = rows.select(F.explode(F.array(*sides, total)).alias("_side"), "date_start", "_place", "payer_id", *_SUMS) \
        .select("_side.*", "date_start", "_place", "payer_id", *_SUMS)
    if order_type == INVOICE:
        rows = _added(rows, ["date_start", "_place", "payer_id", "dimension", "value"])
    return _added(rows, keys, F.count("payer_id").alias("user_count")) \
        .select(F.lit(order_type).alias("order_type"), *keys, "orders_count", "success_orders_count", "user_count", *_finish())


def estimated_distinct(value: str, settings: Settings) -> Column:
    """Estimated number of distinct values, from a mergeable sketch in one pass.

    The sketch holds its first values exactly, so small groups get their true count."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(settings.sketch_bits)))


def card_summary(facts: DataFrame, order_type: str, success: int,
                 count_col: str, settings: Settings) -> DataFrame:
    """One row per card-zone day, card token and currency; NULL tokens dropped."""
    rows = (facts.where(F.col("pan").isNotNull() & F.col("currency").isNotNull())
            .select(F.to_date(to_zone("created_at", settings.card_zone)).alias("date"),
                    "pan", "currency", F.col(count_col).alias("_counted"),
                    F.col("status_id").eqNullSafe(F.lit(success)).alias("_ok"),
                    "amount", micros_between("created_at", "finished_at").alias("close_us")))
    agg = rows.groupBy("date", "pan", "currency").agg(
        *_measures(F.col("_ok"), "_counted", None))
    return agg.select("date", "pan", "currency", "orders_count", "success_orders_count",
                      *_finish(), F.lit(order_type).alias("order_type"))


def card_activity_counts(invoices: DataFrame) -> DataFrame:
    """Distinct invoices per card token and exact creation instant.

    ``invoices`` carry ``id``, ``created_at`` (UTC) and ``pan``; a NULL token is
    its own group. Repeated ids are exact copies and share the group, so the
    distinct count also de-duplicates them; it runs as an aggregation on
    (pan, created_at, id) followed by one on (pan, created_at), which keeps a
    very common token from landing in one task."""
    return (invoices.groupBy("pan", "created_at")
            .agg(F.count_distinct("id").alias("orders_count")))
