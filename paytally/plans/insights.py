"""Reports on merchants, payers and withdrawals over the whole fact tables.

Each takes the session and the folder of the source tables and returns a
DataFrame. Copies of a fact (rows equal in id) count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.config import DEFAULTS, INVOICE, PAYOUT, Settings
from paytally.functions.time import ntz, to_zone
from paytally.operators import extracts, payers, summaries
from paytally.operators.joins import small
from paytally.sources.tables import PaymentTables

#: Half-open bounds that leave no fact out.
EVER = (dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31))


def merchant_daily_balance(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Successful payments in and payouts out per merchant, currency and local
    day, and the balance they add up to by the end of that day.

    Facts are summed per day before the running total, whose windows then hold
    one row per day however busy a merchant is."""
    t = PaymentTables(spark, base_dir)
    keys = ["client_id", "currency_id", "day"]

    def daily(facts: DataFrame, success: int) -> DataFrame:
        return facts.where(F.col("status_id") == success) \
            .select("id", "client_id", "currency_id", "amount",
                    F.to_date(to_zone("created_at", settings.report_zone)).alias("day")).distinct() \
            .groupBy(*keys).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    none = F.lit(0).cast("decimal(28,2)")
    came = daily(t.invoice(), settings.invoice_success).select(*keys, F.col("amount").alias("amount_in"), none.alias("amount_out"))
    went = daily(t.withdraw_engine(), settings.payout_success).select(*keys, none.alias("amount_in"), F.col("amount").alias("amount_out"))
    days = came.union(went).groupBy(*keys).agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("amount_in", "amount_out")])
    so_far = Window.partitionBy("client_id", "currency_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = days.withColumn("balance", F.sum(F.col("amount_in") - F.col("amount_out")).over(so_far).cast("decimal(38,2)"))
    for name, value, alias, key in (("client", "name", "client_name", "client_id"),
                                    ("currency_list", "system_name", "currency", "currency_id")):
        names = t.read(name).select(F.col("id").alias(key), F.col(value).alias(alias))
        rows = rows.join(small(names, settings.broadcast_max_rows, t.memo_key(name)), key, "left")
    return rows.select(*keys, "client_name", "currency", "amount_in", "amount_out", "balance")


def payer_retention(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per month of payers' first orders and later month: how many of them
    ordered again, how often, and their share of the cohort."""
    orders = PaymentTables(spark, base_dir).invoice().where(
        (F.col("created_at") >= ntz(payers.history_start_utc(settings))) & F.col("payer_id").isNotNull())
    month = F.trunc(F.to_date(to_zone("created_at", settings.report_zone)), "month")
    active = orders.select("payer_id", "id", month.alias("active_month")) \
        .groupBy("payer_id", "active_month").agg(F.count_distinct("id").alias("orders"))
    first = F.min("active_month").over(Window.partitionBy("payer_id"))
    cells = active.withColumn("cohort_month", first).groupBy("cohort_month", "active_month") \
        .agg(F.count(F.lit(1)).alias("payers"), F.sum("orders").alias("orders_count"))
    size = F.max(F.when(F.col("active_month") == F.col("cohort_month"), F.col("payers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "active_month", F.months_between("active_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "payers", "orders_count", (F.col("payers") / F.col("cohort_size")).alias("retention"))


def payments_breakdown(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Monthly measures for every value of each summary dimension, and in total.

    Distinct payers can't be added up from summary rows, so all come from the facts."""
    t = PaymentTables(spark, base_dir)
    tasks = payers.tasks_for(t.invoice())
    invoices = payers.attach_history(extracts.invoice_facts(t, settings, None, None, utc_bounds=EVER, with_payer_ip=False),
                                     payers.payer_order_counts(t, settings), settings, tasks=tasks)
    payouts = extracts.payout_facts(t, settings, None, None, utc_bounds=EVER)
    return summaries.dimension_totals(invoices, "M", INVOICE, settings, tasks) \
        .unionByName(summaries.dimension_totals(payouts, "M", PAYOUT, settings, tasks)) \
        .withColumnRenamed("date_start", "month")


def withdrawal_outcomes(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per withdrawal: its payout attempts, what was paid, and how it ended.

    Withdrawals known from attempts alone are listed too, with ``known`` false."""
    t = PaymentTables(spark, base_dir)
    paid = F.col("status_id") == settings.payout_success
    tries = t.withdraw_engine().where(F.col("order_id").isNotNull()) \
        .select("id", "order_id", "amount", "status_id", "engine_id", "created_at", "finished_at").distinct() \
        .groupBy("order_id").agg(
            F.count(F.lit(1)).alias("attempts"), F.count_if(paid).alias("successes"),
            F.sum(F.when(paid, F.col("amount"))).alias("paid_amount"), F.count_distinct("engine_id").alias("engines"),
            F.min("created_at").alias("first_attempt_at"), F.min(F.when(paid, F.col("finished_at"))).alias("paid_at"),
            F.count_if(F.col("status_id") == settings.pending).alias("open"))
    known = t.withdraw().where(F.col("id").isNotNull()).select("id").distinct()
    outcome = F.when(F.col("attempts").isNull(), "unsent").when(F.col("successes") > 0, "paid") \
        .when(F.col("open") > 0, "pending").otherwise("failed")
    return known.join(tries, known["id"] == tries["order_id"], "full").select(
        F.coalesce("id", "order_id").alias("withdrawal_id"), F.col("id").isNotNull().alias("known"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("attempts", "successes")],
        F.coalesce("paid_amount", F.lit(0)).cast("decimal(28,2)").alias("paid_amount"),
        F.coalesce("engines", F.lit(0)).alias("engines"), "first_attempt_at", "paid_at", outcome.alias("outcome"))
