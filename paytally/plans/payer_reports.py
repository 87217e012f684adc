"""Who pays, how often it takes several tries, and which processor to try first.

Each takes the session and the folder of the source tables and covers all dates.
Copies of a fact (rows equal in id) count once. Card tokens only link rows; no
report returns or logs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.config import DEFAULTS, Settings
from paytally.functions import json_fields as J
from paytally.functions.time import to_zone
from paytally.operators import extracts, payers
from paytally.operators.components import components
from paytally.operators.joins import materialize
from paytally.operators.ordered import with_latest
from paytally.plans.insights import EVER
from paytally.sources.tables import PaymentTables

#: z of the 95 % interval in ``processor_routing``.
_Z = 1.96


def _reported(t: PaymentTables, settings: Settings, *columns: str) -> DataFrame:
    """Distinct H2H invoices of known payers."""
    return extracts.h2h_invoices(t, settings, *EVER).where(F.col("payer_id").isNotNull()).select("id", *columns).distinct()


def _card(column: str) -> Column:
    """A card token without its white space; NULL if nothing is left."""
    return F.nullif(F.translate(column, " \t\n\r\x0b\f", ""), F.lit(""))


def payout_payers(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each payout attempt with the payer who last paid in from the card that it goes to.

    Only payins up to the attempt's own instant count, so later ones never change the answer."""
    t = PaymentTables(spark, base_dir)
    attempts = t.withdraw_engine().where(F.col("client_id").isin(list(settings.payout_clients))) \
        .select(F.col("id").alias("attempt_id"), "order_id", "created_at").distinct()
    cards = t.withdraw().select(F.col("id").alias("order_id"), _card("recipient").alias("card")).where("card is not null")
    attempts = materialize(attempts.join(cards, "order_id", "left"))
    payins = t.invoice().where(F.col("payer_id").isNotNull()) \
        .select("id", "payer_id", "created_at", J.card_pan(J.parse_payload("extra")).alias("pan")) \
        .select("created_at", _card("pan").alias("card"), F.struct("id", "payer_id").alias("payin")).where("card is not null").distinct()
    none = F.lit(None)
    both = materialize(
        payins.select("card", "created_at", F.lit(0).alias("side"), F.col("payin.id").alias("id"), "payin", none.cast("long").alias("order_id"))
        .union(attempts.where("card is not null").select(
            "card", "created_at", F.lit(1), "attempt_id", none.cast("struct<id:bigint,payer_id:bigint>"), "order_id")))
    found = with_latest(both, "latest", F.col("payin"), ["card"], "created_at", ("side", "id")).where("side = 1") \
        .select(F.col("id").alias("attempt_id"), "order_id", F.col("latest.id").alias("payin_id"), F.col("latest.payer_id").alias("payer_id"))
    rows = found.union(attempts.where("card is null").select("attempt_id", "order_id", none.cast("long"), none.cast("long")))
    return payers.attach_history(rows, materialize(payers.payer_order_counts(t, settings)), settings, "attempt_id") \
        .select("attempt_id", "order_id", "payin_id", "payer_id", "cluster")


def payer_purchases(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS, pause_minutes: int = 60) -> DataFrame:
    """Payments of a payer at a merchant folded into purchases: the tries until one succeeds.

    A purchase also ends when no further try comes within ``pause_minutes``."""
    facts = materialize(_reported(PaymentTables(spark, base_dir), settings, "payer_id", "client_id", "created_at", "status_id", "engine_id", "amount")
                        .withColumn("paid", F.col("status_id").eqNullSafe(F.lit(settings.invoice_success))))
    keys, order = ["payer_id", "client_id"], ("created_at", ("id",))
    last = with_latest(facts, "last", F.struct("created_at", "paid"), keys, *order, before=True)
    pause = F.timestamp_diff("MICROSECOND", F.col("last.created_at"), F.col("created_at")) > pause_minutes * 60_000_000
    first = F.col("last").isNull() | F.col("last.paid") | pause
    tries = with_latest(materialize(last.withColumn("starts", first).drop("last")), "purchase_id", F.when(F.col("starts"), F.col("id")), keys, *order)
    at = F.struct("created_at", "id")
    return tries.groupBy("purchase_id", *keys).agg(
        F.min("created_at").alias("started_at"), F.count(F.lit(1)).alias("attempts"), F.count_distinct("engine_id").alias("engines"),
        F.min_by("engine_id", at).alias("first_engine_id"), F.max_by("engine_id", at).alias("last_engine_id"),
        F.max_by("paid", at).alias("paid"), F.max_by("amount", at).alias("amount")) \
        .select("purchase_id", *keys, "started_at", "attempts", "engines", "first_engine_id", "last_engine_id", "paid",
                F.when(F.col("paid"), F.col("amount")).alias("paid_amount"))


def processor_routing(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The processors of each currency, payment system and bank, most reliable first.

    They rank by the lower end of the 95 % interval of their success rate, so a few lucky payments
    don't put one ahead of a processor that has proved itself."""
    keys = ["currency", "payment_system", "bank_name"]
    facts = extracts.invoice_facts(PaymentTables(spark, base_dir), settings, None, None, utc_bounds=EVER, with_payer_ip=False)
    counts = facts.where(F.col("engine_id").isNotNull()) \
        .groupBy(*[F.coalesce(k, F.lit(settings.missing)).alias(k) for k in keys], F.col("engine_id").cast("long").alias("engine_id")) \
        .agg(F.count(F.lit(1)).alias("orders_count"), F.count_if(F.col("status_id") == settings.invoice_success).alias("success_orders_count"))
    n, z2 = F.col("orders_count"), _Z * _Z
    p = F.col("success_orders_count") / n
    low = (p + z2 / (2 * n) - _Z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    rows = counts.withColumn("score", F.when(F.col("success_orders_count") > 0, F.round(low, 6)).otherwise(F.lit(0.0)))
    return rows.withColumn("position", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "engine_id")))


def daily_payers(tables: PaymentTables, settings: Settings = DEFAULTS) -> DataFrame:
    """Per merchant and day, its orders and a sketch of its payers: ``client_id``, ``day``, ``orders_count``, ``payers``.

    Sketches of any days and merchants can be merged, so a stored copy answers every range."""
    day = F.to_date(to_zone("created_at", settings.report_zone))
    return _reported(tables, settings, "client_id", "payer_id", day.alias("day")).groupBy("client_id", "day") \
        .agg(F.count(F.lit(1)).alias("orders_count"), F.hll_sketch_agg("payer_id", F.lit(settings.sketch_bits)).alias("payers"))


def payers_of_range(days: DataFrame, first, last) -> DataFrame:
    """Estimated distinct payers of each merchant, and of all (``client_id`` NULL), from ``first`` to ``last``."""
    inside = days.where(F.col("day").between(F.lit(first), F.lit(last)))
    everyone = inside.withColumn("client_id", F.lit(None).cast("long"))
    return inside.union(everyone).groupBy("client_id").agg(F.hll_sketch_estimate(F.hll_union_agg("payers")).cast("double").alias("payers"))


def active_payers(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimated distinct payers of every merchant and day, and of the week and the 30 days that end with it.

    The rows without a merchant cover all of them. All figures come from the stored daily sketches."""
    days = materialize(daily_payers(PaymentTables(spark, base_dir), settings))
    everyone = days.groupBy("day").agg(F.sum("orders_count").alias("orders_count"), F.hll_union_agg("payers").alias("payers")) \
        .select(F.lit(None).cast("long").alias("client_id"), "day", "orders_count", "payers")
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))

    def over(length: int) -> Column:
        span = Window.partitionBy("client_id").orderBy(number).rangeBetween(1 - length, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("payers").over(span)).cast("double").alias(f"payers_{length}d")
    return days.union(everyone).select("client_id", "day", "orders_count", over(1), over(7), over(30))


def linked_payers(spark: SparkSession, base_dir: str, most_payers: int = 5) -> DataFrame:
    """Payers in groups that share cards, directly or through others.

    A card that more than ``most_payers`` have used is a test or shared card and links nobody."""
    used = materialize(PaymentTables(spark, base_dir).invoice().where(F.col("payer_id").isNotNull())
                       .select("payer_id", J.card_pan(J.parse_payload("extra")).alias("card")).distinct())
    owners = used.where("card is not null").groupBy("card").agg(F.count(F.lit(1)).alias("n"), F.min("payer_id").alias("owner")) \
        .where(F.col("n").between(2, most_payers)).select("card", "owner")
    links = used.join(owners, "card").where("payer_id <> owner").select(F.col("payer_id").alias("a"), F.col("owner").alias("b")).distinct()
    rows = used.select("payer_id").distinct().join(components(materialize(links)).withColumnRenamed("node", "payer_id"), "payer_id", "left") \
        .select("payer_id", F.coalesce("component", "payer_id").alias("group_id"))
    rows = materialize(rows)
    return rows.join(rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("payer_id", "group_id", "group_size")
