"""Read-only jobs: extracts, payer reports, summary views, checks and the
interpretation of requested runs. Each takes the session and the folder of
the source tables, and returns a DataFrame; none writes anything.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.config import DEFAULTS, INVOICE, PAYIN, PAYOUT, Settings
from paytally.functions import json_fields as J
from paytally.functions import periods
from paytally.functions.measures import cluster_label, money_2dp
from paytally.functions.time import given, local_midnight_utc, ntz, parse_day
from paytally.operators import audits, extracts, payers, summaries
from paytally.operators.joins import fits, small
from paytally.plans import build
from paytally.sources import payer_list as PL
from paytally.sources import stored
from paytally.sources.tables import PaymentTables


def _t(spark: SparkSession, base_dir: str) -> PaymentTables:
    return PaymentTables(spark, base_dir)


# ------------------------------------------------------------------ extracts
def extract_invoices(spark, base_dir, settings: Settings = DEFAULTS, first_day=None, last_day=None):
    return extracts.extract_invoices(_t(spark, base_dir), settings, first_day, last_day)


def extract_payouts(spark, base_dir, settings: Settings = DEFAULTS, first_day=None, last_day=None):
    return extracts.extract_payouts(_t(spark, base_dir), settings, first_day, last_day)


def extract_card_payins(spark, base_dir, settings: Settings = DEFAULTS, first_day=None, last_day=None):
    return extracts.extract_card_payins(_t(spark, base_dir), settings, first_day, last_day)


def extract_card_payouts(spark, base_dir, settings: Settings = DEFAULTS, first_day=None, last_day=None):
    return extracts.extract_card_payouts(_t(spark, base_dir), settings, first_day, last_day)


def invoice_bin_info(spark, base_dir, settings: Settings = DEFAULTS):
    """Card-issuer fields and card token of every distinct invoice id, with a
    flag for malformed payloads (the quarantine is ``json_ok = false``).

    Repeated ids are exact copies, so the few parsed fields are made distinct
    and the payloads themselves are never shuffled."""
    p = J.parse_payload("extra")
    return _t(spark, base_dir).invoice().select(
        "id", *J.bin_info(p), J.card_pan(p).alias("pan"), J.json_ok("extra").alias("json_ok")).distinct()


# ------------------------------------------------------------------ payers
def payer_order_counts(spark, base_dir, settings: Settings = DEFAULTS):
    return payers.payer_order_counts(_t(spark, base_dir), settings)


def payer_clusters(spark, base_dir, settings: Settings = DEFAULTS):
    return payers.payer_clusters(_t(spark, base_dir), settings)


def invoice_payer_clusters(spark, base_dir, settings: Settings = DEFAULTS, first_day=None, last_day=None):
    t = _t(spark, base_dir)
    facts = extracts.invoice_facts(t, settings, given(first_day, settings.window_start),
                                   given(last_day, settings.window_end), with_payer_ip=False)
    return payers.invoice_payer_clusters(facts, payers.payer_order_counts(t, settings), settings)


def payer_list_ingest(spark, base_dir, settings: Settings = DEFAULTS):
    return PL.ingest(_t(spark, base_dir).payer_list())


def payer_lookup(spark, base_dir, settings: Settings = DEFAULTS, payer_list: DataFrame | None = None):
    """Invoice counts strictly after the history start for the listed payers.

    A listed set within the broadcast bound filters the invoices map-side
    before counting; a larger one is joined to the per-payer counts instead,
    so a hot payer never lands in one task with all its raw rows."""
    t = _t(spark, base_dir)
    listed = PL.valid_payers(PL.ingest(payer_list if payer_list is not None else t.payer_list()))
    if fits(listed, settings.broadcast_max_rows):
        inv = t.invoice().join(F.broadcast(listed), "payer_id", "left_semi")
        return payers.payer_order_counts(t, settings, strictly_after=True, invoices=inv)
    counts = payers.payer_order_counts(t, settings, strictly_after=True)
    return counts.join(listed, "payer_id", "left_semi")


def window_distinct_payers(spark, base_dir, settings: Settings = DEFAULTS, first_day=None, last_day=None):
    f = extracts.invoice_facts(_t(spark, base_dir), settings, given(first_day, settings.window_start),
                               given(last_day, settings.window_end), with_payer_ip=False)
    return f.where(F.col("payer_id").isNotNull()).select("payer_id").distinct()


def payer_cluster_distribution(spark, base_dir, settings: Settings = DEFAULTS):
    pc = payers.payer_clusters(_t(spark, base_dir), settings)
    return pc.groupBy("cluster").agg(F.count(F.lit(1)).alias("payers"),
                                     F.sum("orders_count").alias("orders"))


def cluster_migration(spark, base_dir, settings: Settings = DEFAULTS,
                      cutoff: dt.date = dt.date(2025, 8, 1)):
    """Payers whose bucket counting history up to a past local midnight
    differs from the bucket counting the whole table.

    One scan: invoices are first reduced to one row per (payer, id) with its
    earliest creation time, spread evenly even for a hot payer; both counts
    then come from one aggregation per payer."""
    t = _t(spark, base_dir)
    start = ntz(payers.history_start_utc(settings))
    cut = ntz(local_midnight_utc(parse_day(cutoff), settings.report_zone))
    ids = (t.invoice().where((F.col("created_at") >= start) & F.col("payer_id").isNotNull())
           .groupBy("payer_id", "id").agg(F.min("created_at").alias("first_at")))
    c = ids.groupBy("payer_id").agg(F.count(F.lit(1)).alias("now"),
                                    F.count_if(F.col("first_at") < cut).alias("then"))
    j = c.select("payer_id",
                 F.coalesce(cluster_label("then"), F.lit(settings.missing)).alias("cluster_then"),
                 cluster_label("now").alias("cluster_now"))
    return j.where(~F.col("cluster_then").eqNullSafe(F.col("cluster_now")))


def load_audit(spark, base_dir, settings: Settings = DEFAULTS, first_day=None, last_day=None):
    t = _t(spark, base_dir)
    a, b = given(first_day, settings.window_start), given(last_day, settings.window_end)
    inv = payers.attach_history(extracts.invoice_facts(t, settings, a, b, with_payer_ip=False),
                                payers.payer_order_counts(t, settings), settings)
    i = inv.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("orders_count").isNull()).alias("rows_without_history"))
    p = extracts.payout_facts(t, settings, a, b).groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(None).cast("long").alias("rows_without_history"))
    return (i.select(F.lit(INVOICE).alias("order_type"), "*")
            .unionByName(p.select(F.lit(PAYOUT).alias("order_type"), "*")))


# ------------------------------------------------------------------ summaries
def payments_summary_all_slices(spark, base_dir, settings: Settings = DEFAULTS,
                                first_day=None, last_day=None):
    """All six payment-summary slices for a window, each widened to whole buckets."""
    a, b = parse_day(given(first_day, settings.window_start)), parse_day(given(last_day, settings.window_end))
    return build.summary_slices(_t(spark, base_dir), settings,
                                {s: (a, b) for s in build.ALL_SLICES})


def approx_invoice_user_count(spark, base_dir, settings: Settings = DEFAULTS,
                              first_day=None, last_day=None):
    """Daily invoice summary with an estimated distinct-payer count."""
    a, b = parse_day(given(first_day, settings.window_start)), parse_day(given(last_day, settings.window_end))
    return build.summary_slices(_t(spark, base_dir), settings, {("D", INVOICE): (a, b)},
                                user_count="approx")


def card_activity(spark, base_dir, settings: Settings = DEFAULTS, since: dt.datetime | None = None):
    """Distinct H2H invoices per card token and creation instant since a UTC
    start, busiest first; a NULL token is one group."""
    rows = card_activity_rows(_t(spark, base_dir), settings, given(since, settings.card_activity_start))
    return rows.orderBy(F.col("orders_count").desc(), F.col("created_at"), F.col("pan"))


def card_activity_rows(t: PaymentTables, settings: Settings, start: dt.datetime):
    """Unordered card activity counts of the invoices of ``t``."""
    inv = t.invoice().where(F.col("created_at") >= ntz(start))
    types = small(extracts.reported_order_types(t, settings), settings.broadcast_max_rows,
                  t.memo_key("invoice_order_type_list"))
    inv = inv.join(types, inv["order_type_id"] == types["id"], "left_semi")
    rows = inv.select("id", "created_at", J.card_pan(J.parse_payload("extra")).alias("pan"))
    return summaries.card_activity_counts(rows)


def approx_daily_distinct_cards(spark, base_dir, settings: Settings = DEFAULTS,
                                first_day=None, last_day=None):
    t = _t(spark, base_dir)
    a = given(first_day, settings.history_first_day)
    b = given(last_day, settings.history_last_day)
    parts = []
    for o in (PAYIN, PAYOUT):
        f, _, _ = build.card_facts(t, settings, o, a, b)
        parts.append(f.where(F.col("pan").isNotNull()).select(
            F.lit(o).alias("order_type"),
            F.to_date(F.col("created_at")).alias("date") if settings.card_zone == "UTC"
            else F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(settings.card_zone), F.col("created_at"))).alias("date"),
            "pan"))
    u = parts[0].unionByName(parts[1])
    return u.groupBy("order_type", "date").agg(
        summaries.estimated_distinct("pan", settings).cast("long").alias("distinct_cards"))


def engine_daily_success(spark, base_dir, settings: Settings = DEFAULTS, first_day=None, last_day=None):
    """Per local day and processor: H2H invoices, successes, success rate (4
    decimals, half to even) and mean seconds to close; a processor-health view
    of the same facts the payments summary reads."""
    t = _t(spark, base_dir)
    f = extracts.invoice_facts(t, settings, given(first_day, settings.window_start),
                               given(last_day, settings.window_end), with_payer_ip=False)
    ok = F.col("status_id").eqNullSafe(F.lit(settings.invoice_success))
    g = f.groupBy(F.col("processing_date").alias("date"), "engine_id", "engine").agg(
        F.count(F.lit(1)).alias("orders_count"), F.count_if(ok).alias("success_orders_count"),
        F.sum(F.col("close_us").cast("decimal(38,0)")).alias("_us"), F.count("close_us").alias("_n"))
    from paytally.functions.measures import mean_seconds_2dp, ratio_half_even
    return g.select("date", "engine_id", "engine", "orders_count", "success_orders_count",
                    ratio_half_even(F.col("success_orders_count") * 10000, F.col("orders_count"), 4).alias("success_rate"),
                    mean_seconds_2dp("_us", "_n").alias("avg_close_time"))


# ------------------------------------------------------------------ checks
def granularity_consistency_check(spark, base_dir, settings: Settings = DEFAULTS):
    """Totals of the additive measures per slice over the whole history; D, W
    and M of one order type must agree."""
    a, b = settings.history_first_day, settings.history_last_day
    rows = build.summary_slices(_t(spark, base_dir), settings,
                                {s: (a, b) for s in build.ALL_SLICES}, keep_exact=True)
    tot = rows.groupBy("order_type", "granularity").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("success_orders_count").alias("success_orders_count"),
        F.sum("amount_exact").alias("_a"), F.sum("success_amount_exact").alias("_s"),
        F.sum("reject_amount_exact").alias("_r"))
    w = Window.partitionBy("order_type")
    same = reduce(lambda x, y: x & y, [
        F.min(c).over(w) == F.max(c).over(w)
        for c in ("orders_count", "success_orders_count", "_a", "_s", "_r")])
    return tot.select("order_type", "granularity", "orders_count", "success_orders_count",
                      money_2dp("_a").alias("amount_sum"), money_2dp("_s").alias("success_amount_sum"),
                      money_2dp("_r").alias("reject_amount_sum"), same.alias("agree"))


def card_payments_reconcile(spark, base_dir, settings: Settings = DEFAULTS):
    """Per order type and currency: facts and money on the payments side
    against the card side, over the whole history span in UTC."""
    t = _t(spark, base_dir)
    a, b = settings.history_first_day, settings.history_last_day
    span = (local_midnight_utc(a, "UTC"), local_midnight_utc(b + dt.timedelta(days=1), "UTC"))
    pay = [extracts.invoice_facts(t, settings, a, b, utc_bounds=span, with_payer_ip=False).select(F.lit(PAYIN).alias("order_type"), "currency", "amount"),
           extracts.payout_facts(t, settings, a, b, utc_bounds=span).select(F.lit(PAYOUT).alias("order_type"), "currency", "amount")]
    pay_side = (reduce(DataFrame.unionByName, pay)
                .withColumn("currency", F.coalesce("currency", F.lit(settings.missing)))
                .groupBy("order_type", "currency")
                .agg(F.count(F.lit(1)).alias("payments_rows"), F.sum("amount").alias("_pa")))
    cards = []
    for o in (PAYIN, PAYOUT):
        f, _, _ = build.card_facts(t, settings, o, a, b)
        cards.append(f.where(F.col("pan").isNotNull()).select(F.lit(o).alias("order_type"), "currency", "amount"))
    card_side = (reduce(DataFrame.unionByName, cards).groupBy("order_type", "currency")
                 .agg(F.count(F.lit(1)).alias("card_rows"), F.sum("amount").alias("_ca")))
    j = pay_side.join(card_side, ["order_type", "currency"], "full")
    return j.select("order_type", "currency",
                    F.coalesce("payments_rows", F.lit(0)).alias("payments_rows"),
                    F.coalesce("card_rows", F.lit(0)).alias("card_rows"),
                    money_2dp("_pa").alias("payments_amount"), money_2dp("_ca").alias("card_amount"))


def orphan_reference_audit(spark, base_dir, settings: Settings = DEFAULTS):
    t = _t(spark, base_dir)
    shared = {"client_id": t.clients(), "engine_id": t.engines(), "currency_id": t.currencies()}
    return audits.orphan_ids(t.invoice(), "invoice", shared | {"order_type_id": t.order_types()}, settings) \
        .unionByName(audits.orphan_ids(t.withdraw_engine(), "withdraw_engine", shared | {"order_id": t.withdraw()}, settings))


# ------------------------------------------------------------------ stored tables
def high_water_marks(spark, base_dir, settings: Settings = DEFAULTS):
    t = _t(spark, base_dir)
    return stored.high_water_marks(t.payment_summary(), t.card_summary())


def summary_slice(spark, base_dir, settings: Settings = DEFAULTS, granularity: str = "D",
                  order_type: str = INVOICE, first_day=dt.date(2025, 7, 24),
                  last_day=dt.date(2025, 8, 24)):
    return stored.payment_slice(_t(spark, base_dir).payment_summary(), granularity, order_type,
                                parse_day(first_day), parse_day(last_day))


def card_summary_slice(spark, base_dir, settings: Settings = DEFAULTS, order_type: str = PAYIN,
                       first_day=dt.date(2025, 7, 24), last_day=dt.date(2025, 8, 24)):
    return stored.card_slice(_t(spark, base_dir).card_summary(), order_type,
                             parse_day(first_day), parse_day(last_day))


def payments_summary_duplicate_keys(spark, base_dir, settings: Settings = DEFAULTS):
    return audits.duplicate_keys(_t(spark, base_dir).payment_summary())


def stored_summary_validation(spark, base_dir, settings: Settings = DEFAULTS):
    t = _t(spark, base_dir)
    return audits.summary_violations(t.payment_summary(), t.card_summary())


# ------------------------------------------------------------------ requests
def repair_request_dates(spark, base_dir, settings: Settings = DEFAULTS):
    r = _t(spark, base_dir).load_requests()
    return r.select("request_id",
                    F.col("date_start").alias("date_start_raw"),
                    periods.repair_date("date_start").alias("date_start"),
                    F.col("date_end").alias("date_end_raw"),
                    periods.repair_date("date_end").alias("date_end"))


def request_period_bounds(spark, base_dir, settings: Settings = DEFAULTS):
    r = _t(spark, base_dir).load_requests()
    lo, hi = periods.period_bounds(periods.repair_date("date_start"), F.col("granularity"))
    return r.select("request_id", lo.alias("period_start"), hi.alias("period_end_exclusive"))


def request_upload_windows(spark, base_dir, settings: Settings = DEFAULTS):
    r = _t(spark, base_dir).load_requests()
    lo, hi = periods.upload_window_cols("as_of", "granularity", "job")
    return r.select("request_id", lo.alias("window_start"), hi.alias("window_end"))


def request_update_windows(spark, base_dir, settings: Settings = DEFAULTS):
    """Update window of each request from its slice's stored high-water mark."""
    t = _t(spark, base_dir)
    r = t.load_requests()
    pm = stored.payment_marks(t.payment_summary()).select(
        F.col("granularity").alias("_g"), F.col("order_type").alias("_o"), F.col("max_date").alias("_ph"))
    cm = stored.card_marks(t.card_summary()).select(
        F.col("order_type").alias("_co"), F.col("max_date").alias("_ch"))
    pm = small(pm, settings.broadcast_max_rows)
    cm = small(cm, settings.broadcast_max_rows)
    j = (r.join(pm, (r["job"] == F.lit("summary")) & (r["granularity"] == pm["_g"])
                & (r["order_type"] == pm["_o"]), "left")
          .join(cm, (r["job"] == F.lit("card")) & (r["order_type"] == cm["_co"]), "left"))
    h = F.when(F.col("job") == "summary", F.col("_ph")).when(F.col("job") == "card", F.col("_ch"))
    g = F.when(F.col("job") == "card", F.lit("D")).otherwise(F.col("granularity"))
    lo, hi = periods.update_window_cols(h, g)
    ok = h.isNotNull() & lo.isNotNull()
    return j.select("request_id", F.when(ok, h).alias("h"), F.when(ok, lo).alias("window_start"),
                    F.when(ok, hi).alias("window_end"))
