"""Recompute summary slices from the facts.

A slice is one granularity (D, W, M) of one order type (invoice, payout) of
the payments summary, or one order type (payin, payout) of the card summary.
Several slices of one order type share one extract over the widest window: its
facts are added up by day once, and days, weeks and months are built from that.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.config import INVOICE, PAYIN, PAYOUT, Settings
from paytally.functions import periods
from paytally.functions.time import given, parse_day
from paytally.operators import extracts, payers, summaries
from paytally.sources.tables import PaymentTables

ALL_SLICES = tuple((g, o) for o in (INVOICE, PAYOUT) for g in ("D", "W", "M"))


def _days_between(col: str, first: dt.date, last: dt.date):
    return (F.col(col) >= F.lit(first)) & (F.col(col) <= F.lit(last))


def summary_slices(tables: PaymentTables, settings: Settings,
                   windows: dict[tuple[str, str], tuple[dt.date, dt.date]],
                   counts: DataFrame | None = None, keep_exact: bool = False,
                   user_count: str = "exact", late_only: bool = False) -> DataFrame | None:
    """Union of payment-summary slices, each over its own window of local days
    widened to whole buckets; with ``late_only``, the rows holding a payment that finished after its bucket. ``windows`` maps (granularity, order_type) to an
    inclusive (first_day, last_day). Returns None when ``windows`` is empty."""
    parts = []
    by_type: dict[str, dict] = {}
    for (g, o), (a, b) in windows.items():
        periods.check_granularity(g)
        if o not in (INVOICE, PAYOUT):
            raise ValueError(f"unknown order_type {o!r}")
        by_type.setdefault(o, {})[g] = periods.widen(parse_day(a), parse_day(b), g)
    for o, wins in by_type.items():
        lo = min(w[0] for w in wins.values())
        hi = max(w[1] for w in wins.values())
        rollup = late_only or len(wins) > 1 and user_count == "exact"
        if o == INVOICE:
            facts = extracts.invoice_facts(tables, settings, lo, hi, with_payer_ip=False, copies=rollup)
            hist = counts if counts is not None else payers.payer_order_counts(tables, settings)
            if rollup:  # repeated invoices are dropped where the join gathers them, so facts move once
                facts = payers.attach_history(facts.select(*summaries.FACT_COLUMNS), hist, settings,
                                              tasks=payers.tasks_for(tables.invoice()), copies=True)
            else:
                facts = payers.attach_history(facts, hist, settings)
        else:
            facts = extracts.payout_facts(tables, settings, lo, hi)
        if rollup:
            parts.append(summaries.payments_rollup(facts, o, wins, settings, keep_exact, late_only))
            continue
        for g, (a, b) in wins.items():
            f = facts if (a, b) == (lo, hi) else facts.where(_days_between("processing_date", a, b))
            parts.append(summaries.payments_summary(f, g, o, settings, keep_exact, user_count))
    if not parts:
        return None
    return reduce(DataFrame.unionByName, parts)


def summary_slice_rows(tables: PaymentTables, settings: Settings, granularity: str,
                       order_type: str, first_day=None, last_day=None,
                       counts: DataFrame | None = None) -> DataFrame:
    a = parse_day(given(first_day, settings.window_start))
    b = parse_day(given(last_day, settings.window_end))
    return summary_slices(tables, settings, {(granularity, order_type): (a, b)}, counts)


def card_facts(tables: PaymentTables, settings: Settings, order_type: str,
               first_day, last_day) -> tuple[DataFrame, int, str]:
    """Facts of one card order type, with its success code and counted column."""
    if order_type == PAYIN:
        f = extracts.extract_card_payins(tables, settings, first_day, last_day)
        return f, settings.invoice_success, "order_id"
    if order_type == PAYOUT:
        f = extracts.extract_card_payouts(tables, settings, first_day, last_day)
        return f, settings.payout_success, "order_id"
    raise ValueError(f"unknown card order_type {order_type!r}; expected 'payin' or 'payout'")


def card_slice_rows(tables: PaymentTables, settings: Settings, order_type: str,
                    first_day, last_day) -> DataFrame:
    """Card-summary rows of one order type for every card-zone day of the range."""
    f, ok, counted = card_facts(tables, settings, order_type,
                                parse_day(first_day), parse_day(last_day))
    return summaries.card_summary(f, order_type, ok, counted, settings)
