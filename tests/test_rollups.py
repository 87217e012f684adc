"""Summaries of several granularities or dimensions: exact payers, and few rows moved to count them."""

import datetime as dt

import pytest

from paytally.config import DEFAULTS, INVOICE
from paytally.plans import build, insights
from paytally.sources.tables import PaymentTables

from tests.builders import invoice_row, write_folder

PAYERS = 400
SPAN = (dt.date(2025, 7, 1), dt.date(2025, 8, 31))


def _rows_shuffled(df) -> int:
    """Rows that all shuffles of the query wrote."""
    df._jdf.collectToPython()
    total, nodes, seen = 0, [df._jdf.queryExecution().executedPlan()], set()
    while nodes:
        node = nodes.pop()
        if node.id() in seen:
            continue
        seen.add(node.id())
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif name != "ReusedExchangeExec":
            if name == "ShuffleExchangeExec":
                total += node.metrics().apply("shuffleRecordsWritten").value()
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
    return total


@pytest.fixture(scope="module")
def one_payment_each(spark):
    """Payments of as many payers, each of which finished months later."""
    return write_folder(spark, invoices=[invoice_row(i, i, "2025-07-15 09:00:00", 90 * 86_400, 2, 5, 1) for i in range(PAYERS)])


def test_breakdown_moves_no_row_for_each_dimension(spark, one_payment_each):
    totals = insights.payments_breakdown(spark, one_payment_each)
    assert _rows_shuffled(totals) < 6 * PAYERS
    assert {(r["orders_count"], r["user_count"]) for r in totals.collect()} == {(PAYERS, PAYERS)}


@pytest.mark.parametrize("late_only", [False, True])
def test_slices_move_no_row_for_each_granularity(spark, one_payment_each, late_only):
    rows = build.summary_slices(PaymentTables(spark, one_payment_each), DEFAULTS, {(g, INVOICE): SPAN for g in "DWM"}, late_only=late_only)
    assert _rows_shuffled(rows) < 4.5 * PAYERS
    assert sorted((r["granularity"], r["orders_count"], r["user_count"]) for r in rows.collect()) == [(g, PAYERS, PAYERS) for g in "DMW"]


def test_payers_count_once_in_weeks_of_two_months(spark):
    # Payer 1 is spread over several tasks; the week from 28 July ends in August.
    days = ["2025-07-28", "2025-07-31", "2025-08-01", "2025-08-03", "2025-08-04"]
    rows = [invoice_row(100 * d + i, (1, 1, 1, 2, 3 + d, None)[i % 6], f"{day} 09:00:00", 60, 2 + i % 2, i, 1)
            for d, day in enumerate(days) for i in range(24)]
    tables = PaymentTables(spark, write_folder(spark, invoices=rows))
    settings = DEFAULTS.with_(hot_payer_min_orders=10, salt_buckets=4)
    together = build.summary_slices(tables, settings, {(g, INVOICE): SPAN for g in "DWM"}, keep_exact=True)
    alone = [build.summary_slices(tables, settings, {(g, INVOICE): SPAN}, keep_exact=True) for g in "DWM"]
    assert sorted(map(repr, together.collect())) == sorted(repr(r) for df in alone for r in df.collect())
