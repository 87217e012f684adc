"""Linked payers and estimated payers against plain counting over the tables."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from paytally.operators.joins import materialize
from paytally.plans import payer_reports
from paytally.sources.tables import PaymentTables

from tests.builders import invoice_row, write_folder
from tests.compare import duck


def _groups(pairs, most):
    """The smallest payer reachable over cards with up to ``most`` payers, for each payer."""
    cards, group = defaultdict(set), {p: p for p, _ in pairs}
    for payer, card in pairs:
        if card is not None:
            cards[card].add(payer)
    links = [c for c in cards.values() if len(c) <= most]
    while True:
        before = dict(group)
        for payers in links:
            least = min(group[p] for p in payers)
            group |= {p: least for p in payers}
        if group == before:
            return group


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_linked_payers_of_the_tables(spark, root, scale):
    pairs = duck(f"{root}/{scale}").sql("""SELECT DISTINCT payer_id, CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.cardDetails.pan') END
                                           FROM invoice WHERE payer_id IS NOT NULL""").fetchall()
    want = _groups(pairs, 5)
    got = payer_reports.linked_payers(spark, f"{root}/{scale}").collect()
    assert {r["payer_id"]: r["group_id"] for r in got} == want and len(got) == len(want)
    assert all(r["group_size"] == list(want.values()).count(r["group_id"]) for r in got)


def test_long_chains_and_shared_cards(spark):
    """Payer k shares a made-up card with payer k + 1; six others share one that links nobody."""
    used = [(k, f"CARD-{k + d}") for k in range(100, 140) for d in (0, 1)] + [(k, "CARD-TEST") for k in range(1, 7)]
    rows = [invoice_row(i, payer, "2025-08-04 09:00:00", 1, 2, 1, 4, extra=json.dumps({"cardDetails": {"pan": card}}))
            for i, (payer, card) in enumerate(used)]
    got = payer_reports.linked_payers(spark, write_folder(spark, invoices=rows))
    assert {(r["group_id"], r["group_size"]) for r in got.collect()} == {(100, 40)} | {(k, 1) for k in range(1, 7)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimated_payers_are_within_five_percent(spark, root, scale):
    facts = duck(f"{root}/{scale}").sql("""SELECT DISTINCT id, client_id, payer_id, CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day FROM invoice
        WHERE payer_id IS NOT NULL AND order_type_id IN (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%')""").fetchall()
    orders, payers = defaultdict(int), defaultdict(set)
    for _, client, payer, day in facts:
        for c in (client, None):
            orders[c, day] += 1
            payers[c, day].add(payer)
    got = payer_reports.active_payers(spark, f"{root}/{scale}").collect()
    assert {(r["client_id"], r["day"]): r["orders_count"] for r in got} == orders and len(got) == len(orders)
    for r in got:
        for n in (1, 7, 30):
            exact = len(set().union(*(payers.get((r["client_id"], r["day"] - dt.timedelta(days=k)), set()) for k in range(n))))
            assert abs(r[f"payers_{n}d"] - exact) <= 0.05 * exact
    days = materialize(payer_reports.daily_payers(PaymentTables(spark, f"{root}/{scale}")))
    first, last = dt.date(2025, 6, 10), dt.date(2025, 8, 2)
    exact = len(set().union(*(p for (c, d), p in payers.items() if c is None and first <= d <= last)))
    everyone = payer_reports.payers_of_range(days, first, last).where("client_id is null").first()
    assert abs(everyone["payers"] - exact) <= 0.05 * exact
