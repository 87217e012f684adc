"""Job defaults in one frozen object.

Every job takes a ``Settings`` so that a caller can change a rule (a client
allow-list, a history start, the reporting zone) without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Output labels of the two fact families.
INVOICE = "invoice"
PAYOUT = "payout"
PAYIN = "payin"

GRANULARITIES = ("D", "W", "M")


@dataclass(frozen=True)
class Settings:
    # Zone whose calendar defines payment-summary buckets and windows.
    report_zone: str = "Europe/Moscow"
    # Zone whose calendar defines card-summary days.
    card_zone: str = "UTC"
    # Order types reported on: name contains this text, any letter case.
    order_type_pattern: str = "h2h"
    # Merchants whose payout attempts are reported.
    payout_clients: tuple[int, ...] = (3960, 3949)
    # Status codes meaning success.
    invoice_success: int = 2
    payout_success: int = 4
    # Status code of a payment or payout that is still under way.
    pending: int = 1
    # Start of payer history, a local date in report_zone (inclusive).
    history_start: dt.date = dt.date(2025, 4, 1)
    # Card activity counts invoices created at or after this UTC instant.
    card_activity_start: dt.datetime = dt.datetime(2025, 8, 1)
    # Marker for an unknown dimension value.
    missing: str = "-"
    # Default reporting window (inclusive local days).
    window_start: dt.date = dt.date(2025, 8, 1)
    window_end: dt.date = dt.date(2025, 8, 31)
    # Whole history of the facts (inclusive days), for backfills and checks.
    history_first_day: dt.date = dt.date(2025, 3, 1)
    history_last_day: dt.date = dt.date(2025, 8, 31)
    # Default run day for card uploads and as-of date for catch-up runs.
    run_day: dt.date = dt.date(2025, 8, 31)
    # Largest lookup table that may be broadcast (rows); bigger ones shuffle.
    broadcast_max_rows: int = 1_000_000
    # Payers treated as hot keys when joining facts to payer history: the top
    # ``hot_payers`` by history count are broadcast and their facts salted.
    hot_payers: int = 1000
    # Payers below this history count are never salted.
    hot_payer_min_orders: int = 1000
    # Salt buckets for a hot payer's facts: one per rows_per_salt history rows,
    # at least salt_buckets and at most max_salt_buckets; also the spread of
    # NULL join keys.
    salt_buckets: int = 32
    rows_per_salt: int = 2_000_000
    max_salt_buckets: int = 4096
    # Size of the sketches behind estimated distinct counts: 2 ** sketch_bits
    # registers, a standard error of 0.7 % at 14.
    sketch_bits: int = 14

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULTS = Settings()
