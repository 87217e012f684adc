"""Small source folders built by the tests themselves.

Every value here is made up for the tests: card tokens are placeholders,
never real card numbers.
"""

import datetime as dt
import json
import tempfile
from decimal import Decimal

from paytally import schemas

PAYLOAD = json.dumps({"binInfo": {"bankName": "BANK_0", "paymentSystem": "PS_0", "country": "C_0"},
                      "cardDetails": {"pan": "CARD-0"}})


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def invoice_row(id, payer_id, created, finish_after_s, status, amount, order_type,
                extra=PAYLOAD, client=3960, currency=0, engine=0):
    c = ts(created)
    f = None if finish_after_s is None else c + dt.timedelta(seconds=finish_after_s)
    a = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    return (id, a, payer_id, "192.0.2.1", c, f, client, status, engine, currency, order_type, extra)


def payout_row(id, order_id, created, finish_after_s, status, amount, client=3960, currency=0,
               engine=0, extra=PAYLOAD):
    c = ts(created)
    f = None if finish_after_s is None else c + dt.timedelta(seconds=finish_after_s)
    a = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    return (id, order_id, a, c, f, client, status, engine, currency, extra)


def write_folder(spark, invoices=(), payouts=(), withdraws=(), payer_list=(),
                 payment_summary=(), card_summary=(), folder=None):
    folder = folder or tempfile.mkdtemp(prefix="run-")
    tables = {
        "invoice": list(invoices),
        "withdraw_engine": list(payouts),
        "withdraw": list(withdraws),
        "invoice_order_type_list": [(1, "H2H"), (2, "card_h2h"), (3, "H2H_P2P"), (4, "redirect"),
                                    (5, "Н2Н_legacy"), (6, None)],
        "currency_list": [(0, "RUB"), (1, "EUR")],
        "client": [(3960, "client_a"), (3949, "client_b"), (4000, "client_c")],
        "engine": [(0, "engine_0"), (1, "engine_1")],
        "payer_list": [(p,) for p in payer_list],
        "payment_summary": list(payment_summary),
        "card_summary": list(card_summary),
        "load_requests": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


# The worked example: seven invoices around 4 August 2025.
GOLDEN_INVOICES = [
    invoice_row(1, 10, "2025-08-04 09:00:00", 30, 2, 100.00, 1),
    invoice_row(2, 10, "2025-08-04 10:00:00", 45.5, 3, 50.00, 2),
    invoice_row(3, 10, "2025-08-04 11:00:00", None, None, 25.00, 1),
    invoice_row(4, 20, "2025-08-03 21:30:00", 10, 2, 10.00, 1),
    invoice_row(5, 20, "2025-05-01 12:00:00", 10, 3, 5.00, 4),
    invoice_row(6, 20, "2025-03-31 12:00:00", 10, 2, 5.00, 1),
    invoice_row(7, None, "2025-08-04 12:00:00", None, 1, None, 1, extra="{}"),
]
