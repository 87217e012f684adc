"""Command line: ``python -m paytally <command> [options]`` (or via spark-submit).

Commands
  payments-upload     replace a window of one payments slice
  payments-update     patch one payments slice from its high-water mark
  payments-full-load  daily and monthly slices of invoices and payouts, one write
  payments-backfill   all six slices over the whole history
  payments-catch-up   every whole bucket missing after each slice's mark
  payments-reconcile  replace each slice's update window
  payments-late-update  patch rows of any age whose payments finished after their bucket
  payments-requested  load the periods that the log of requested uploads calls for
  payments-restore    write the warehouse's copy of the summary as a new store
  cards-upload        replace one day of one card order type
  cards-update        patch the last month of one card order type
  cards-full-cycle    update then upload, payouts then payins
  cards-backfill      both card order types over the whole history
  cards-catch-up      every day missing after each card order type's mark
  init-store          turn an exported summary into a partitioned store
  report NAME         run a read-only report and write it as Parquet
  stream NAME         run a streaming job until the available files are done

Uploads, full loads, card cycles and catch-ups need their dates: either explicit
ones (--first and --last, or --day) or the day of the run (--as-of), from which
the period follows: that day, or the whole week or month before.

Only row counts are printed; card tokens never are.
"""

from __future__ import annotations

import argparse
import sys

from paytally import schemas
from paytally.config import DEFAULTS
from paytally.functions import periods
from paytally.functions.time import parse_day
from paytally.plans import cards, insights, payer_reports, payments, reports
from paytally.session import build_session
from paytally.sinks.payer_history import PayerHistory
from paytally.sinks.store import CARDS, PAYMENTS, SummaryStore
from paytally.sources.payer_list import read_payer_csv
from paytally.sources.tables import PaymentTables
from paytally.streaming import jobs as streams

REPORTS = {n: f for module in (reports, insights, payer_reports) for n, f in vars(module).items()
           if not n.startswith("_") and callable(f) and f.__module__ == module.__name__ and n not in ("card_activity_rows", "daily_payers", "payers_of_range")}
STREAMS = ["invoice_daily_summary_stream", "payout_daily_summary_stream", "card_summary_stream",
           "card_activity_stream", "payer_order_counts_stream", "invoice_stream_ingest"]


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="paytally", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command")
    p.add_argument("name", nargs="?", help="report or stream name")
    p.add_argument("--tables", required=True, help="folder of the source tables")
    p.add_argument("--store", help="folder of the summary store")
    p.add_argument("--out", help="output folder of a report")
    p.add_argument("--work", help="working folder of a stream (checkpoints, outputs)")
    p.add_argument("--granularity", choices=["D", "W", "M"])
    p.add_argument("--order-type")
    p.add_argument("--first")
    p.add_argument("--last")
    p.add_argument("--day")
    p.add_argument("--as-of", help="day of the run, as YYYY-MM-DD")
    p.add_argument("--payers", help="CSV file of payer ids for the report payer_lookup")
    p.add_argument("--payer-history", help="folder of the kept payer counts, for uploads and full loads")
    p.add_argument("--kind", choices=["payments", "cards"])
    p.add_argument("--source", help="Parquet export to load with init-store")
    p.add_argument("--master")
    return p


def _dates(parser: argparse.ArgumentParser, a: argparse.Namespace) -> None:
    """Fill in the period of a dated command from the day of the run; without any date, stop."""
    ranged = {"payments-upload": a.granularity, "payments-full-load": "M"}
    if a.command in ranged and (a.first is None or a.last is None):
        if a.as_of is None or a.first is not None or a.last is not None:
            parser.error(f"{a.command} needs --first and --last, or --as-of")
        a.first, a.last = periods.upload_window(parse_day(a.as_of), ranged[a.command])
    if a.command in ("cards-upload", "cards-full-cycle"):
        a.day = a.as_of if a.day is None else a.day
        if a.day is None:
            parser.error(f"{a.command} needs --day or --as-of")
    if a.command.endswith("catch-up") and a.as_of is None:
        parser.error(f"{a.command} needs --as-of")


def main(argv=None) -> int:
    parser = _parser()
    a = parser.parse_args(argv)
    _dates(parser, a)
    spark = build_session(a.master)
    t = PaymentTables(spark, a.tables)
    pay = SummaryStore(spark, a.store, PAYMENTS) if a.store else None
    card = SummaryStore(spark, a.store, CARDS) if a.store else None
    history = PayerHistory(spark, a.payer_history) if a.payer_history else None
    c = a.command
    if c == "payments-upload":
        out = payments.upload(t, pay, a.granularity, a.order_type, DEFAULTS, a.first, a.last, history)
    elif c == "payments-update":
        out = payments.update(t, pay, a.granularity, a.order_type)
    elif c == "payments-full-load":
        out = payments.full_load(t, pay, DEFAULTS, a.first, a.last, history)
    elif c == "payments-backfill":
        out = payments.backfill(t, pay, DEFAULTS, a.first, a.last)
    elif c == "payments-catch-up":
        out = payments.catch_up(t, pay, DEFAULTS, a.as_of)
    elif c == "payments-reconcile":
        out = payments.reconcile(t, pay)
    elif c == "payments-late-update":
        out = payments.late_update(t, pay)
    elif c == "payments-requested":
        out, refused = payments.requested_loads(t, pay)
        for r in refused.groupBy("reason").count().orderBy("reason").collect():
            print(f"not taken, {r['reason']}: {r['count']} requests")
    elif c == "payments-restore":
        store, aside = payments.restore(t.read("warehouse_payments"), a.store)
        out = store.read()
        print(f"set aside: {aside.count()} rows")
    elif c == "cards-upload":
        out = cards.upload(t, card, a.order_type, DEFAULTS, a.day)
    elif c == "cards-update":
        out = cards.update(t, card, a.order_type)
    elif c == "cards-full-cycle":
        out = cards.full_cycle(t, card, DEFAULTS, a.day)
    elif c == "cards-backfill":
        out = cards.backfill(t, card, DEFAULTS, a.first, a.last)
    elif c == "cards-catch-up":
        out = cards.catch_up(t, card, DEFAULTS, a.as_of)
    elif c == "init-store":
        layout = PAYMENTS if a.kind == "payments" else CARDS
        rows = schemas.conform(spark.read.parquet(a.source), layout.schema)
        out = SummaryStore.create(spark, rows, a.store, layout).read()
    elif c == "report":
        if a.name not in REPORTS:
            print(f"unknown report {a.name!r}; one of: {', '.join(sorted(REPORTS))}", file=sys.stderr)
            return 2
        options = {"payer_list": read_payer_csv(spark, a.payers)} if a.name == "payer_lookup" and a.payers else {}
        out = REPORTS[a.name](spark, a.tables, **options)
        out.write.parquet(a.out)
    elif c == "stream":
        if a.name not in STREAMS:
            print(f"unknown stream {a.name!r}; one of: {', '.join(STREAMS)}", file=sys.stderr)
            return 2
        out = getattr(streams, a.name)(spark, a.tables, DEFAULTS, a.work)
    else:
        print(f"unknown command {c!r}", file=sys.stderr)
        return 2
    print(f"{c}: {out.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
