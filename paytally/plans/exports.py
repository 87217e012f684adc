"""Exports of the stored summaries to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally import schemas
from paytally.config import DEFAULTS, Settings
from paytally.session import work_path
from paytally.sinks import csv_export
from paytally.sources.tables import PaymentTables


def payments_summary_csv_export(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                                out_dir: str | None = None) -> DataFrame:
    """Export the stored payments summary; without ``out_dir`` the files go to
    a fresh folder under the shared checkpoint folder."""
    rows = PaymentTables(spark, base_dir).payment_summary()
    return csv_export.export(spark, rows, schemas.PAYMENT_SUMMARY,
                             out_dir or work_path(spark, "export-payment-summary"))


def card_summary_csv_export(spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS,
                            out_dir: str | None = None, confirm: bool = False) -> DataFrame:
    """Export the stored card summary. It holds card tokens, so it runs only
    with ``confirm=True``."""
    if not confirm:
        raise PermissionError("the card summary export holds card tokens; pass confirm=True")
    rows = PaymentTables(spark, base_dir).card_summary()
    return csv_export.export(spark, rows, schemas.CARD_SUMMARY,
                             out_dir or work_path(spark, "export-card-summary"))


def card_summary_csv_export_confirmed(spark: SparkSession, base_dir: str,
                                      settings: Settings = DEFAULTS) -> DataFrame:
    """The card export, explicitly requested."""
    return card_summary_csv_export(spark, base_dir, settings, confirm=True)
