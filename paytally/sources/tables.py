"""Fixed-schema readers of the source and summary tables.

Tables are Parquet folders or files named after the table under one base
folder. Each read applies the table's fixed schema, so a file whose types
drift fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally import schemas


class PaymentTables:
    """The tables of one payment system, found under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, suffix: str = ".parquet"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.suffix = suffix
        self._overrides: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        schema = schemas.SOURCE_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def memo_key(self, name: str) -> tuple | None:
        """Identity of a table for remembering its size class; None for a
        table served from a DataFrame (a stream or a landed copy)."""
        return None if name in self._overrides else ("table", self.path(name))

    def with_table(self, name: str, df: DataFrame) -> "PaymentTables":
        """A copy that serves ``df`` for ``name`` (a stream or a staged table)."""
        other = PaymentTables(self.spark, self.base_dir, self.suffix)
        other._overrides = dict(self._overrides)
        other._overrides[name] = df
        return other

    def invoice(self) -> DataFrame:
        return self.read("invoice")

    def withdraw_engine(self) -> DataFrame:
        return self.read("withdraw_engine")

    def withdraw(self) -> DataFrame:
        return self.read("withdraw")

    def order_types(self) -> DataFrame:
        return self.read("invoice_order_type_list")

    def currencies(self) -> DataFrame:
        return self.read("currency_list")

    def clients(self) -> DataFrame:
        return self.read("client")

    def engines(self) -> DataFrame:
        return self.read("engine")

    def payer_list(self) -> DataFrame:
        return self.read("payer_list")

    def payment_summary(self) -> DataFrame:
        return self.read("payment_summary")

    def card_summary(self) -> DataFrame:
        return self.read("card_summary")

    def load_requests(self) -> DataFrame:
        return self.read("load_requests")
