"""Publishing summary rows to a relational warehouse over JDBC.

Spark's JDBC writer appends or overwrites whole tables; it cannot delete or
update by key. So the warehouse copy is kept in step through a staging table:
the rows of the buckets that changed are appended to ``<table>_staging``,
and the caller's warehouse applies them with one set-based statement (delete
the staged buckets, insert the staged rows) in a single transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage_rows(rows: DataFrame, url: str, table: str, properties: dict,
               batch_size: int = 10_000) -> None:
    """Replace the staging table with ``rows``, written in parallel batches."""
    writer = (rows.write.format("jdbc").option("url", url)
              .option("dbtable", f"{table}_staging").option("batchsize", batch_size)
              .option("truncate", "true").mode("overwrite"))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
