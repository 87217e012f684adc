"""A note of the overwrite under way, so that a crash cannot lose a table's rows.

Overwriting partition folders removes the old files before the new ones are in
place. The new rows are therefore saved first, and a note beside the table names
them until the overwrite is complete. The next writer finds the note and repeats
the overwrite, which gives the same table however far the first attempt came.
A table has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_NOTE = "rows string, emptied array<string>"


def _note(spark: SparkSession, table: str, notes: list[tuple]) -> None:
    spark.createDataFrame(notes, _NOTE).coalesce(1).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").parquet(f"{table}.pending")


def begin(spark: SparkSession, table: str, rows: str, emptied: list[str] = ()) -> None:
    """``rows``: folder of the saved new rows; ``emptied``: partition folders that get none."""
    _note(spark, table, [(rows, list(emptied))])


def finish(spark: SparkSession, table: str) -> None:
    _note(spark, table, [])


def unfinished(spark: SparkSession, table: str) -> tuple[str, list[str]] | None:
    """What ``begin`` noted for an overwrite that never finished."""
    try:
        notes: DataFrame = spark.read.schema(_NOTE).parquet(f"{table}.pending")
        row = notes.first()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise
    return (row["rows"], row["emptied"]) if row else None
