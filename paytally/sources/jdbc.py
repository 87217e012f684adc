"""Reading the operational database over JDBC.

Filters are bound as Column predicates, which Spark pushes into the SQL it
sends; a numeric id range splits the read into parallel partitions so a large
fact table is not pulled through one connection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paytally import schemas
from paytally.functions.time import created_between


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 1) -> DataFrame:
    """A source table over JDBC, cast to its fixed schema.

    With ``partition_column`` and bounds, ``partitions`` parallel range queries
    read it; the credentials come from ``properties`` (user, password, driver).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    name = table.split(".")[-1]
    schema = schemas.SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_facts(spark: SparkSession, url: str, table: str, properties: dict,
               lo: dt.datetime, hi: dt.datetime, partitions: int = 8,
               id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Fact rows created in [lo, hi) UTC; the time filter is bound, not
    formatted into SQL text, and reaches the database as a pushed filter."""
    kwargs = {}
    if id_bounds:
        kwargs = dict(partition_column="id", lower=id_bounds[0], upper=id_bounds[1],
                      partitions=partitions)
    return read_table(spark, url, table, properties, **kwargs).where(created_between("created_at", lo, hi))
