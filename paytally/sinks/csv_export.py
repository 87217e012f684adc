"""CSV exports of the stored summaries, for checks by hand.

Files carry a header; dates are written as yyyy-MM-dd; a NaN average becomes
an empty field; text keeps its surrounding white space. The export is read
back with the stored schema, so callers see exactly what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paytally.functions.measures import nan_to_null

_CSV = {"header": "true", "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "escape": '"'}
#: Stands for a quoted empty field while reading; a field without quotes is NULL.
_EMPTY = "\x01"


def export(spark: SparkSession, rows: DataFrame, schema: T.StructType, out_dir: str) -> DataFrame:
    """Write ``rows`` as CSV into ``out_dir`` (replacing it) and read them back."""
    out = rows.select(*schema.names).withColumn("avg_close_time", nan_to_null("avg_close_time"))
    out.write.mode("overwrite").options(**_CSV).csv(out_dir)
    found = spark.read.schema(schema).options(**_CSV, multiLine="true", emptyValue=_EMPTY).csv(out_dir)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return found.replace(_EMPTY, "", texts)
