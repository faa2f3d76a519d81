"""File exports of the processed rows and reports of the local export job.

CSV is written with a header and read back with the declared schema.  Quotes
escape quotes, quoted fields may span lines, surrounding spaces are kept,
and NULL is written as an empty field while the empty string is written as
"" so the two stay apart on the way back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nanValue": "NaN",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the CSV data set at ``path`` with ``df`` (header, no index).

    ``single_file`` writes one file; use it only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On read, an unquoted empty field is NULL and a quoted one ("") is the empty
# string; the NULL marker below never occurs in data, so "" is not mistaken
# for it.
_READ_NULL_MARKER = "\u0000NULL\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("emptyValue", "").option("nullValue", _READ_NULL_MARKER)
            .schema(schema).csv(path))


def export_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet data set at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
