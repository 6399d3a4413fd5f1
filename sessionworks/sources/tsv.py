"""Lossless tab-separated staging.

Spark's CSV defaults lose data on a round trip: an empty string comes back
as NULL, outer spaces are trimmed on write and timestamps keep only
milliseconds, and a carriage return inside a value is turned into a newline
unless the line separator is fixed. Staging therefore writes and reads with the same explicit
options: NULL is ``\\N``, an empty string is written as ``""``, values are never
trimmed, timestamps keep microseconds, and reads accept quoted newlines.
Backslashes in strings are doubled, so that the text ``\\N`` is not taken for
NULL. Tabs, newlines, quotes and any Unicode text survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "lineSep": "\n",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def export_tsv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a directory of tab-separated part files at ``path`` (must not exist)."""
    _strings_replaced(df, "\\", "\\\\").write.mode("errorifexists").options(**TSV_OPTIONS).csv(path)
    return path


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged TSV with a declared schema; a malformed row fails the read."""
    staged = (
        spark.read.schema(schema)
        .options(**TSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _strings_replaced(staged, "\\\\", "\\")


def _strings_replaced(df: DataFrame, old: str, new: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.replace(df[c], F.lit(old), F.lit(new)) for c in texts})
