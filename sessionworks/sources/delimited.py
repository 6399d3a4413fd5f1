"""Delivered CSV files held as lines: ``file_name, line_no, line``.

A delivered file is the ``line_no``-ordered join of its lines. Line 0 is the
header. A trailing carriage return is not data, and empty lines (also those
holding only a carriage return) are skipped. Fields are comma-separated; a
double-quoted field may hold commas and doubled quotes; an empty field is
NULL. Each line is parsed with Spark's CSV parser (``from_csv``) against a
declared schema, in parallel over all files and without gathering a file
into one task. A quoted field therefore cannot span lines; delivered files
quote only fields that hold commas. Files on storage are read with Spark's
CSV reader (:func:`read_csv_files`), which splits them across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_GENDER = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("gender", T.StringType())]
)

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}
BAD_FIELD = "_malformed"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each file: header dropped, trailing CR removed, empty lines skipped."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return (
        lines.filter(F.col("line_no") > 0)
        .select("file_name", "line_no", text.alias("text"))
        .filter(F.col("text") != "")
    )


def parse_lines(lines: DataFrame, schema: T.StructType = NAME_GENDER) -> DataFrame:
    """``file_name, line_no, <schema columns>, _malformed``.

    ``_malformed`` is true for a line whose field count differs from the
    schema; its parsed fields are not to be trusted.
    """
    ddl = f"{_ddl(schema)}, `{BAD_FIELD}` STRING"
    options = {**CSV_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_FIELD}
    parsed = data_lines(lines).select(
        "file_name", "line_no", F.from_csv(F.col("text"), ddl, options).alias("p")
    )
    return parsed.select(
        "file_name",
        "line_no",
        *[F.col(f"p.{f.name}").alias(f.name) for f in schema.fields],
        F.col(f"p.{BAD_FIELD}").isNotNull().alias(BAD_FIELD),
    )


def parse_lines_strict(lines: DataFrame, schema: T.StructType = NAME_GENDER) -> DataFrame:
    """``<schema columns>`` of each data line; evaluation fails on a line with a wrong field count."""
    options = {**CSV_OPTIONS, "mode": "FAILFAST"}
    parsed = data_lines(lines).select(F.from_csv(F.col("text"), _ddl(schema), options).alias("p"))
    return parsed.select(*[F.col(f"p.{f.name}").alias(f.name) for f in schema.fields])


def rejected_files(parsed: DataFrame) -> DataFrame:
    """``file_name, first_bad_line_no``: files holding a malformed line, with the first one."""
    return (
        parsed.filter(F.col(BAD_FIELD))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("first_bad_line_no"))
    )


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType = NAME_GENDER) -> DataFrame:
    """Delivered CSV files on storage, with a header line each, read against a declared schema.

    The same reading as for lines: quoted fields may hold commas, CRLF line
    ends and empty lines are handled, an empty field is NULL, and a line with
    a wrong field count fails the read (fail-fast mode; the failure surfaces
    when the rows are written, not on a bare ``count()``).
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
