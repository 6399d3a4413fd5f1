"""Input and output checks for load jobs: empty tables, repeated keys, NULLs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_rows(totals: DataFrame, table_name: str, checks: list[tuple[str, Column]]) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("check_name"), value.cast("long").alias("violations"))
                for name, value in checks
            ]
        )
    )
    return totals.select(rows.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.check_name", "c.violations"
    )


def validate_table(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row per check: ``table_name, check_name, violations``.

    * ``empty``: 1 when the table has no rows, else 0.
    * ``duplicate_key``: distinct non-null key values that occur in more than one row.
    * ``null_<column>``: NULL values in that column, for every column.

    Row and NULL counts are one global aggregate (a single scan, no shuffle).
    The key check shuffles only the key columns, after each task has counted
    its own keys, so a hot key costs one row per task. The two small results
    are unioned as rows.
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in df.columns],
    )
    counted = _as_rows(
        totals,
        table_name,
        [("empty", F.when(F.col("_rows") == 0, F.lit(1)).otherwise(F.lit(0)))]
        + [(f"null_{c}", F.col(f"_null_{c}")) for c in df.columns],
    )
    key_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    repeated = (
        df.select(*keys)
        .filter(key_present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("_dup"))
    )
    duplicates = _as_rows(repeated, table_name, [("duplicate_key", F.col("_dup"))])
    return counted.unionByName(duplicates)
