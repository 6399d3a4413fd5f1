"""Rows found in only one of two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(old: DataFrame, new: DataFrame, side_col: str = "side") -> DataFrame:
    """Distinct rows present in exactly one input, tagged ``'old'`` or ``'new'``.

    Rows compare on all columns with NULL equal to NULL (set semantics, like
    ``EXCEPT DISTINCT``). Both inputs are tagged, unioned and grouped once on
    all columns, which is one shuffle instead of two anti-joins, and repeated
    rows collapse before the shuffle.
    """
    columns = old.columns
    tagged = old.select(*columns, F.lit(1).alias("_in_old"), F.lit(0).alias("_in_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_in_old"), F.lit(1).alias("_in_new"))
    )
    seen = tagged.groupBy(*columns).agg(
        F.max("_in_old").alias("_in_old"), F.max("_in_new").alias("_in_new")
    )
    return seen.filter(F.col("_in_old") != F.col("_in_new")).select(
        F.when(F.col("_in_old") == 1, F.lit("old")).otherwise(F.lit("new")).alias(side_col),
        *columns,
    )
