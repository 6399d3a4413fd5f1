"""Latest version per key.

A feed that re-sends rows and later corrects them keeps several versions of
one key. ``latest_per_key`` keeps the greatest row per key under a total
order. It is an aggregate (``max`` of a struct), not a window: each task keeps
only its best row per key before the shuffle, so a key that holds a third of
all rows still sends one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked_row(columns: Sequence[str], order: Sequence[str]) -> Column:
    """Struct of the ``order`` columns followed by the whole row (field ``row``).

    ``max`` of it picks the row greatest in ``order``, then in all columns,
    with NULL lowest.
    """
    return F.struct(
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in columns]).alias("row"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``, then in all columns.

    Nulls compare lowest. Ties left after ``order`` go to the row greatest in
    column order, so the pick is deterministic and a recomputed task after an
    executor loss gives the same row.
    """
    columns = df.columns
    best = df.groupBy(*keys).agg(F.max(ranked_row(columns, order)).alias("best"))
    return best.select(*[F.col(f"best.row.{c}").alias(c) for c in columns])
