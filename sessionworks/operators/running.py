"""Running totals within keys of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionworks.operators.broadcast import broadcast_bounded
from sessionworks.operators.components import checkpointed

COMBINE = {
    "sum": (F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own),
    "max": (F.max, F.greatest),
}


#: Rows of a key that one task may put in order.
ROWS_PER_KEY = 100_000


def running(
    rows: DataFrame, by: Sequence[str], order: str, values: Mapping[str, str], how: str = "sum", backwards: bool = False
) -> DataFrame:
    """``rows`` with, for each ``new: column`` of ``values``, the ``how`` of the column up to and including the row.

    "Up to" means rows with the same ``by`` and an ``order`` not above the
    row's own, or not below it with ``backwards``. NULL is a key like any
    other. ``how`` is ``sum`` or ``max``.

    A plain window puts all rows of a key into one task. Keys of more than
    ``ROWS_PER_KEY`` rows, and rows without a key, are spread over many tasks
    instead. The rows are checkpointed, because they are counted first.
    """
    if not by:
        return _over_ranges(rows, by, order, values, how, backwards)
    stored = checkpointed(rows)
    counts = stored.groupBy(*[F.col(k).alias(f"_by_{k}") for k in by]).agg(F.count("*").alias("_rows"))
    large = checkpointed(counts.where(F.col("_rows") > ROWS_PER_KEY))
    if large.isEmpty():
        return _over_keys(stored, by, order, values, how, backwards)
    large, same = broadcast_bounded(large), reduce(Column.__and__, _same_keys(by))
    few = _over_keys(stored.join(large, same, "left_anti"), by, order, values, how, backwards)
    return few.union(_over_ranges(stored.join(large, same, "left_semi"), by, order, values, how, backwards))


def _same_keys(by: Sequence[str]) -> list[Column]:
    return [F.col(k).eqNullSafe(F.col(f"_by_{k}")) for k in by]


def _towards(column: str, backwards: bool) -> Column:
    return F.col(column).desc() if backwards else F.col(column).asc()


def _over_keys(rows: DataFrame, by: Sequence[str], order: str, values: Mapping[str, str], how: str, backwards: bool) -> DataFrame:
    aggregate, _ = COMBINE[how]
    up_to = Window.partitionBy(*by).orderBy(_towards(order, backwards))
    return rows.select("*", *[aggregate(c).over(up_to).alias(new) for new, c in values.items()])


def _over_ranges(rows: DataFrame, by: Sequence[str], order: str, values: Mapping[str, str], how: str, backwards: bool) -> DataFrame:
    """The same for keys of any size.

    The rows are cut into contiguous ranges of ``(by, order)``, so a large key
    is spread over many tasks; what the ranges before it add to a row comes
    from one small row per key and range. The cut rows are checkpointed,
    because a range partitioning computed again may cut elsewhere.
    """
    aggregate, combine = COMBINE[how]
    placed = checkpointed(rows.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy(_towards("_range", backwards)).rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*by, "_range").agg(*[aggregate(c).alias(f"_{new}") for new, c in values.items()])
    ranges = ranges.select(
        F.col("_range").alias("_same_range"),
        *[F.col(k).alias(f"_by_{k}") for k in by],
        *[aggregate(f"_{new}").over(earlier).alias(f"_before_{new}") for new in values],
    )
    within = Window.partitionBy(*by, "_range").orderBy(_towards(order, backwards))
    own = placed.select("*", *[aggregate(c).over(within).alias(f"_own_{new}") for new, c in values.items()])
    same = reduce(Column.__and__, _same_keys(by), F.col("_range") == F.col("_same_range"))
    return own.join(ranges, same).select(
        *rows.columns, *[combine(F.col(f"_before_{new}"), F.col(f"_own_{new}")).alias(new) for new in values]
    )
