"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: Parts of a label that are ranked by separate tasks.
PARTS = 64


def bounded_sample(labelled: DataFrame, rows_per_label: int) -> DataFrame:
    """At most ``rows_per_label`` distinct rows ``(label, key)`` of each label, ready to be joined by broadcast.

    Rows are taken in the order of a hash of the key, so the same table gives
    the same sample; rows with a NULL are left out.
    """
    label, key = labelled.columns
    rows = labelled.dropna().distinct().withColumn("part", F.pmod(F.xxhash64(key, label), F.lit(PARTS)))
    for within in ([label, "part"], [label]):  # first in many tasks, then among what these leave
        order = Window.partitionBy(*within).orderBy(F.xxhash64(key), key)
        rows = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_label).drop("place")
    return F.broadcast(rows.drop("part"))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> DataFrame:
    """``(label, text)`` of a bounded sample of the rows ``(doc_id, label)`` of ``labels``."""
    key, label = labels.columns
    chosen = bounded_sample(labels.select(F.col(label).alias("label"), F.col(key).alias("key")), rows_per_label)
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("key")).select("label", "text")
