"""Picking rows of a documents table by id and text, for operators that decide on slim copies of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``keys`` on ``doc_id``, NULL ids included, and ``text_hash``, Spark's xxhash64 of the text.

    The result has the columns of ``docs`` alone. Any other columns of the two
    tables may have the same names.
    """
    keys = keys.select(F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash"))
    same = docs["doc_id"].eqNullSafe(keys["key_id"]) & (F.xxhash64(docs["text"]) == keys["key_hash"])
    joined = docs.join(keys, same, how)
    return joined.drop(keys["key_id"], keys["key_hash"]) if how == "inner" else joined
