"""Erasing users from all tables that lead back to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworks.operators.components import checkpointed
from sessionworks.warehouse.publish import publish


def erase_users(
    spark: SparkSession, users: DataFrame, owners: str, session_tables: Sequence[str], user_tables: Sequence[str]
) -> DataFrame:
    """Delete the users ``(userid)`` from published tables; return ``table_name, deleted_rows, remaining_rows``.

    ``owners`` and ``user_tables`` lose the rows of these users. The
    ``session_tables`` lose the rows of sessions that then have no owner row
    left; a session shared with somebody else stays, as does one that never
    had an owner. Each table changes all or nothing. ``owners`` tells which
    sessions to erase and so changes last: a run that failed can be repeated.

    Earlier versions of the tables still hold the users until
    :func:`sessionworks.warehouse.publish.prune_versions` drops them.
    """
    users = checkpointed(users.select(F.col("userid").alias("erased")).dropna().distinct())
    owned = spark.table(owners).join(users, F.col("userid") == F.col("erased"), "left")
    sessions = owned.groupBy("sessionid").agg(F.count_if(F.col("erased").isNull()).alias("kept")).where("kept = 0")
    sessions = checkpointed(sessions.select(F.col("sessionid").alias("erased")))
    steps = [(t, "sessionid", sessions) for t in session_tables] + [(t, "userid", users) for t in (*user_tables, owners)]
    counts = []
    for table, key, erased in steps:
        before = spark.table(table)
        rows = before.count()
        left = publish(before.join(erased, F.col(key) == F.col("erased"), "left_anti"), table).count()
        counts.append((table.rpartition(".")[2], rows - left, left))
    return spark.createDataFrame(counts, "table_name string, deleted_rows long, remaining_rows long")
