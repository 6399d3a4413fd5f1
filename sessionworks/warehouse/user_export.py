"""Handing users everything that is held on them, from all tables that lead back to them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.operators.broadcast import broadcast_bounded
from sessionworks.operators.components import checkpointed
from sessionworks.warehouse.publish import publish_together

#: Partition column of the exported tables: the user a row is handed to.
REQUESTED_BY = "requested_by"

#: Rows of a user's file, and files that one task writes: a file takes longer to create than its few rows to write.
ROWS_PER_FILE = 1_000_000
FILES_PER_TASK = 50


def export_users(
    users: DataFrame, owners: str, tables: Mapping[str, DataFrame], session_tables: list[str], namespace: str
) -> DataFrame:
    """Write the rows held on the users ``(userid)``; return ``userid, table_name, rows``, one row per user and table.

    ``tables`` maps names to tables. ``owners`` names the one that says whose a
    session is; those in ``session_tables`` have a ``sessionid``, all others a
    ``userid``. A user gets the rows of all their sessions, each once, and a
    session of several users is handed to each of them, without the other's
    owner row.

    Each table is published under its own name in ``namespace``, partitioned by
    user: the files in a user's folder hold that user's rows with the columns of
    the source, and can be handed over alone. A rerun replaces all exported
    tables, or none if writing fails; earlier exports stay stored until
    :func:`sessionworks.warehouse.publish.prune_versions` drops them.
    """
    users = checkpointed(users.select(F.col("userid").alias(REQUESTED_BY)).dropna().distinct())
    # Few users ask at a time, so the tables need not be shuffled to find their rows.
    asking = broadcast_bounded(users)
    owned = tables[owners].join(asking, F.col("userid") == F.col(REQUESTED_BY))
    owned = checkpointed(owned.select(*tables[owners].columns, REQUESTED_BY))
    sessions = checkpointed(owned.select(F.col("sessionid").alias("owned_session"), REQUESTED_BY).distinct())
    sessions = broadcast_bounded(sessions)
    exports, none = {}, F.lit(0).cast("long").alias("rows")
    counts = []
    for name, table in tables.items():
        # Stored, so that the rows counted are those written.
        if name in session_tables:
            held = table.join(sessions, F.col("sessionid") == F.col("owned_session"))
            held = checkpointed(held.select(*table.columns, REQUESTED_BY))
        elif name == owners:
            held = owned
        else:
            held = table.join(asking, F.col("userid") == F.col(REQUESTED_BY))
            held = checkpointed(held.select(*table.columns, REQUESTED_BY))
        rows = held.groupBy(REQUESTED_BY).agg(F.count("*").alias("rows"))
        exports[f"{namespace}.{name}"] = _dealt_by_user(held, rows)
        counts.append(rows.union(users.select(REQUESTED_BY, none)).withColumn("table_name", F.lit(name)))
    publish_together(exports, partition_by=[REQUESTED_BY])
    counts = reduce(DataFrame.union, counts)
    return counts.groupBy(F.col(REQUESTED_BY).alias("userid"), "table_name").agg(F.sum("rows").alias("rows"))


def _dealt_by_user(held: DataFrame, rows: DataFrame) -> DataFrame:
    """``held`` with each user's rows in one task, those of a user with very many rows in several.

    The number of tasks follows the number of files, not their size: most users have few rows.
    """
    files = rows.select(F.col(REQUESTED_BY).alias("_user"), F.ceil(F.col("rows") / ROWS_PER_FILE).alias("_files"))
    tasks = -(-(files.agg(F.sum("_files")).first()[0] or 1) // FILES_PER_TASK)
    several = held.join(F.broadcast(files.where("_files > 1")), F.col(REQUESTED_BY) == F.col("_user"), "left")
    file = F.monotonically_increasing_id() % F.coalesce("_files", F.lit(1))
    return several.withColumn("_file", file).repartition(tasks, REQUESTED_BY, "_file").select(*held.columns)
