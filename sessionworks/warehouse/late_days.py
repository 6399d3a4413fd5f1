"""A stored table kept by day, in which days that received late rows are replaced together.

The rows lie in ``<table>_days``, in a partition per load and day. The small
published table ``<table>_loads`` names the load that holds each day. Readers
use the view ``<table>``, which joins the two, so a load becomes visible, for all
its days at once, when the new list of loads is published. Days that a load
does not touch are neither read nor written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionworks.functions import time_literal
from sessionworks.warehouse.loads import NO_DAY
from sessionworks.warehouse.publish import publish, quote, table_kind
from sessionworks.warehouse.tables import create_table, insert_select

KEYS = [T.StructField("load_of_day", T.StringType()), T.StructField("day_of_row", T.DateType())]


def reload_late_days(
    source: DataFrame, table: str, happened: str, received: str, now: dt.datetime, last_run: dt.datetime | None = None
) -> DataFrame:
    """Reload the days of ``happened`` for which rows were ``received`` from ``last_run`` up to before ``now``.

    Each such day then holds exactly the source rows received before ``now``.
    Without ``last_run`` the time recorded by the run before counts; the first
    run loads every day. ``now`` is recorded together with the new rows.
    Returns ``day, rows_before, rows_after`` for each reloaded day.
    """
    spark, columns = source.sparkSession, source.columns
    stored, loads = f"{table}_days", f"{table}_loads"
    if table_kind(spark, stored) is None:
        create_table(spark, stored, T.StructType([*source.schema.fields, *KEYS]), [k.name for k in KEYS])
    if table_kind(spark, loads) is None:
        known = spark.createDataFrame([], "day date, load string, rows long, loaded_up_to timestamp_ntz")
    else:
        known = spark.table(loads)
        last_run = last_run or known.agg(F.max("loaded_up_to")).first()[0]

    arrived = source.where(F.col(received) < time_literal(now))
    rows = arrived.withColumn("day_of_row", F.coalesce(F.to_date(happened), F.lit(NO_DAY)))
    if last_run is not None:
        late = rows.where(F.col(received) >= time_literal(last_run)).select("day_of_row").distinct()
        rows = rows.join(F.broadcast(late), "day_of_row", "left_semi")  # one row per calendar day at most
    load = uuid.uuid4().hex
    rows = rows.select(*columns, F.lit(load).alias("load_of_day"), "day_of_row")
    insert_select(spark, stored, rows.hint("rebalance", "day_of_row"))

    written = spark.table(stored).where(F.col("load_of_day") == load)
    new = written.groupBy(F.col("day_of_row").alias("day")).agg(F.count("*").alias("rows_after"))
    both = known.join(new, "day", "full")
    is_new = F.col("rows_after").isNotNull()
    listed = both.select(
        "day",
        F.when(is_new, load).otherwise(F.col("load")).alias("load"),
        F.coalesce("rows_after", "rows").alias("rows"),
        time_literal(now).alias("loaded_up_to"),
    )
    reloaded = both.where(is_new).select("day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows_before"), "rows_after")
    publish(listed, loads)
    if table_kind(spark, table) is None:
        names = ", ".join(f"s.`{c}`" for c in columns)
        spark.sql(
            f"CREATE VIEW {quote(table)} AS SELECT {names} FROM {quote(stored)} s JOIN {quote(loads)} l "
            "ON s.load_of_day = l.load AND s.day_of_row = l.day"
        )
    return reloaded


def prune_days(spark: SparkSession, table: str) -> int:
    """Drop the rows of days that later loads replaced; returns how many partitions went.

    An explicit maintenance step, to be run while no load runs: readers that
    still scan a replaced day are cut off.
    """
    stored = f"{table}_days"
    shown = spark.table(f"{table}_loads").select(F.col("load").alias("load_of_day"), F.col("day").alias("day_of_row"))
    replaced = spark.table(stored).select("load_of_day", "day_of_row").distinct().exceptAll(shown).collect()  # one row per load and day
    if replaced:
        specs = ", ".join(f"PARTITION (load_of_day = '{r.load_of_day}', day_of_row = DATE '{r.day_of_row}')" for r in replaced)
        spark.sql(f"ALTER TABLE {quote(stored)} DROP {specs}")
    return len(replaced)
