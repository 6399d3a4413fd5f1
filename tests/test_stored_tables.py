"""Jobs that change stored tables: late days, erasure, compaction, quarantine and the nightly rebuild."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionworks import jobs
from sessionworks.warehouse.erasure import erase_users
from sessionworks.warehouse.late_days import prune_days, reload_late_days
from sessionworks.warehouse.publish import publish
from sessionworks.warehouse.tables import compact_table, create_table_as, drop_table
from tests.warehouse_helpers import fresh_namespace, multiset


def day(d: int) -> dt.datetime:
    return dt.datetime(2020, 3, d)


def test_late_days_are_replaced_and_the_run_is_remembered(spark):
    rows = [(1, day(1), day(1)), (2, day(1), day(4)), (3, day(2), day(2)), (3, day(2), day(2)), (4, None, day(4)), (5, day(5), day(6))]
    source = spark.createDataFrame(rows, "k int, happened timestamp_ntz, received timestamp_ntz")
    table = f"{fresh_namespace(spark)}.t"

    def load(now, last_run=None):
        return multiset(reload_late_days(source, table, "happened", "received", now, last_run))

    assert load(day(3)) == [(day(1).date(), 0, 1), (day(2).date(), 0, 2)]
    assert load(day(5)) == [(dt.date(1000, 1, 1), 0, 1), (day(1).date(), 1, 2)]
    assert multiset(spark.table(table)) == multiset(source.where("k < 5"))
    assert load(day(5), last_run=day(3)) == [(dt.date(1000, 1, 1), 1, 1), (day(1).date(), 2, 2)]
    assert load(day(5)) == []
    assert multiset(spark.table(table)) == multiset(source.where("k < 5"))


def test_erasure_spares_shared_sessions_and_changes_nothing_twice(spark):
    ns = fresh_namespace(spark)
    publish(spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "c"), (1, "c")], "userid long, sessionid string"), f"{ns}.owners")
    publish(spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("x",), (None,)], "sessionid string"), f"{ns}.times")
    publish(spark.createDataFrame([(1,), (2,), (None,)], "userid long"), f"{ns}.paid")
    users = spark.createDataFrame([(1,), (None,)], "userid long")

    def erase():
        return multiset(erase_users(spark, users, f"{ns}.owners", [f"{ns}.times"], [f"{ns}.paid"]))

    assert erase() == [("owners", 4, 2), ("paid", 1, 2), ("times", 2, 4)]
    assert erase() == [("owners", 0, 2), ("paid", 0, 2), ("times", 0, 4)]


def test_compaction_keeps_every_row(spark):
    name = f"{fresh_namespace(spark)}.t"
    rows = spark.range(100).selectExpr("id % 7 AS k", "CAST(NULL AS STRING) AS s")
    publish(rows.repartition(20), name)
    assert tuple(compact_table(spark, name).first())[:3] == (100, 20, 1)
    assert multiset(spark.table(name)) == multiset(rows)


def test_compaction_deals_large_and_small_files_evenly(spark):
    name = f"{fresh_namespace(spark)}.t"
    large = spark.range(4 * 50_000).selectExpr("uuid() AS s").repartition(4)
    small = spark.range(6000).selectExpr("uuid() AS s").repartition(60)
    publish(large.union(small), name)
    size = sum(os.path.getsize(urlparse(f).path) for f in spark.table(name).inputFiles())
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    row = compact_table(spark, name, size // 2 + 1).first()
    assert row.files_before == 64 and row.files_after == 2
    sizes = [os.path.getsize(urlparse(f).path) for f in spark.table(name).inputFiles()]
    assert max(sizes) < 0.7 * sum(sizes)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost


def test_failed_nightly_run_leaves_all_summaries(spark, data_root, monkeypatch):
    ns, folder = f"{fresh_namespace(spark)}", f"{data_root}/sf0.001"
    jobs.nightly_warehouse_run(spark, folder, namespace=ns)
    names = [t.name for t in spark.catalog.listTables(ns)]
    spend = multiset(spark.table(f"{ns}.monthly_spend"))

    def user_revenue_profile(spark, tables_dir):
        return spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("long").alias("x"))

    monkeypatch.setattr(jobs, "user_revenue_profile", user_revenue_profile)
    with pytest.raises(Exception, match="made to fail"):
        jobs.nightly_warehouse_run(spark, folder, namespace=ns)
    assert [t.name for t in spark.catalog.listTables(ns)] == names
    assert multiset(spark.table(f"{ns}.monthly_spend")) == spend


def test_replaced_days_can_be_dropped(spark):
    table = f"{fresh_namespace(spark)}.feed"
    day = dt.datetime(2020, 1, 1)
    source = spark.createDataFrame([(1, day, day), (2, day, day + dt.timedelta(days=3))], "id int, happened timestamp_ntz, received timestamp_ntz")
    for now in (day + dt.timedelta(days=1), day + dt.timedelta(days=4)):
        reload_late_days(source, table, "happened", "received", now)
    assert spark.table(f"{table}_days").count() == 3
    assert prune_days(spark, table) == 1 and prune_days(spark, table) == 0
    assert spark.table(f"{table}_days").count() == 2 and sorted(r.id for r in spark.table(table).collect()) == [1, 2]


def test_drop_table(spark):
    name = f"{fresh_namespace(spark)}.old"
    with pytest.raises(ValueError, match="does not exist"):
        drop_table(spark, name)
    drop_table(spark, name, if_exists=True)
    create_table_as(spark.range(3), name)
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
    publish(spark.range(3), name)
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
