"""Publishing all or nothing, and table maintenance in the catalog."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionworks.warehouse import tables
from sessionworks.warehouse.publish import (
    PublishError,
    current_version,
    prune_versions,
    publish,
    publish_together,
    require_rows,
    require_unique,
)
from tests.warehouse_helpers import fresh_namespace, multiset


@pytest.fixture
def ns(spark):
    return fresh_namespace(spark)


def poisoned(df):
    """Same rows, but evaluation fails midway through the write."""
    return df.withColumn("k", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("k")))


def test_publish_replaces_all_or_nothing(spark, ns):
    name = f"{ns}.target"
    first = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    publish(first, name)
    with pytest.raises(Exception):
        publish(poisoned(spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k long, v string")), name)
    assert multiset(spark.table(name)) == [(1, "a"), (2, None)]
    again = publish(first, name)
    assert multiset(again) == [(1, "a"), (2, None)]


def test_failed_first_publish_leaves_nothing(spark, ns):
    name = f"{ns}.never"
    with pytest.raises(Exception):
        publish(poisoned(spark.createDataFrame([(1,), (2,)], "k long")), name)
    assert not spark.catalog.tableExists(name)
    assert [t.name for t in spark.catalog.listTables(ns) if not t.isTemporary] == []


def test_publish_checks_refuse_a_version(spark, ns):
    name = f"{ns}.checked"
    publish(spark.createDataFrame([(1,)], "k long"), name)

    def not_empty(df):
        if df.isEmpty():
            raise ValueError("empty")

    with pytest.raises(ValueError):
        publish(spark.createDataFrame([], "k long"), name, checks=[not_empty])
    assert multiset(spark.table(name)) == [(1,)]


def test_publish_may_change_columns_and_refuses_plain_tables(spark, ns):
    name = f"{ns}.summary"
    publish(spark.createDataFrame([(1,)], "a long"), name)
    publish(spark.createDataFrame([("x", 2)], "b string, c long"), name)
    assert spark.table(name).columns == ["b", "c"]
    tables.create_table_as(spark.createDataFrame([(1,)], "a long"), f"{ns}.plain")
    with pytest.raises(PublishError):
        publish(spark.createDataFrame([(1,)], "a long"), f"{ns}.plain")


def test_a_failed_switch_puts_the_other_names_back(spark, ns):
    old, new = spark.range(3), spark.range(5)
    publish(old, f"{ns}.first")

    def take_the_last_name(written):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.last (id BIGINT) USING parquet")

    with pytest.raises(Exception, match="last"):
        publish_together({f"{ns}.first": new, f"{ns}.second": new, f"{ns}.last": new}, [take_the_last_name])
    assert spark.table(f"{ns}.first").count() == 3
    assert not spark.catalog.tableExists(f"{ns}.second")
    publish_together({f"{ns}.first": new, f"{ns}.second": new})
    assert spark.table(f"{ns}.first").count() == spark.table(f"{ns}.second").count() == 5


def test_partitioned_tables_are_published_without_a_task_per_folder(spark, ns):
    rows = spark.range(100).select(F.when(F.col("id") > 0, F.col("id")).alias("part"), F.concat(F.lit("v"), "id").alias("value"))
    sc = spark.sparkContext
    sc.setJobGroup(ns, "publish by part")
    try:
        published = publish(rows.union(rows.where("part = 1")), f"{ns}.parts", partition_by=["part"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [sc.statusTracker().getJobInfo(job) for job in sc.statusTracker().getJobIdsForGroup(ns)]
    stages = [sc.statusTracker().getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 100
    assert published.columns == ["value", "part"]
    assert published.count() == 101 and published.where("part = 1").count() == 2
    assert multiset(published.where("part is null")) == [("v0", None)]
    assert publish(rows.limit(0), f"{ns}.parts", partition_by=["part"]).isEmpty()


def test_prune_keeps_current_version(spark, ns):
    name = f"{ns}.versions"
    for i in range(4):
        publish(spark.createDataFrame([(i,)], "k long"), name)
    current = current_version(spark, name)
    dropped = prune_versions(spark, name, keep=1)
    assert len(dropped) == 3 and current not in dropped
    assert multiset(spark.table(name)) == [(3,)]


def test_truncate_keeps_definition(spark, ns):
    name = f"{ns}.txns"
    tables.create_table_as(spark.createDataFrame([("s", True, 1)], "sessionid string, refunded boolean, amount long"), name)
    out = tables.truncate_table(spark, name)
    assert out.count() == 0 and out.schema.simpleString() == "struct<sessionid:string,refunded:boolean,amount:bigint>"
    assert tables.truncate_table(spark, name).count() == 0


def test_rename_and_clash(spark, ns):
    rows = [("a", None), ("a", None)]
    tables.create_table_as(spark.createDataFrame(rows, "sessionid string, ts timestamp_ntz"), f"{ns}.old")
    tables.create_table_as(spark.createDataFrame([("b", None)], "sessionid string, ts timestamp_ntz"), f"{ns}.taken")
    with pytest.raises(ValueError):
        tables.rename_table(spark, f"{ns}.old", f"{ns}.taken")
    assert multiset(spark.table(f"{ns}.old")) == rows
    renamed = tables.rename_table(spark, f"{ns}.old", f"{ns}.new")
    assert multiset(renamed) == rows and not spark.catalog.tableExists(f"{ns}.old")


def test_alter_columns(spark, ns):
    name = f"{ns}.txns"
    rows = [("s1", True, 10), ("s1", True, 10), ("s2", None, None)]
    publish(spark.createDataFrame(rows, "sessionid string, refunded boolean, amount long"), name)
    out = tables.alter_columns(spark, name, add=[("note", "string")], rename={"amount": "amount_paid"}, drop=["refunded"])
    assert out.columns == ["sessionid", "amount_paid", "note"]
    assert multiset(out) == [("s1", 10, None), ("s1", 10, None), ("s2", None, None)]
    with pytest.raises(ValueError):
        tables.alter_columns(spark, name, drop=["missing"])
    assert out.columns == ["sessionid", "amount_paid", "note"]


def test_delete_rows_keeps_unknown_flags(spark, ns):
    name = f"{ns}.txns"
    rows = [("s1", True, 1), ("s2", False, 2), ("s3", None, 3), ("s3", None, 3)]
    publish(spark.createDataFrame(rows, "sessionid string, refunded boolean, amount long"), name)
    out = tables.delete_rows(spark, name, F.col("refunded") == F.lit(True))
    assert multiset(out) == [("s2", False, 2), ("s3", None, 3), ("s3", None, 3)]
    assert multiset(tables.delete_rows(spark, name, F.col("refunded") == F.lit(True))) == multiset(out)


def test_archive_moves_table(spark, ns):
    name = f"{ns}.txns"
    rows = [("s1", True, 1), ("s1", True, 1), (None, None, None)]
    tables.create_table_as(spark.createDataFrame(rows, "sessionid string, refunded boolean, amount long"), name)
    archive = fresh_namespace(spark, "archive")
    out = tables.archive_table(spark, name, archive)
    assert multiset(out) == sorted(rows, key=repr)
    assert not spark.catalog.tableExists(name)


def test_insert_select_and_values_append(spark, ns):
    name = f"{ns}.facts"
    tables.create_table(spark, name, spark.createDataFrame([], "a long, b string, c long").schema)
    tables.insert_values(spark, name, [(1, "x"), (2, "y", 3)])
    out = tables.insert_select(spark, name, spark.createDataFrame([(1, "x", None)], "a long, b string, c long"))
    assert multiset(out) == [(1, "x", None), (1, "x", None), (2, "y", 3)]
    publish(spark.createDataFrame([(1,)], "a long"), f"{ns}.view")
    view = tables.insert_select(spark, f"{ns}.view", spark.createDataFrame([(1,)], "a long"))
    assert multiset(view) == [(1,), (1,)]


def test_publish_checks_for_rows_and_unique_keys(spark, ns):
    name = f"{ns}.keyed"
    publish(spark.createDataFrame([(1, "a")], "k long, v string"), name, checks=[require_rows, require_unique("k")])
    with pytest.raises(ValueError):
        publish(spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string"), name, checks=[require_unique("k")])
    with pytest.raises(ValueError):
        publish(spark.createDataFrame([], "k long, v string"), name, checks=[require_rows])
    assert multiset(spark.table(name)) == [(1, "a")]


def test_table_diff_is_a_null_safe_set_difference(spark):
    from sessionworks.operators import table_diff

    old = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "k long, v string")
    new = spark.createDataFrame([(1, None), (2, "B"), (4, "d")], "k long, v string")
    got = multiset(table_diff(old, new))
    assert got == sorted([("old", 2, "b"), ("old", 3, "c"), ("new", 2, "B"), ("new", 4, "d")], key=repr)


def test_pruning_spares_a_renamed_view(spark):
    ns = fresh_namespace(spark)
    for i in range(3):
        publish(spark.range(i + 1), f"{ns}.a")
        if i == 0:
            tables.rename_table(spark, f"{ns}.a", f"{ns}.b")
    prune_versions(spark, f"{ns}.a", keep=1)
    assert (spark.table(f"{ns}.a").count(), spark.table(f"{ns}.b").count()) == (3, 1)


def test_one_table_takes_deletes_inserts_and_column_changes(spark):
    name = f"{fresh_namespace(spark)}.t"
    publish(spark.createDataFrame([(1, "a"), (2, "b")], "k int, s string"), name)
    for _ in range(2):  # a repeated load deletes its day first and so changes nothing
        tables.delete_rows(spark, name, F.col("k") == 2)
        tables.insert_values(spark, name, [(2, "c")])
    tables.alter_columns(spark, name, add=[("n", "int")])
    out = tables.insert_select(spark, name, spark.createDataFrame([(3, None, 4)], "x int, y string, z int"))
    assert sorted(map(tuple, out.collect())) == [(1, "a", None), (2, "c", None), (3, None, 4)]
