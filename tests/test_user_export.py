"""Handing users what is held on them."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionworks.warehouse import user_export
from sessionworks.warehouse.user_export import export_users
from tests.warehouse_helpers import fresh_namespace, multiset


def test_each_user_gets_their_own_rows_unchanged(spark):
    owners = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (2, "b", "x"), (3, "c", None), (None, "d", "x"), (1, None, "x")],
        "userid long, sessionid string, channel string",
    )
    times = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", None)], "sessionid string, ts int")
    paid = spark.createDataFrame([(2, 5), (4, 6), (4, 6), (None, 7)], "userid long, amount int")
    users = spark.createDataFrame([(1,), (2,), (4,), (4,), (9,), (None,)], "userid long")
    held, ns = {"owners": owners, "times": times, "paid": paid}, fresh_namespace(spark)

    def export(users):
        rows = export_users(users, "owners", held, ["times"], ns)
        return {(r.userid, r.table_name): r.rows for r in rows.collect()}

    expected = {1: (4, 3, 0), 2: (1, 1, 1), 4: (0, 0, 2), 9: (0, 0, 0)}
    expected = {(user, table): n for user, counts in expected.items() for table, n in zip(held, counts, strict=True)}
    for _ in range(2):  # a rerun gives the same export, not a second copy
        assert export(users) == expected

    def handed(table, user):
        return multiset(spark.table(f"{ns}.{table}").where(F.col("requested_by") == user).drop("requested_by"))

    assert handed("owners", 2) == [(2, "b", "x")]  # the shared session, without the other user's row
    assert handed("times", 1) == [("a", 1), ("a", 1), ("b", 2)]
    assert handed("paid", 4) == [(4, 6), (4, 6)]
    folders = {file.rsplit("/", 2)[1] for file in spark.table(f"{ns}.times").inputFiles()}
    assert folders == {"requested_by=1", "requested_by=2"}
    assert set(export(users.limit(0))) == set()
    assert spark.table(f"{ns}.owners").count() == 0


def test_tables_are_not_shuffled_to_find_the_rows_of_few_users(spark, monkeypatch):
    plans, store = [], user_export.checkpointed

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(user_export, "checkpointed", planned)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(500).selectExpr("id % 50 AS userid", "concat('s', id) AS sessionid")
        held = {"owners": rows, "times": rows.select("sessionid"), "paid": rows.select("userid")}
        counts = export_users(spark.range(2).toDF("userid"), "owners", held, ["times"], fresh_namespace(spark)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {(r.userid, r.rows) for r in counts} == {(0, 10), (1, 10)}
    joins = [plan for plan in plans if "Join" in plan]
    assert len(joins) == 3 and not any("SortMergeJoin" in plan or "hashpartitioning" in plan for plan in joins)


def test_many_small_exports_are_written_by_several_tasks(spark):
    paid = spark.range(3 * user_export.FILES_PER_TASK).select(F.col("id").alias("userid"), F.lit(1).alias("amount"))
    none = spark.createDataFrame([], "userid long, sessionid string")
    ns = fresh_namespace(spark)
    export_users(paid, "owners", {"owners": none, "paid": paid}, [], ns)
    files = spark.table(f"{ns}.paid").inputFiles()
    assert len(files) == paid.count()
    assert len({file.rsplit("/", 1)[1].split("-")[1] for file in files}) > 1


def test_rows_of_a_large_user_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(user_export, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(user_export, "FILES_PER_TASK", 1)
    paid = spark.range(2000).select(F.when(F.col("id") < 1990, 1).otherwise(2).cast("long").alias("userid"), F.lit(5).alias("amount"))
    none = spark.createDataFrame([], "userid long, sessionid string")
    ns = fresh_namespace(spark)
    counts = export_users(paid, "owners", {"owners": none, "paid": paid}, [], ns)
    assert {(r.userid, r.rows) for r in counts.where("table_name = 'paid'").collect()} == {(1, 1990), (2, 10)}
    assert spark.table(f"{ns}.paid").count() == 2000
    files = [file.rsplit("/", 2)[1] for file in spark.table(f"{ns}.paid").inputFiles()]
    assert files.count("requested_by=1") > 5 and files.count("requested_by=2") == 1
