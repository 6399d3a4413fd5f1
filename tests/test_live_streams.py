"""Live visits and payment matches equal the batch results across stops, crashes and late rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionworks.plans.visits import USER_VISITS_SQL, user_visits
from sessionworks.session import run_folder
from sessionworks.sources.tables import PAYMENTS, SESSION_TIMESTAMP, USER_SESSION_CHANNEL, read_table
from sessionworks.streaming import live
from tests.sqlcheck import assert_same
from tests.warehouse_helpers import fresh_namespace, multiset

T = dt.datetime


def land(df, path, order=None):
    (df.coalesce(1) if order is None else df.repartitionByRange(2, order)).write.mode("append").parquet(path)


def stream_of(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_visits_by_hand(spark):
    """Half an hour to the microsecond continues a visit; midnight and repeated rows do not matter."""
    at = [T(2020, 1, 1, 23, 20), T(2020, 1, 1, 23, 50), T(2020, 1, 2, 0, 20), T(2020, 1, 2, 0, 50, 0, 1), None]
    times = spark.createDataFrame([*enumerate(at), (0, at[0]), (9, at[0]), (1, T(2020, 1, 2, 0, 10))], "sessionid string, ts timestamp_ntz")
    usc = spark.createDataFrame([(1, str(i), "x") for i in [*range(5), 0, 3]] + [(None, "0", "x"), (2, "1", "x")], USER_SESSION_CHANNEL)
    assert multiset(user_visits(usc, times)) == [
        (1, at[0], at[2], 3),
        (1, at[3], at[3], 1),
        (2, at[1], T(2020, 1, 2, 0, 10), 1),
    ]


def test_batch_visits_match_sql(spark, data_root):
    d = f"{data_root}/odd"
    found = user_visits(read_table(spark, d, "user_session_channel"), read_table(spark, d, "session_timestamp"))
    assert_same(found, USER_VISITS_SQL, d)


def test_late_rows_correct_closed_visits(spark):
    """A late row joins two visits, another adds one; both are kept in a table of their own."""
    path, checkpoint, table = run_folder(spark, "landing"), run_folder(spark, "checkpoint"), f"{fresh_namespace(spark)}.visits"
    usc = spark.createDataFrame([(1, s, "x") for s in "abcdef"], USER_SESSION_CHANNEL)

    def arrive(*rows):
        land(spark.createDataFrame(rows, SESSION_TIMESTAMP), path)
        return multiset(live.live_visits(stream_of(spark, path, SESSION_TIMESTAMP), usc, table, checkpoint))

    noon = T(2020, 1, 1, 12)
    first = [(1, noon, noon, 1), (1, T(2020, 1, 1, 12, 50), T(2020, 1, 1, 12, 50), 1)]
    assert arrive(("a", noon), ("b", T(2020, 1, 1, 12, 50))) == first
    assert spark.table(f"{table}_closed").isEmpty()
    later = (1, T(2020, 1, 5), T(2020, 1, 5), 1)
    assert arrive(("c", T(2020, 1, 5))) == [*first, later]
    assert multiset(spark.table(f"{table}_closed").drop("batch")) == first
    got = arrive(("d", T(2020, 1, 1, 12, 25)), ("e", T(2020, 1, 2)), ("f", T(2020, 1, 5, 0, 10)))
    joined = (1, noon, T(2020, 1, 1, 12, 50), 3)
    assert got == [joined, (1, T(2020, 1, 2), T(2020, 1, 2), 1), (1, T(2020, 1, 5), T(2020, 1, 5, 0, 10), 2)]
    assert {r.sessionid for r in spark.table(f"{table}_late").collect()} == {"d", "e"}
    again = live.live_visits(stream_of(spark, path, SESSION_TIMESTAMP), usc, table, checkpoint)
    assert multiset(again) == got  # nothing new has arrived


def test_stored_visits_are_merged_once(spark, monkeypatch):
    """Closed visits keep their number of sessions; only open and corrected ones are looked up in the rows again."""
    path, checkpoint, table = run_folder(spark, "landing"), run_folder(spark, "checkpoint"), f"{fresh_namespace(spark)}.visits"
    usc = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (2, "a", "x"), (None, "b", "x"), (1, "c", "x")], USER_SESSION_CHANNEL)
    plans, publish = [], live.publish

    def planned(visits, name):
        plans.append(visits._jdf.queryExecution().executedPlan().toString())
        return publish(visits, name)

    monkeypatch.setattr(live, "publish", planned)

    def arrive(*rows):
        land(spark.createDataFrame(rows, SESSION_TIMESTAMP), path)
        return multiset(live.live_visits(stream_of(spark, path, SESSION_TIMESTAMP), usc, table, checkpoint))

    noon, later = T(2020, 1, 1, 12), T(2020, 1, 9)
    assert arrive(("b", noon), ("a", None), ("none", noon)) == []  # no owner or no time
    assert arrive(("a", noon), ("a", noon), ("c", later)) == [(1, noon, noon, 1), (1, later, later, 1), (2, noon, noon, 1)]
    assert "_closed" not in plans[-1] and plans[-1].count("FileScan") == 1
    assert arrive(("c", noon)) == [(1, noon, noon, 2), (1, later, later, 1), (2, noon, noon, 1)]


def test_visits_survive_a_crash(spark, data_root, monkeypatch):
    d = f"{data_root}/odd"
    usc, times = read_table(spark, d, "user_session_channel"), read_table(spark, d, "session_timestamp")
    path, checkpoint, table = run_folder(spark, "landing"), run_folder(spark, "checkpoint"), f"{fresh_namespace(spark)}.visits"
    half = times.select(F.percentile_approx(F.unix_date(F.to_date("ts")), 0.5)).first()[0]
    early = F.unix_date(F.to_date("ts")) < half
    land(times.where(early), path)
    land(times.where(~early), path)
    land(times.where(early).sample(0.05, seed=1), path)  # repeated rows, long after their time
    count = live.count_sessions

    def crash(visits, rows):
        monkeypatch.setattr(live, "count_sessions", count)
        raise OSError("executor lost")

    monkeypatch.setattr(live, "count_sessions", crash)
    with pytest.raises(Exception, match="executor lost"):
        live.live_visits(stream_of(spark, path, SESSION_TIMESTAMP), usc, table, checkpoint)
    found = live.live_visits(stream_of(spark, path, SESSION_TIMESTAMP), usc, table, checkpoint)
    assert_same(found, USER_VISITS_SQL, d)


def test_payments_meet_visits_whichever_comes_first(spark):
    paths = [run_folder(spark, "landing") for _ in range(2)]
    checkpoint, table = run_folder(spark, "checkpoint"), f"{fresh_namespace(spark)}.matches"
    usc = spark.createDataFrame([(1, "a", "x"), (1, "b", "x"), (2, "a", "x"), (1, "c", "x"), (3, "z", "x")], USER_SESSION_CHANNEL)
    for path, schema in zip(paths, (PAYMENTS, SESSION_TIMESTAMP), strict=True):
        land(spark.createDataFrame([], schema), path)

    def arrive(paid=(), came=()):
        if paid:
            rows = [(i, user, "s", "c", 1, "approved", at, at, None) for i, user, at in paid]
            land(spark.createDataFrame(rows, PAYMENTS), paths[0])
        if came:
            land(spark.createDataFrame(came, SESSION_TIMESTAMP), paths[1])
        streams = [stream_of(spark, p, s) for p, s in zip(paths, (PAYMENTS, SESSION_TIMESTAMP), strict=True)]
        out = live.payment_visits(*streams, usc, table, checkpoint)
        return {r.payment_id: r.last_visit_at for r in out.collect()}

    def unmatched():
        return sorted(r.payment_id for r in spark.table(f"{table}_unmatched").collect())

    paid = T(2020, 1, 10, 12)
    assert arrive(paid=[(1, 1, paid), (2, 2, paid), (3, 3, paid), (4, None, paid)]) == {1: None, 2: None, 3: None, 4: None}
    assert unmatched() == []  # their visits may still arrive
    week_before = paid - dt.timedelta(days=7)
    assert arrive(came=[("a", week_before)]) == {1: week_before, 2: week_before, 3: None, 4: None}
    arrive(came=[("b", paid), ("b", paid + dt.timedelta(microseconds=1)), ("none", paid)])
    assert unmatched() == []
    got = arrive(came=[("c", T(2020, 2, 1))], paid=[(5, 1, T(2020, 2, 9)), (1, 1, paid)])
    assert got == {1: paid, 2: week_before, 3: None, 4: None, 5: None}
    assert unmatched() == [3, 4]
    got = arrive(came=[("z", T(2020, 1, 9))])  # too late for the report, not for the match
    assert got[3] == T(2020, 1, 9) and unmatched() == [3, 4]
