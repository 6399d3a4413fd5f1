"""Visit and buyer reports on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionworks.functions import is_json
from sessionworks.operators import running as running_totals
from sessionworks.operators.running import running
from sessionworks.plans import buyers, payments, returns, revenue, visits
from sessionworks.sources.tables import PAYMENTS, SESSION_END, SESSION_TIMESTAMP, SESSION_TRANSACTION, USER_SESSION_CHANNEL
from tests.warehouse_helpers import multiset


def day(d: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2020, 3, d, hour, minute)


@pytest.fixture(scope="module")
def feed(spark):
    """A re-sent row (1), a correction (2), a tie (3), a late row (4), no amount (5) and a cancelled payment (6)."""
    rows = [
        (1, 7, "Sun", "food", 100, "approved", day(1, 9), day(1, 10), None),
        (1, 7, "Sun", "food", 100, "approved", day(1, 9), day(1, 10), None),
        (2, 7, "Sun", "food", 900, "approved", day(2, 9), day(2, 10), None),
        (2, 7, "Sun", "food", 50, "approved", day(2, 9), day(3, 10), None),
        (3, 8, "Sun", "food", 10, "approved", day(2, 9), day(2, 10), None),
        (3, 8, "Sun", "food", 20, "approved", day(2, 9), day(2, 10), None),
        (4, 8, "Moon", None, 30, "approved", day(1, 23), day(9, 10), None),
        (5, 9, "Moon", "toys", None, "approved", day(4, 9), day(4, 10), None),
        (6, 9, "Moon", "toys", 500, "approved", day(5, 9), day(5, 10), None),
        (6, 9, "Moon", "toys", 500, "cancelled", day(5, 9), day(6, 10), None),
    ]
    return spark.createDataFrame(rows, PAYMENTS)


def test_payment_reports(feed):
    assert multiset(payments.payments_by_hour(feed)) == [(23, 1), (9, 4)]
    assert multiset(payments.payments_by_hour_per_user(feed)) == [(7, 9, 2), (8, 23, 1), (8, 9, 1), (9, 9, 1)]
    assert multiset(payments.monthly_spend(feed)) == [("2020-03", 200)]
    assert sorted(r.amount for r in payments.current_payments(feed).where("amount is not null").collect()) == [20, 30, 50, 100, 500]
    assert payments.current_payments(feed, day(2, 12)).count() == 3


def test_history_says_when_each_version_held(feed):
    rows = payments.payments_history(feed).select("payment_id", "amount", "received_at", "valid_to")
    assert [r for r in multiset(rows) if r[0] in (2, 3)] == [
        (2, 50, day(3, 10), None),
        (2, 900, day(2, 10), day(3, 10)),
        (3, 20, day(2, 10), None),
    ]


def test_segments_put_equal_users_together(feed):
    got = {r.userid: tuple(r)[1:] for r in buyers.rfm_segments(feed).collect()}
    assert got == {7: (day(2, 9), 2, 150, 1, 2, 4), 8: (day(2, 9), 2, 50, 1, 2, 2), 9: (day(4, 9), 1, 0, 4, 1, 1)}


def test_segments_of_nobody(spark):
    assert buyers.rfm_segments(spark.createDataFrame([], PAYMENTS)).collect() == []


def test_running_equals_a_window_over_the_whole_key(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 1, 1, 2]), rng.randrange(40), rng.randrange(9)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, o int, v long")
    for how, total in (("sum", F.sum), ("max", F.max)):
        for backwards in (False, True):
            order = F.col("o").desc() if backwards else F.col("o")
            want = df.withColumn("r", total("v").over(Window.partitionBy("k").orderBy(order)))
            assert multiset(running(df, ["k"], "o", {"r": "v"}, how, backwards)) == multiset(want)


def test_running_over_keys_of_any_size(spark, monkeypatch):
    """Keys with too many rows for one task are put in order by several and give the same totals."""
    monkeypatch.setattr(running_totals, "ROWS_PER_KEY", 50)
    test_running_equals_a_window_over_the_whole_key(spark)


def test_running_moves_rows_of_ordinary_keys_once(spark):
    df = spark.range(300).selectExpr("id % 100 AS k", "id AS o", "1 AS v")
    plan = running(df, ["k"], "o", {"r": "v"})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.fixture(scope="module")
def sessions(spark):
    """User 1 comes by mail, search and mail again, and buys twice; session c is shared with user 2."""
    owners = [(1, "a", "mail"), (1, "b", "search"), (1, "c", None), (2, "c", "mail"), (2, "c", "mail"), (3, "d", "mail"), (None, "e", "mail")]
    times = [("a", day(1)), ("a", day(2)), ("b", day(3)), ("c", day(4)), ("d", None), ("e", day(4))]
    ends = [("a", day(1, 1)), ("a", day(1, 2)), ("b", day(3)), ("c", day(6)), ("d", day(5)), ("e", day(4, 1))]
    spent = [("b", False, 10), ("b", False, 10), ("c", None, 30), ("d", False, 5), ("x", False, 7), ("c", True, None)]
    schemas = (USER_SESSION_CHANNEL, SESSION_TIMESTAMP, SESSION_END, SESSION_TRANSACTION)
    return [spark.createDataFrame(rows, schema) for rows, schema in zip((owners, times, ends, spent), schemas, strict=True)]


def test_credit_of_first_last_and_all_visits(sessions):
    owners, times, _, spent = sessions
    got = {r.channel: (r.first_touch, r.last_touch, pytest.approx(r.even_share)) for r in visits.channel_attribution(owners, times, spent).collect()}
    # User 1 spends 10 after (mail, search) and 30 after (mail, search, none); user 2 spends 30 after (mail).
    assert got == {"mail": (70, 30, 45.0), "search": (0, 10, 15.0), None: (0, 30, 10.0)}


@pytest.mark.parametrize("rows_per_key", [1, 100_000])
def test_credit_of_visits_at_the_same_moment(spark, monkeypatch, rows_per_key):
    """The session id, then the channel decides, a missing channel first; repeated rows and missing values do not matter."""
    monkeypatch.setattr(running_totals, "ROWS_PER_KEY", rows_per_key)
    owners = [(1, "b", "mail"), (1, "b", None), (1, "b", None), (1, "a", "search"), (1, "a", "ads"), (1, "z", "late"), (2, "z", "late"), (None, "a", "x")]
    times = [("a", day(1)), ("b", day(1)), ("b", day(2)), ("b", None), ("z", day(3))]
    spent = [("a", False, 8), ("a", False, 8), ("a", True, 8), ("b", None, 4), ("b", False, None), ("none", False, 9)]
    tables = zip((owners, times, spent), (USER_SESSION_CHANNEL, SESSION_TIMESTAMP, SESSION_TRANSACTION), strict=True)
    got = multiset(visits.channel_attribution(*[spark.createDataFrame(rows, schema) for rows, schema in tables]))
    # All 20 are spent at the moment of four visits; nothing is spent after the late one.
    assert got == [("ads", 20, 0, 5.0), ("mail", 0, 20, 5.0), ("search", 0, 0, 5.0), (None, 0, 0, 5.0)]


def test_most_open_sessions(sessions):
    _, times, ends, _ = sessions
    got = multiset(visits.peak_concurrent_sessions(times, ends))
    # Session b has no length; c stays open over all of 5 March and ends with its last moment.
    assert got == [(day(1).date(), 1, day(1)), (day(4).date(), 2, day(4)), (day(5).date(), 1, day(5))]


def test_median_length_lies_between_the_middle_sessions(sessions):
    owners, times, ends, _ = sessions
    got = {r.channel: tuple(r)[1:] for r in visits.session_length_by_channel(owners, times, ends).collect()}
    hour, two_days = 3600.0, 172800.0
    assert got == {"mail": (3, (3 * hour + two_days) / 3, 2 * hour), "search": (1, 0.0, 0.0), None: (1, two_days, two_days)}


def test_accounts_are_linked_over_several_sessions(spark):
    rows = [(5, "a"), (4, "a"), (4, "b"), (9, "b"), (9, "b"), (7, "c"), (None, "c"), (None, "a"), (2, "d"), (3, "d"), (8, "d")]
    owners = spark.createDataFrame([(u, s, None) for u, s in rows], USER_SESSION_CHANNEL)
    assert multiset(visits.linked_accounts(owners)) == [(2, 2, 3), (3, 2, 3), (4, 4, 3), (5, 4, 3), (7, 7, 1), (8, 2, 3), (9, 4, 3)]


def test_revenue_is_explained(spark, sessions):
    owners, times, _, spent = sessions
    channel = spark.createDataFrame([("mail",)], "channel string")
    got = multiset(revenue.revenue_reconciliation(channel, owners, times, spent))
    assert got == [("no_owner", 1, 7, 0), ("once", 1, 5, 5), ("repeated", 1, 30, 60), ("unlisted_channel", 2, 20, 0)]


def test_readout_without_users(spark, sessions):
    owners, _, _, spent = sessions
    got = buyers.experiment_readout(owners.where("userid = 1"), spent, F.col("userid") % 2 == 0).collect()
    assert [tuple(r) for r in got] == [("buyer", 0, 1, None, 1.0, None, None), ("revenue", 0, 1, None, 40.0, None, None)]


def test_return_scores_ignore_what_comes_later(spark, data_root):
    folder = f"{data_root}/sf0.001"
    owners, times = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("user_session_channel", "session_timestamp"))
    cutoff = dt.datetime(2020, 10, 1)
    everything = returns.return_scores(owners, times, cutoff)
    scores = {r.userid: pytest.approx(r.score) for r in everything.collect()}
    assert scores == {r.userid: r.score for r in returns.return_scores(owners, times.where(F.col("ts") < F.lit(cutoff)), cutoff).collect()}
    assert returns.return_scores(owners, times.limit(0), cutoff).count() == 0


def test_text_that_closes_a_bracket_is_no_json(spark):
    texts = ["{}", "{}] x", "{}} x", '{"a": 1}, "v": {}', "1", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json("t")).collect()
    assert [r[0] for r in got] == [True, False, False, False, True, False, False]


def test_pairs_of_a_buyer_of_many_shops_are_made_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(buyers, "PAIRS_PER_TASK", 500, raising=False)
    many = spark.range(100).selectExpr("1L AS userid", "concat('s', id) AS shop", "3L AS buyers")
    few = spark.createDataFrame([(2, "s1", 3), (2, "s2", 3), (3, "s1", 3)], many.schema)
    pairs = buyers.shop_pairs(many.union(few))
    counts = {(r.shop_a, r.shop_b): r["count"] for r in pairs.groupBy("shop_a", "shop_b").count().collect()}
    names = sorted(f"s{i}" for i in range(100))
    assert counts == {(a, b): 1 + ((a, b) == ("s1", "s2")) for i, a in enumerate(names) for b in names[i + 1 :]}
    by_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert max(by_task) < 0.6 * sum(by_task)
