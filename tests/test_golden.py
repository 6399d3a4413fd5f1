"""Reports on the hand-made data set, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sessionworks.plans import activity, channels, cohorts, revenue
from tests.golden import golden_tables

D = Decimal
M = dt.datetime


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_active_users(golden):
    _, usc, times, _ = golden
    assert rows(activity.monthly_active_users(usc, times)) == [("2019-05", 3), ("2019-06", 2), ("2019-08", 2)]


def test_top_users_breaks_ties_by_userid(golden):
    _, usc, _, txns = golden
    got = [tuple(r) for r in revenue.top_users_by_revenue(usc, txns, k=2).collect()]
    assert got == [(1, 180), (2, 70)]


def test_channel_month_summary(golden):
    channel, usc, times, txns = golden
    assert rows(channels.channel_month_summary(channel, usc, times, txns)) == rows_of(
        [
            ("2019-05", "Google", 3, 1, D("33.33"), 150, 100),
            ("2019-06", "Youtube", 2, 1, D("50.00"), 30, None),
            ("2019-08", "Google", 1, 1, D("100.00"), 70, None),
            (None, "Youtube", 1, 0, D("0.00"), None, None),
            (None, "tiktok", 0, 0, None, None, None),
        ]
    )


def test_channel_month_purchases(golden):
    channel, usc, times, txns = golden
    assert rows(channels.channel_month_purchases(channel, usc, times, txns)) == rows_of(
        [
            ("Google", M(2019, 5, 1), 3, 2, D("66.67"), 150, 100),
            ("Google", M(2019, 8, 1), 1, 1, D("100.00"), 70, 70),
            ("Youtube", M(2019, 6, 1), 2, 1, D("50.00"), 30, 0),
            ("Youtube", None, 1, 0, D("0.00"), None, None),
            ("tiktok", None, 0, 0, D("0.00"), None, None),
        ]
    )


def test_cohort_retention_counts_calendar_months(golden):
    _, usc, times, _ = golden
    assert rows(cohorts.cohort_retention(usc, times)) == rows_of(
        [(M(2019, 5, 1), 1, 3), (M(2019, 5, 1), 2, 1), (M(2019, 5, 1), 4, 2), (M(2019, 6, 1), 1, 1)]
    )


def test_cohort_matrix_counts_observed_months(golden):
    _, usc, times, _ = golden
    got = [tuple(r) for r in cohorts.cohort_matrix(usc, times).collect()]
    assert got == [("2019-05", 3, 1, 2), ("2019-06", 1, 0, None), ("2019-08", 0, None, None)]


def test_new_users_by_month_keeps_zero(golden):
    _, usc, times, _ = golden
    assert rows(cohorts.new_users_by_month(usc, times)) == [("2019-05", 3), ("2019-06", 1), ("2019-08", 0)]


def test_active_months_skip_orphan_timestamp(golden):
    _, usc, times, _ = golden
    assert [r.month for r in activity.active_months(usc, times).collect()] == ["2019-05", "2019-06", "2019-08"]


def test_monthly_churn(golden):
    _, usc, times, _ = golden
    # May: users 1, 2, 3, of whom 1 returns in June; June: 1 and 4, nobody in July.
    assert rows(activity.monthly_churn(usc, times)) == [
        ("2019-05", 3, 1, 2),
        ("2019-06", 2, 0, 2),
        ("2019-08", 2, 0, 2),
    ]


def test_transactions_without_session(golden, spark):
    _, usc, _, txns = golden
    extra = spark.createDataFrame([("zz", None, 5), ("zz", None, 5)], txns.schema)
    got = revenue.transactions_without_session(txns.unionByName(extra), usc)
    assert rows(got) == [("zz", None, 5), ("zz", None, 5)]


def test_repeated_session_rows_multiply_revenue(golden, spark):
    channel, usc, times, txns = golden
    doubled = usc.unionByName(usc.filter(F.col("sessionid") == "s01"))
    summary = channels.channel_month_summary(channel, doubled, times, txns)
    may = summary.filter((F.col("month") == "2019-05") & (F.col("channel") == "Google")).first()
    assert (may.unique_users, may.gross_revenue, may.net_revenue) == (3, 250, 200)


def rows_of(values):
    return sorted(values, key=repr)


def test_first_week_return_ends_after_168_hours(spark):
    first = dt.datetime(2020, 1, 1, 10)
    later = {1: dt.timedelta(hours=168), 2: dt.timedelta(hours=168, microseconds=1), 3: dt.timedelta(0), 4: dt.timedelta(microseconds=1)}
    usc = [(user, f"{user}{x}", "c") for user in later for x in "ab"] + [(5, "5a", "c"), (5, "5a", "c"), (None, "1a", "c")]
    times = [(f"{u}a", first) for u in [*later, 5]] + [(f"{u}b", first + gap) for u, gap in later.items()]
    out = cohorts.first_week_return(
        spark.createDataFrame(usc, "userid long, sessionid string, channel string"),
        spark.createDataFrame(times, "sessionid string, ts timestamp_ntz"),
    )
    assert [tuple(r) for r in out.collect()] == [("2020-01", 5, 2)]
