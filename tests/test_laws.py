"""Laws that tie the reports to each other, checked on the generated and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionworks import jobs
from sessionworks.functions import month_text
from sessionworks.plans import payments as pay
from sessionworks.plans import revenue
from sessionworks.sources.tables import RawTables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_cohort_sizes_add_up_to_users(spark, tables_dir):
    users = jobs.user_cohorts(spark, tables_dir).count()
    new = jobs.new_users_by_month(spark, tables_dir).agg(F.sum("new_users")).first()[0]
    first_months = jobs.cohort_retention(spark, tables_dir).filter(F.col("month_n") == 1)
    assert new == users == first_months.agg(F.sum("unique_users")).first()[0]


def test_retention_by_visit_month_is_monthly_active_users(spark, tables_dir):
    retention = jobs.cohort_retention(spark, tables_dir)
    visit = F.add_months(F.col("cohort_month").cast("date"), F.col("month_n") - 1)
    by_month = as_dict(
        retention.groupBy(month_text(visit).alias("month")).agg(F.sum("unique_users").alias("n")), ["month"], "n"
    )
    mau = {r.month: r.mau for r in jobs.monthly_active_users(spark, tables_dir).collect() if r.month is not None}
    assert {m: by_month.get((m,), 0) for m in mau} == mau
    assert {k[0] for k in by_month} <= set(mau)


def test_channel_cohorts_sum_to_cohorts(spark, tables_dir):
    split = jobs.channel_cohort_retention(spark, tables_dir).groupBy("cohort_month", "month_n").agg(
        F.sum("unique_users").alias("n")
    )
    assert as_dict(split, ["cohort_month", "month_n"], "n") == as_dict(
        jobs.cohort_retention(spark, tables_dir), ["cohort_month", "month_n"], "unique_users"
    )


def test_funnel_laws(spark, tables_dir):
    no_negative = RawTables(spark, tables_dir).txns.filter(F.col("amount") < 0).isEmpty()
    for r in jobs.channel_month_summary(spark, tables_dir).collect():
        assert r.paid_users <= r.unique_users
        if no_negative and r.net_revenue is not None:
            assert r.net_revenue <= r.gross_revenue
    for r in jobs.returning_users_by_month(spark, tables_dir).collect():
        assert r.new_users + r.returning_users == r.active_users
    for r in jobs.monthly_churn(spark, tables_dir).collect():
        assert r.retained_users + r.churned_users == r.active_users
    for r in jobs.first_week_return(spark, tables_dir).collect():
        assert r.returned_7d <= r.users


def test_weekly_users_cover_daily_users(spark, tables_dir):
    daily = jobs.daily_active_users(spark, tables_dir).withColumn("week_start", F.trunc("day", "week"))
    peak = as_dict(daily.groupBy("week_start").agg(F.max("dau").alias("m")), ["week_start"], "m")
    weekly = as_dict(jobs.weekly_active_users(spark, tables_dir), ["week_start"], "wau")
    assert set(peak) == set(weekly)
    assert all(weekly[k] >= v for k, v in peak.items())


def test_counts_partition_the_rows(spark, tables_dir):
    t = RawTables(spark, tables_dir)
    counts = as_dict(jobs.session_count_by_channel_list(spark, tables_dir), ["membership"], "sessions")
    nulls = t.usc.filter(F.col("channel").isNull()).count()
    assert counts[("in",)] + counts[("not_in",)] + nulls == t.usc.count()
    flags = as_dict(jobs.refund_flag_counts(spark, tables_dir), ["predicate"], "rows")
    rows = t.txns.count()
    assert flags[("is_true",)] + flags[("is_not_true",)] == rows == flags[("is_false",)] + flags[("is_not_false",)]
    coverage = jobs.session_coverage(spark, tables_dir).agg(F.sum("sessions")).first()[0]
    assert coverage == t.usc.select("sessionid").union(t.times.select("sessionid")).distinct().count()


def test_revenue_profile_matches_ranking(spark, tables_dir):
    t = RawTables(spark, tables_dir)
    every_user = t.usc.select("userid").distinct().count()
    ranking = revenue.top_users_by_revenue(t.usc, t.txns, k=every_user)
    profile = as_dict(jobs.user_revenue_profile(spark, tables_dir), ["userid"], "gross_revenue")
    for r in ranking.filter(F.col("userid").isNotNull()).collect():
        assert profile[(r.userid,)] == r.gross_revenue


def test_payment_report_laws(spark, tables_dir):
    t = RawTables(spark, tables_dir)
    approved = pay.approved_payments(t.payments).count()
    by_hour = jobs.payments_by_hour(spark, tables_dir)
    assert by_hour.agg(F.sum("payments")).first()[0] == approved
    per_user = jobs.payments_by_hour_per_user(spark, tables_dir).groupBy("hour").agg(F.sum("payments").alias("n"))
    assert as_dict(per_user, ["hour"], "n") == as_dict(by_hour, ["hour"], "payments")
    spend = as_dict(jobs.monthly_spend(spark, tables_dir), ["month"], "amount")
    user_spend = jobs.monthly_spend_per_user(spark, tables_dir).groupBy("month").agg(F.sum("amount").alias("a"))
    assert as_dict(user_spend, ["month"], "a") == spend


def test_later_cutoff_never_loses_a_payment(spark, tables_dir):
    t = RawTables(spark, tables_dir)
    earlier = pay.current_payments(t.payments, dt.datetime(2020, 3, 1)).select("payment_id")
    later = pay.current_payments(t.payments, dt.datetime(2020, 9, 1)).select("payment_id")
    assert earlier.subtract(later).isEmpty()


def test_recent_payments_window(spark, tables_dir):
    from tests.sqlcheck import duckdb_rows, rows_of

    now = dt.datetime(2020, 6, 15, 12, 0)
    got = pay.recent_payments(RawTables(spark, tables_dir).payments, now=now)
    _, want = duckdb_rows(
        "SELECT * FROM payments WHERE received_at > TIMESTAMP '2020-06-14 12:00:00' "
        "AND received_at <= TIMESTAMP '2020-06-15 12:00:00'",
        tables_dir,
    )
    assert sorted(rows_of(got.collect()), key=repr) == sorted(rows_of(want), key=repr)
    assert len(want) > 0


def test_cohort_matrix_agrees_with_its_cells(spark, tables_dir):
    wide = jobs.cohort_matrix(spark, tables_dir)
    cell_rows = jobs.cohort_matrix_cells(spark, tables_dir)
    months = sorted(r.cohort_month for r in cell_rows.filter(F.col("position") == 1).collect())
    assert wide.columns == ["cohort_month", *[f"month{i}" for i in range(1, len(months) + 1)]]
    rows = wide.collect()
    assert [r.cohort_month for r in rows] == months
    cells = as_dict(cell_rows, ["cohort_month", "position"], "users")
    new = as_dict(jobs.new_users_by_month(spark, tables_dir), ["month"], "new_users")
    for i, r in enumerate(rows):
        assert r.month1 == new[(r.cohort_month,)]
        for p in range(1, len(months) + 1):
            value = r[f"month{p}"]
            if p <= len(months) - i:
                assert value == cells[(r.cohort_month, p)]
            else:
                assert value is None
