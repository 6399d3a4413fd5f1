"""Reports give the same rows whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionworks import jobs
from sessionworks.plans.payments import current_payments, recent_payments
from sessionworks.sources.tables import PAYMENTS
from sessionworks.warehouse.late_days import reload_late_days
from tests.warehouse_helpers import fresh_namespace, multiset

T = dt.datetime

REPORTS = [
    "monthly_active_users",
    "weekly_active_users",
    "daily_active_users",
    "cohort_retention",
    "channel_month_summary",
    "payments_by_hour",
    "payment_approval_delay",
    "late_arrivals_by_day",
    "sessions_by_local_weekday_hour",
    "users_in_month",
    "sessions_between",
    "payments_snapshot_diff",
    "rfm_segments",
    "return_scores",
    "channel_sessions_forecast",
    "session_length_by_channel",
    "payments_daily_incremental",
    "payments_backfill",
]


def rounded(df):
    """Rows with the digits of fractions that do not depend on the order of addition."""
    return multiset(df.select([F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes]))


@pytest.mark.parametrize("zone", ["America/Santiago", "Asia/Kolkata", "America/Los_Angeles"])
def test_reports_ignore_session_time_zone(spark, data_root, zone):
    d = f"{data_root}/odd"
    previous = spark.conf.get("spark.sql.session.timeZone")
    utc = {name: rounded(getattr(jobs, name)(spark, d)) for name in REPORTS}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name in REPORTS:
            assert rounded(getattr(jobs, name)(spark, d)) == utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_time_parameters_are_utc(spark, zone):
    rows = [(1, T(2020, 3, 8, 2, 30)), (2, T(2020, 3, 8, 3, 30)), (3, T(2020, 3, 9, 2, 30))]
    payments = spark.createDataFrame([(i, 1, "s", "c", 1, "approved", at, at, "{}") for i, at in rows], PAYMENTS)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        now = T(2020, 3, 9, 2, 30)
        assert sorted(r.payment_id for r in recent_payments(payments, now).collect()) == [2, 3]
        assert [r.payment_id for r in current_payments(payments, T(2020, 3, 8, 2, 30)).collect()] == [1]
        table = f"{fresh_namespace(spark)}.payments"
        reload_late_days(payments, table, "paid_at", "received_at", now=T(2020, 3, 8, 3, 30))
        assert [r.payment_id for r in spark.table(table).collect()] == [1]
        reloaded = reload_late_days(payments, table, "paid_at", "received_at", now=now)
        assert multiset(reloaded) == [(dt.date(2020, 3, 8), 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
