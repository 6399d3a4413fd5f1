"""Approximate reports stay within 5% of exact; plans stay on the JVM and push filters down."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from sessionworks import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_active_users_estimate_within_5_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {r.month: r.mau for r in jobs.monthly_active_users(spark, d).collect()}
    approx = {r.month: r.mau_estimate for r in jobs.monthly_active_users_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, n, approx[month])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_channel_users_estimate_within_5_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {(r.month, r.channel): r.unique_users for r in jobs.channel_month_summary(spark, d).collect()}
    approx = {(r.month, r.channel): r.unique_users_estimate for r in jobs.channel_month_users_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        if n == 0:
            assert approx[key] == 0
        else:
            assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


REPORTS = [
    "monthly_active_users",
    "channel_month_summary",
    "channel_month_purchases",
    "cohort_retention",
    "cohort_matrix_cells",
    "first_week_return",
    "user_revenue_profile",
    "top_shops_by_month",
    "payment_detail_fields",
    "payment_approval_delay",
    "payments_snapshot_diff",
    "latest_session_per_user",
    "validate_session_tables",
]


def plan_text(df, mode: str = "extended") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plans_have_no_python_or_cartesian_steps(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_month_range_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.users_in_month(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text


def test_snapshot_cutoff_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.payments_snapshot_diff(spark, f"{data_root}/sf0.01"))
    assert "LessThanOrEqual(received_at," in text


def test_top_shops_keep_k_rows_per_task_before_the_shuffle(spark, data_root):
    text = plan_text(jobs.top_shops_by_month(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_channel_list_is_broadcast_into_a_semi_join(spark, data_root):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.channel_month_summary(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_spend_reports_do_not_read_the_detail_text(spark, data_root):
    for name in ["payments_by_hour", "monthly_spend", "top_shops_by_month"]:
        text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"), mode="formatted")
        schemas = re.findall(r"ReadSchema: struct<[^>]*>", text)
        assert schemas and all("detail" not in r for r in schemas), (name, schemas)
