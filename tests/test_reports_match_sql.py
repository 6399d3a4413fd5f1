"""Every report with a SQL statement of its result matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from sessionworks import jobs
from sessionworks.plans import activity, buyers, channels, cohorts, payments, revenue, visits
from tests.sqlcheck import assert_same

REPORTS = {
    "monthly_active_users": (jobs.monthly_active_users, activity.MONTHLY_ACTIVE_USERS_SQL, False),
    "daily_active_users": (jobs.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL, False),
    "weekly_active_users": (jobs.weekly_active_users, activity.WEEKLY_ACTIVE_USERS_SQL, False),
    "active_months": (jobs.active_months, activity.ACTIVE_MONTHS_SQL, True),
    "users_in_month": (jobs.users_in_month, activity.USERS_IN_MONTH_SQL, True),
    "monthly_churn": (jobs.monthly_churn, activity.MONTHLY_CHURN_SQL, False),
    "latest_session_per_user": (jobs.latest_session_per_user, activity.LATEST_SESSION_PER_USER_SQL, False),
    "sessions_between": (jobs.sessions_between, activity.SESSIONS_BETWEEN_SQL, False),
    "sessions_by_local_weekday_hour": (
        jobs.sessions_by_local_weekday_hour,
        activity.SESSIONS_BY_LOCAL_WEEKDAY_HOUR_SQL,
        False,
    ),
    "sessions_by_id_prefix": (jobs.sessions_by_id_prefix, activity.SESSIONS_BY_ID_PREFIX_SQL, False),
    "session_coverage": (jobs.session_coverage, activity.SESSION_COVERAGE_SQL, False),
    "session_facts": (jobs.session_facts, channels.SESSION_FACTS_SQL, False),
    "channel_month_summary": (jobs.channel_month_summary, channels.CHANNEL_MONTH_SUMMARY_SQL, False),
    "channel_month_purchases": (jobs.channel_month_purchases, channels.CHANNEL_MONTH_PURCHASES_SQL, False),
    "known_channels": (jobs.known_channels, channels.KNOWN_CHANNELS_SQL, False),
    "conflicting_session_rows": (jobs.conflicting_session_rows, channels.CONFLICTING_SESSION_ROWS_SQL, False),
    "channel_name_variants": (jobs.channel_name_variants, channels.CHANNEL_NAME_VARIANTS_SQL, False),
    "returning_users_by_month": (jobs.returning_users_by_month, cohorts.RETURNING_USERS_BY_MONTH_SQL, False),
    "validate_session_tables": (jobs.validate_session_tables, jobs.VALIDATE_SESSION_TABLES_SQL, False),
    "session_count_by_channel_list": (
        jobs.session_count_by_channel_list,
        channels.SESSION_COUNT_BY_CHANNEL_LIST_SQL,
        False,
    ),
    "top_users_by_revenue": (jobs.top_users_by_revenue, revenue.TOP_USERS_BY_REVENUE_SQL, True),
    "user_revenue_profile": (jobs.user_revenue_profile, revenue.USER_REVENUE_PROFILE_SQL, False),
    "amount_bands": (jobs.amount_bands, revenue.AMOUNT_BANDS_SQL, False),
    "refund_flag_counts": (jobs.refund_flag_counts, revenue.REFUND_FLAG_COUNTS_SQL, False),
    "transactions_without_session": (
        jobs.transactions_without_session,
        revenue.TRANSACTIONS_WITHOUT_SESSION_SQL,
        False,
    ),
    "user_cohorts": (jobs.user_cohorts, cohorts.USER_COHORTS_SQL, False),
    "new_users_by_month": (jobs.new_users_by_month, cohorts.NEW_USERS_BY_MONTH_SQL, False),
    "cohort_retention": (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL, False),
    "cohort_matrix_cells": (jobs.cohort_matrix_cells, cohorts.COHORT_MATRIX_CELLS_SQL, False),
    "first_week_return": (jobs.first_week_return, cohorts.FIRST_WEEK_RETURN_SQL, False),
    "channel_cohort_retention": (jobs.channel_cohort_retention, cohorts.CHANNEL_COHORT_RETENTION_SQL, False),
    "cohort_revenue": (jobs.cohort_revenue, cohorts.COHORT_REVENUE_SQL, False),
    "payments_current_snapshot": (jobs.payments_current_snapshot, payments.PAYMENTS_CURRENT_SNAPSHOT_SQL, False),
    "payments_by_hour": (jobs.payments_by_hour, payments.PAYMENTS_BY_HOUR_SQL, False),
    "payments_by_hour_per_user": (jobs.payments_by_hour_per_user, payments.PAYMENTS_BY_HOUR_PER_USER_SQL, False),
    "monthly_spend": (jobs.monthly_spend, payments.MONTHLY_SPEND_SQL, False),
    "monthly_spend_per_user": (jobs.monthly_spend_per_user, payments.MONTHLY_SPEND_PER_USER_SQL, False),
    "monthly_spend_by_category": (jobs.monthly_spend_by_category, payments.MONTHLY_SPEND_BY_CATEGORY_SQL, False),
    "top_shops_by_month": (jobs.top_shops_by_month, payments.TOP_SHOPS_BY_MONTH_SQL, False),
    "payments_snapshot_diff": (jobs.payments_snapshot_diff, payments.PAYMENTS_SNAPSHOT_DIFF_SQL, False),
    "payment_detail_fields": (jobs.payment_detail_fields, payments.PAYMENT_DETAIL_FIELDS_SQL, False),
    "payment_approval_delay": (jobs.payment_approval_delay, payments.PAYMENT_APPROVAL_DELAY_SQL, False),
    "late_arrivals_by_day": (jobs.late_arrivals_by_day, payments.LATE_ARRIVALS_BY_DAY_SQL, False),
    "shop_name_like": (jobs.shop_name_like, payments.SHOP_NAME_LIKE_SQL, False),
    "shop_name_ilike": (jobs.shop_name_ilike, payments.SHOP_NAME_ILIKE_SQL, False),
    "session_length_by_channel": (jobs.session_length_by_channel, visits.SESSION_LENGTH_BY_CHANNEL_SQL, False),
    "peak_concurrent_sessions": (jobs.peak_concurrent_sessions, visits.PEAK_CONCURRENT_SESSIONS_SQL, False),
    "channel_traffic_alerts": (jobs.channel_traffic_alerts, visits.CHANNEL_TRAFFIC_ALERTS_SQL, False),
    "channel_attribution": (jobs.channel_attribution, visits.CHANNEL_ATTRIBUTION_SQL, False),
    "payment_last_visit": (jobs.payment_last_visit, visits.PAYMENT_LAST_VISIT_SQL, False),
    "rfm_segments": (jobs.rfm_segments, buyers.RFM_SEGMENTS_SQL, False),
    "shop_affinity": (jobs.shop_affinity, buyers.SHOP_AFFINITY_SQL, False),
    "revenue_reconciliation": (jobs.revenue_reconciliation, revenue.REVENUE_RECONCILIATION_SQL, False),
    "payments_history": (jobs.payments_history, payments.PAYMENTS_HISTORY_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, name, folder):
    job, sql, ordered = REPORTS[name]
    tables_dir = f"{data_root}/{folder}"
    assert_same(job(spark, tables_dir), sql, tables_dir, ordered=ordered)
