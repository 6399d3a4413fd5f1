"""Job entry points: one function per report or load, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet dataset per raw table
(``channel``, ``user_session_channel``, ``session_timestamp``,
``session_transaction``, ``session_end``, ``payments``, ``name_gender_lines``). Each report
job reads the raw tables it needs and returns the report as a lazy
DataFrame; parameters take their documented defaults. Load jobs write to a
fresh namespace under the session's shared folder and return what the
target holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionworks.operators import validate_table
from sessionworks.plans import activity, buyers, channels, cohorts, forecast, payments, periods, ranges, returns, revenue, visits
from sessionworks.session import run_database, run_folder
from sessionworks.sources.tables import SCHEMAS, RawTables
from sessionworks.warehouse.copy import copy_tables
from sessionworks.warehouse.csv_loads import bulk_load_csv, dedup_by_key, load_csv_file
from sessionworks.warehouse.loads import apply_versions_by_day, backfill, incremental_load
from sessionworks.warehouse.publish import publish, publish_together, require_rows, require_unique
from sessionworks.warehouse.tables import create_namespace, create_table

DEFAULT_MONTH = "2020-06"


def _tables(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


def _with_column(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, data_type)])


def _namespace(spark: SparkSession, namespace: str | None, purpose: str) -> str:
    if namespace is None:
        return run_database(spark, purpose)
    create_namespace(spark, namespace)
    return namespace


def _ensure_table(spark: SparkSession, name: str, schema: T.StructType, partition_by=()) -> None:
    if not spark.catalog.tableExists(name):
        create_table(spark, name, schema, partition_by)


# ---------------------------------------------------------------- activity


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.monthly_active_users(t.usc, t.times)


def monthly_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.monthly_active_users_approx(t.usc, t.times)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.daily_active_users(t.usc, t.times)


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.weekly_active_users(t.usc, t.times)


def active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.active_months(t.usc, t.times)


def users_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.users_in_month(t.usc, t.times, DEFAULT_MONTH)


def monthly_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.monthly_churn(t.usc, t.times)


def latest_session_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.latest_session_per_user(t.usc, t.times)


def sessions_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sessions_between(_tables(spark, tables_dir).times)


def sessions_by_local_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sessions_by_local_weekday_hour(_tables(spark, tables_dir).times)


def sessions_by_id_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sessions_by_id_prefix(_tables(spark, tables_dir).usc)


def session_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.session_coverage(t.usc, t.times)


# ---------------------------------------------------------------- channels


def session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return channels.session_facts(t.usc, t.times, t.txns)


def channel_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return channels.channel_month_summary(t.channel, t.usc, t.times, t.txns)


def channel_month_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return channels.channel_month_purchases(t.channel, t.usc, t.times, t.txns)


def channel_month_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return channels.channel_month_users_approx(t.channel, t.usc, t.times)


def conflicting_session_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channels.conflicting_session_rows(_tables(spark, tables_dir).usc)


def channel_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return channels.channel_name_variants(t.channel, t.usc)


def known_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return channels.known_channels(t.channel, t.usc)


def session_count_by_channel_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channels.session_count_by_channel_list(_tables(spark, tables_dir).usc)


# ---------------------------------------------------------------- revenue


def top_users_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.top_users_by_revenue(t.usc, t.txns)


def user_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.user_revenue_profile(t.usc, t.times, t.txns)


def amount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.amount_bands(_tables(spark, tables_dir).txns)


def refund_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.refund_flag_counts(_tables(spark, tables_dir).txns)


def transactions_without_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.transactions_without_session(t.txns, t.usc)


# ---------------------------------------------------------------- cohorts


def user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohorts.user_cohorts(t.usc, t.times)


def new_users_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohorts.new_users_by_month(t.usc, t.times)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohorts.cohort_retention(t.usc, t.times)


def cohort_matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohorts.cohort_matrix_cells(t.usc, t.times)


def returning_users_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohorts.returning_users_by_month(t.usc, t.times)


def first_week_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohorts.first_week_return(t.usc, t.times)


def channel_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohorts.channel_cohort_retention(t.usc, t.times)


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cohorts.cohort_revenue(t.usc, t.times, t.txns)


# ---------------------------------------------------------------- payments


def payments_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.current_payments(_tables(spark, tables_dir).payments)


def payments_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payments_by_hour(_tables(spark, tables_dir).payments)


def payments_by_hour_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payments_by_hour_per_user(_tables(spark, tables_dir).payments)


def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.monthly_spend(_tables(spark, tables_dir).payments)


def monthly_spend_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.monthly_spend_per_user(_tables(spark, tables_dir).payments)


def monthly_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.monthly_spend_by_category(_tables(spark, tables_dir).payments)


def top_shops_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.top_shops_by_month(_tables(spark, tables_dir).payments)


def payments_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payments_snapshot_diff(_tables(spark, tables_dir).payments)


def payment_detail_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_detail_fields(_tables(spark, tables_dir).payments)


def payment_approval_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_approval_delay(_tables(spark, tables_dir).payments)


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.late_arrivals_by_day(_tables(spark, tables_dir).payments)


def recent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.recent_payments(_tables(spark, tables_dir).payments)


def shop_name_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.shop_name_like(_tables(spark, tables_dir).payments)


def shop_name_ilike(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.shop_name_ilike(_tables(spark, tables_dir).payments)


# ---------------------------------------------------------------- checks

SESSION_TABLE_KEYS = {
    "channel": ["channel"],
    "user_session_channel": ["sessionid"],
    "session_timestamp": ["sessionid"],
    "session_transaction": ["sessionid"],
    "payments": ["payment_id"],
}


def _validation_sql(table: str, keys: list[str]) -> str:
    key_cols = ", ".join(keys)
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    parts = [
        f"SELECT '{table}' AS table_name, 'empty' AS check_name, "
        f"CAST(CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM {table}",
        f"SELECT '{table}', 'duplicate_key', (SELECT COUNT(*) FROM (SELECT {key_cols} FROM {table} "
        f"WHERE {present} GROUP BY {key_cols} HAVING COUNT(*) > 1))",
    ]
    parts += [
        f"SELECT '{table}', 'null_{f.name}', COUNT(*) FILTER (WHERE {f.name} IS NULL) FROM {table}"
        for f in SCHEMAS[table].fields
    ]
    return "\nUNION ALL\n".join(parts)


VALIDATE_SESSION_TABLES_SQL = "\nUNION ALL\n".join(
    _validation_sql(name, keys) for name, keys in SESSION_TABLE_KEYS.items()
)


def validate_session_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emptiness, repeated keys and NULLs of the job inputs, one row per table and check."""
    t = _tables(spark, tables_dir)
    results = [validate_table(getattr(t, name), name, keys) for name, keys in SESSION_TABLE_KEYS.items()]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- visits and buyers

RETURN_CUTOFF = dt.datetime(2020, 10, 1)


def session_length_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return visits.session_length_by_channel(t.usc, t.times, t.ends)


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return visits.peak_concurrent_sessions(t.times, t.ends)


def channel_traffic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return visits.channel_traffic_alerts(t.channel, t.usc, t.times)


def channel_sessions_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2020, 10, 1)) -> DataFrame:
    t = _tables(spark, tables_dir)
    return forecast.channel_sessions_forecast(t.channel, t.usc, t.times, cutoff)


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return visits.channel_attribution(t.usc, t.times, t.txns)


def payment_last_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return visits.payment_last_visit(t.payments, t.usc, t.times)


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return visits.user_visits(t.usc, t.times)


def channel_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return visits.channel_paths(t.usc, t.times, t.txns)


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.linked_accounts(_tables(spark, tables_dir).usc)


def return_scores(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = RETURN_CUTOFF) -> DataFrame:
    """Each user's chance to come back within 30 days of a moment."""
    t = _tables(spark, tables_dir)
    return returns.return_scores(t.usc, t.times, cutoff)


def user_lifetime_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return returns.user_lifetime_curve(t.usc, t.times)


def revenue_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ranges.revenue_ranges(t.channel, t.usc, t.times, t.txns)


def payment_amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_amount_drift(_tables(spark, tables_dir).payments)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return revenue.revenue_reconciliation(t.channel, t.usc, t.times, t.txns)


def payments_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payments_history(_tables(spark, tables_dir).payments)


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.rfm_segments(_tables(spark, tables_dir).payments)


def shop_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.shop_affinity(_tables(spark, tables_dir).payments)


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved payments that return every week or every month."""
    return payments.recurring_payments(payments.approved_payments(_tables(spark, tables_dir).payments))


def similar_shop_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.similar_shop_names(_tables(spark, tables_dir).payments)


# ---------------------------------------------------------------- scheduled rebuilds and loads
#
# Load jobs write into ``namespace`` when one is given (created if missing),
# so a scheduled rerun replaces the same tables; without one they write into
# a fresh namespace stored under the session's shared folder
# (``spark.checkpoint.dir``). Each returns what its target holds after the run.

BACKFILL_START = dt.datetime(2020, 8, 10, 2, 0)
BACKFILL_NOW = dt.datetime(2020, 8, 13, 20, 0)
DEFAULT_LOGICAL_DATE = dt.date(2020, 6, 15)
COPIED_TABLES = ["user_session_channel", "session_timestamp", "session_transaction", "payments"]


def channel_summary_rebuild(
    spark: SparkSession, tables_dir: str, namespace: str | None = None, table: str = "channel_summary"
) -> DataFrame:
    """Replace the channel summary table with fresh rows, all or nothing."""
    t = _tables(spark, tables_dir)
    namespace = _namespace(spark, namespace, "analytics")
    summary = channels.channel_month_summary(t.channel, t.usc, t.times, t.txns)
    return publish(
        summary, f"{namespace}.{table}", checks=[require_rows, require_unique("month", "channel")]
    )


def nightly_warehouse_run(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Check that every input has rows, then replace all five summary tables together; ``table_name, rows`` for each."""
    t = _tables(spark, tables_dir)
    for name in ("channel", "user_session_channel", "session_timestamp", "session_transaction", "payments"):
        if getattr(t, name).isEmpty():
            raise ValueError(f"input table {name} has no rows")
    namespace = _namespace(spark, namespace, "analytics")
    reports = [channel_month_summary, monthly_active_users, cohort_retention, monthly_spend, user_revenue_profile]
    publish_together({f"{namespace}.{report.__name__}": report(spark, tables_dir) for report in reports})
    counts = [(report.__name__, spark.table(f"{namespace}.{report.__name__}").count()) for report in reports]
    return spark.createDataFrame(counts, "table_name string, rows long")


def period_active_users(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Store a sketch of each day's users per channel, then estimate the users of the last 7 and 28 days up to every day."""
    t = _tables(spark, tables_dir)
    daily = periods.add_daily_users(t.usc, t.times, f"{_namespace(spark, namespace, 'analytics')}.daily_users")
    return periods.period_active_users(daily, periods.last_days(daily))


def cohort_matrix(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Write the wide retention triangle as the cohort summary table."""
    t = _tables(spark, tables_dir)
    namespace = _namespace(spark, namespace, "analytics")
    return publish(cohorts.cohort_matrix(t.usc, t.times), f"{namespace}.summary_cohort")


def name_gender_csv_load(
    spark: SparkSession, tables_dir: str, file_name: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Load one delivered name/gender file (default: the first by name) into ``name_gender``."""
    lines = _tables(spark, tables_dir).name_gender_lines
    if file_name is None:
        file_name = lines.agg(F.min("file_name")).first()[0]
    namespace = _namespace(spark, namespace, "raw")
    return load_csv_file(lines, file_name, f"{namespace}.name_gender")


def name_gender_bulk_load(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Load every delivered file; malformed files are reported in ``name_gender_rejected``."""
    lines = _tables(spark, tables_dir).name_gender_lines
    namespace = _namespace(spark, namespace, "raw")
    load = bulk_load_csv(lines, f"{namespace}.name_gender_lines", f"{namespace}.name_gender_rejected")
    return load.loaded


def name_gender_dedup(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Bulk-load all files, then keep one row per name from the latest delivered line."""
    lines = _tables(spark, tables_dir).name_gender_lines
    namespace = _namespace(spark, namespace, "raw")
    load = bulk_load_csv(lines, f"{namespace}.name_gender_lines", f"{namespace}.name_gender_rejected")
    return dedup_by_key(
        load.loaded, ["name"], ["file_name", "line_no"], f"{namespace}.name_gender", ["name", "gender"]
    )


TABLE_COPY_VIA_TSV_SQL = """
SELECT 'user_session_channel' AS table_name, COUNT(*) AS rows FROM user_session_channel
UNION ALL SELECT 'session_timestamp', COUNT(*) FROM session_timestamp
UNION ALL SELECT 'session_transaction', COUNT(*) FROM session_transaction
UNION ALL SELECT 'payments', COUNT(*) FROM payments
"""


def table_copy_via_tsv(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Copy the session tables and payments, in order, through TSV staging into existing targets."""
    t = _tables(spark, tables_dir)
    namespace = _namespace(spark, namespace, "copy")
    sources = [(name, getattr(t, name)) for name in COPIED_TABLES]
    for name, df in sources:
        _ensure_table(spark, f"{namespace}.{name}", df.schema)
    return copy_tables(spark, sources, namespace, run_folder(spark, "stage"))


PAYMENTS_DAILY_INCREMENTAL_SQL = """
SELECT *, CAST('2020-06-15' AS DATE) AS ds FROM payments
WHERE paid_at >= TIMESTAMP '2020-06-15 00:00:00' AND paid_at < TIMESTAMP '2020-06-16 00:00:00'
"""


def payments_daily_incremental(
    spark: SparkSession,
    tables_dir: str,
    logical_date: dt.date = DEFAULT_LOGICAL_DATE,
    namespace: str | None = None,
) -> DataFrame:
    """Load one day of payments into its ``ds`` partition."""
    source = _tables(spark, tables_dir).payments
    namespace = _namespace(spark, namespace, "raw")
    table = f"{namespace}.payments_daily"
    _ensure_table(spark, table, _with_column(source.schema, "ds", T.DateType()), ["ds"])
    return incremental_load(spark, source, table, "paid_at", logical_date)


PAYMENTS_BACKFILL_SQL = """
SELECT *, TIMESTAMP '2020-08-10 02:00:00'
          + to_days(CAST(floor((epoch_us(paid_at) - epoch_us(TIMESTAMP '2020-08-10 02:00:00')) / 86400000000.0) AS INTEGER)) AS ds
FROM payments
WHERE paid_at >= TIMESTAMP '2020-08-10 02:00:00' AND paid_at < TIMESTAMP '2020-08-13 02:00:00'
"""


def payments_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = BACKFILL_START,
    now: dt.datetime = BACKFILL_NOW,
    catchup: bool = True,
    namespace: str | None = None,
) -> DataFrame:
    """Load every finished daily interval since ``start`` into partitions keyed by interval start."""
    source = _tables(spark, tables_dir).payments
    namespace = _namespace(spark, namespace, "raw")
    table = f"{namespace}.payments_intervals"
    _ensure_table(spark, table, _with_column(source.schema, "ds", T.TimestampNTZType()), ["ds"])
    return backfill(spark, source, table, "paid_at", start, now, catchup)


def payments_upsert(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Apply the payment versions day by day of receipt to a table that shows the newest version of each payment."""
    namespace = _namespace(spark, namespace, "raw")
    source = _tables(spark, tables_dir).payments
    return apply_versions_by_day(source, f"{namespace}.payments_current", "received_at", ["payment_id"], ["received_at"])
