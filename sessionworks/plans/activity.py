"""Active-user and session-activity reports.

Every report joins session owners (``user_session_channel``) to session
start times (``session_timestamp``) on ``sessionid``. The timestamp side is
first reduced to distinct ``(sessionid, grain)`` rows, and distinct users are
counted with Spark's two-phase distinct aggregation: ``(grain, userid)`` pairs
are de-duplicated inside each task before the shuffle, so a bot account that
owns a large share of all sessions costs one row per task and grain.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the raw
tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionworks.functions import month_start, month_text, time_literal, utc_to_local, week_start, weekday_sunday0
from sessionworks.plans.sessions import session_grains


def _owners(usc: DataFrame, drop_null_user: bool) -> DataFrame:
    u = usc.select("sessionid", "userid")
    return u.filter(F.col("userid").isNotNull()) if drop_null_user else u


def _active(usc: DataFrame, times: DataFrame, grain, name: str) -> DataFrame:
    """``userid, <name>``: non-null users with a non-null timestamp in that grain."""
    t = session_grains(times, grain, name, keep_null_ts=False).select("sessionid", name)
    return _owners(usc, True).join(t, "sessionid")


# ---------------------------------------------------------------- monthly active users

MONTHLY_ACTIVE_USERS_SQL = """
SELECT strftime(t.ts, '%Y-%m') AS month, COUNT(DISTINCT u.userid) AS mau
FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
GROUP BY 1
"""


def monthly_active_users(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``month, mau``: distinct users per calendar month (``yyyy-MM``).

    A matched session with a NULL ``ts`` falls into one NULL month; a NULL
    user adds a month row but no user.
    """
    t = session_grains(times, month_text, "month").select("sessionid", "month")
    joined = _owners(usc, False).join(t, "sessionid")
    return joined.groupBy("month").agg(F.count_distinct("userid").alias("mau"))


def monthly_active_users_approx(usc: DataFrame, times: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``month, mau_estimate``: HyperLogLog++ estimate of distinct users per month.

    Same months as :func:`monthly_active_users`. The sketch is a fixed-size
    aggregation buffer merged across tasks, so there is no distinct shuffle
    of ``(month, userid)`` pairs; with ``rsd=0.01`` the relative error stays
    far inside 5%. Repeated rows cannot raise the estimate.
    """
    t = session_grains(times, month_text, "month").select("sessionid", "month")
    joined = _owners(usc, False).join(t, "sessionid")
    return joined.groupBy("month").agg(
        F.approx_count_distinct("userid", rsd).cast("double").alias("mau_estimate")
    )


# ---------------------------------------------------------------- daily and weekly

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(t.ts AS DATE) AS day, COUNT(DISTINCT u.userid) AS dau
FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
GROUP BY 1
"""


def daily_active_users(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``day, dau``: distinct users per UTC calendar day."""
    active = _active(usc, times, lambda ts: ts.cast("date"), "day")
    return active.groupBy("day").agg(F.count_distinct("userid").alias("dau"))


WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', t.ts) AS DATE) AS week_start, COUNT(DISTINCT u.userid) AS wau
FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
GROUP BY 1
"""


def weekly_active_users(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``week_start, wau``: distinct users per calendar week starting Monday."""
    active = _active(usc, times, week_start, "week_start")
    return active.groupBy("week_start").agg(F.count_distinct("userid").alias("wau"))


# ---------------------------------------------------------------- months

ACTIVE_MONTHS_SQL = """
SELECT DISTINCT strftime(t.ts, '%Y-%m') AS month
FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
WHERE t.ts IS NOT NULL
ORDER BY 1
"""


def active_months(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``month``: ascending calendar months with a timestamped session that has an owner row.

    Only session ids travel to the join: months per session on one side,
    distinct session ids on the other.
    """
    t = session_grains(times, month_text, "month", keep_null_ts=False).select("sessionid", "month")
    owned = usc.select("sessionid").distinct()
    return owned.join(t, "sessionid").select("month").distinct().orderBy("month")


USERS_IN_MONTH_SQL = """
SELECT DISTINCT u.userid
FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
WHERE u.userid IS NOT NULL
  AND t.ts >= TIMESTAMP '2020-06-01 00:00:00' AND t.ts < TIMESTAMP '2020-07-01 00:00:00'
ORDER BY 1
"""


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """First instant of ``yyyy-MM`` and of the month after it."""
    start = dt.datetime.strptime(month, "%Y-%m")
    end = dt.datetime(start.year + start.month // 12, start.month % 12 + 1, 1)
    return start, end


def users_in_month(usc: DataFrame, times: DataFrame, month: str) -> DataFrame:
    """``userid``: ascending distinct users active in calendar month ``month`` (``yyyy-MM``).

    The month becomes a half-open range on ``ts``, which the Parquet scan
    uses to skip row groups.
    """
    start, end = month_bounds(month)
    t = times.filter((F.col("ts") >= time_literal(start)) & (F.col("ts") < time_literal(end)))
    t = t.select("sessionid").distinct()
    users = _owners(usc, True).join(t, "sessionid").select("userid").distinct()
    return users.orderBy("userid")


# ---------------------------------------------------------------- churn

MONTHLY_CHURN_SQL = """
WITH um AS (
  SELECT DISTINCT u.userid, date_trunc('month', t.ts) AS m
  FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
)
SELECT strftime(a.m, '%Y-%m') AS month,
       COUNT(*) AS active_users,
       COUNT(b.userid) AS retained_users,
       COUNT(*) - COUNT(b.userid) AS churned_users
FROM um a LEFT JOIN um b ON a.userid = b.userid AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY 1
"""


def monthly_churn(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``month, active_users, retained_users, churned_users``.

    Retained users are also active in the next calendar month. Users are
    first reduced to distinct ``(userid, month)`` pairs; the look-ahead is a
    ``lead`` over each user's months, a partition of at most one row per
    calendar month, so no partition grows with a user's session count.
    """
    um = _active(usc, times, lambda ts: month_start(ts), "m").select("userid", "m").distinct()
    nxt = F.lead("m").over(Window.partitionBy("userid").orderBy("m"))
    flagged = um.withColumn("retained", (nxt == F.add_months(F.col("m").cast("date"), 1).cast("timestamp_ntz")))
    return flagged.groupBy(month_text("m").alias("month")).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.coalesce(F.col("retained"), F.lit(False))).alias("retained_users"),
        F.count_if(~F.coalesce(F.col("retained"), F.lit(False))).alias("churned_users"),
    )


# ---------------------------------------------------------------- latest session

LATEST_SESSION_PER_USER_SQL = """
SELECT userid, sessionid, ts, channel FROM (
  SELECT u.userid, u.sessionid, t.ts, u.channel,
         row_number() OVER (PARTITION BY u.userid
                            ORDER BY t.ts DESC, u.sessionid DESC, u.channel DESC NULLS LAST) AS rn
  FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
) WHERE rn = 1
"""


def latest_session_per_user(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``userid, sessionid, ts, channel``: each user's most recent session.

    Ties on ``ts`` go to the greatest ``sessionid``, then the greatest channel
    (NULL lowest). A ``max`` of a struct keeps one candidate per user and task
    before the shuffle.
    """
    u = usc.filter(F.col("userid").isNotNull()).select("userid", "sessionid", "channel")
    t = times.filter(F.col("ts").isNotNull()).select("sessionid", "ts").distinct()
    best = u.join(t, "sessionid").groupBy("userid").agg(
        F.max(F.struct("ts", "sessionid", "channel")).alias("b")
    )
    return best.select("userid", "b.sessionid", "b.ts", "b.channel")


# ---------------------------------------------------------------- session counts

SESSIONS_BETWEEN_SQL = """
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS sessions
FROM session_timestamp
WHERE ts BETWEEN TIMESTAMP '2020-02-01 00:00:00' AND TIMESTAMP '2020-02-29 23:59:59.999999'
GROUP BY 1
"""


def sessions_between(
    times: DataFrame,
    start: dt.datetime = dt.datetime(2020, 2, 1),
    end: dt.datetime = dt.datetime(2020, 2, 29, 23, 59, 59, 999999),
) -> DataFrame:
    """``day, sessions``: timestamp rows per UTC day with ``start <= ts <= end``."""
    rows = times.filter(F.col("ts").between(time_literal(start), time_literal(end)))
    return rows.groupBy(F.col("ts").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))


SESSIONS_BY_LOCAL_WEEKDAY_HOUR_SQL = """
SELECT CAST(dayofweek(l) AS INTEGER) AS weekday, CAST(hour(l) AS INTEGER) AS hour, COUNT(*) AS sessions
FROM (SELECT timezone('America/Los_Angeles', ts::TIMESTAMP AT TIME ZONE 'UTC') AS l
      FROM session_timestamp WHERE ts IS NOT NULL)
GROUP BY 1, 2
"""


def sessions_by_local_weekday_hour(times: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """``weekday, hour, sessions``: rows by local weekday (Sunday 0) and hour in ``zone``."""
    local = times.filter(F.col("ts").isNotNull()).select(utc_to_local("ts", zone).alias("l"))
    return local.groupBy(
        weekday_sunday0("l").alias("weekday"), F.hour("l").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("sessions"))


SESSIONS_BY_ID_PREFIX_SQL = """
SELECT left(sessionid, 2) AS prefix, COUNT(DISTINCT sessionid) AS sessions
FROM user_session_channel GROUP BY 1
"""


def sessions_by_id_prefix(usc: DataFrame) -> DataFrame:
    """``prefix, sessions``: distinct session ids per two-character prefix."""
    return usc.groupBy(F.left("sessionid", F.lit(2)).alias("prefix")).agg(
        F.count_distinct("sessionid").alias("sessions")
    )


SESSION_COVERAGE_SQL = """
WITH u AS (SELECT DISTINCT sessionid FROM user_session_channel),
     t AS (SELECT DISTINCT sessionid FROM session_timestamp)
SELECT u.sessionid IS NOT NULL AS in_user_table, t.sessionid IS NOT NULL AS in_timestamp_table,
       COUNT(*) AS sessions
FROM u FULL JOIN t ON u.sessionid = t.sessionid
GROUP BY 1, 2
"""


def session_coverage(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``in_user_table, in_timestamp_table, sessions``: distinct session ids by presence.

    Both id lists are tagged, unioned and grouped once by ``sessionid``
    instead of a full outer join of two distinct sets.
    """
    ids = usc.select("sessionid", F.lit(True).alias("u"), F.lit(False).alias("t")).unionByName(
        times.select("sessionid", F.lit(False).alias("u"), F.lit(True).alias("t"))
    )
    per_id = ids.groupBy("sessionid").agg(
        F.max("u").alias("in_user_table"), F.max("t").alias("in_timestamp_table")
    )
    return per_id.groupBy("in_user_table", "in_timestamp_table").agg(
        F.count(F.lit(1)).alias("sessions")
    )
