"""Cohort reports: each user's first month, retention and revenue by cohort.

All cohort reports start from distinct ``(userid, month)`` pairs of
non-null users with a non-null session time. A user's cohort is the earliest
of their months, taken with a window over that user's pairs, which holds at
most one row per calendar month however many sessions the user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionworks.functions import calendar_month_offset, month_start, month_text
from sessionworks.operators.broadcast import broadcast_bounded
from sessionworks.plans.sessions import session_grains, session_purchases
from sessionworks.session import shared_root


def user_months(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``userid, month``: distinct active calendar months (month start) per non-null user."""
    t = session_grains(times, month_start, "month", keep_null_ts=False).select("sessionid", "month")
    u = usc.filter(F.col("userid").isNotNull()).select("sessionid", "userid")
    return u.join(t, "sessionid").select("userid", "month").distinct()


def with_cohort(um: DataFrame) -> DataFrame:
    """Adds ``cohort_month``, the user's earliest month, to ``userid, month`` pairs."""
    return um.withColumn("cohort_month", F.min("month").over(Window.partitionBy("userid")))


# ---------------------------------------------------------------- cohorts

USER_COHORTS_SQL = """
SELECT u.userid, date_trunc('month', MIN(t.ts)) AS cohort_month
FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
GROUP BY u.userid
"""


def user_cohorts(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``userid, cohort_month``: month start of each user's earliest session."""
    first = times.filter(F.col("ts").isNotNull()).groupBy("sessionid").agg(F.min("ts").alias("ts"))
    u = usc.filter(F.col("userid").isNotNull()).select("sessionid", "userid")
    per_user = u.join(first, "sessionid").groupBy("userid").agg(F.min("ts").alias("first_ts"))
    return per_user.select("userid", month_start("first_ts").alias("cohort_month"))


NEW_USERS_BY_MONTH_SQL = """
WITH j AS (
  SELECT u.userid, t.ts FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
), m AS (SELECT DISTINCT strftime(ts, '%Y-%m') AS month FROM j),
c AS (SELECT strftime(MIN(ts), '%Y-%m') AS month, userid FROM j GROUP BY userid)
SELECT m.month, COUNT(c.userid) AS new_users FROM m LEFT JOIN c ON m.month = c.month GROUP BY m.month
"""


def new_users_by_month(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``month, new_users``: users first seen in each observed month, 0 where none."""
    cohorts = with_cohort(user_months(usc, times))
    return cohorts.groupBy(month_text("month").alias("month")).agg(
        F.count_if(F.col("month") == F.col("cohort_month")).alias("new_users")
    )


COHORT_RETENTION_SQL = """
WITH um AS (
  SELECT DISTINCT u.userid, date_trunc('month', t.ts) AS month
  FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
), c AS (SELECT userid, MIN(month) AS cohort_month FROM um GROUP BY userid)
SELECT CAST(c.cohort_month AS TIMESTAMP) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, um.month) + 1 AS INTEGER) AS month_n,
       COUNT(*) AS unique_users
FROM um JOIN c ON um.userid = c.userid
GROUP BY 1, 2
"""


def cohort_retention(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``cohort_month, month_n, unique_users``: cohort members active in calendar month ``n``.

    ``month_n`` counts calendar months from the cohort month, which is 1, so a
    gap month still advances it. Cells with nobody are absent.
    """
    cohorts = with_cohort(user_months(usc, times))
    n = (calendar_month_offset("cohort_month", "month") + 1).alias("month_n")
    return cohorts.groupBy("cohort_month", n).agg(F.count(F.lit(1)).alias("unique_users"))


# ---------------------------------------------------------------- observed-month triangle


def numbered_months(months: DataFrame) -> DataFrame:
    """``month, pos, months``: observed months numbered 1..M in order, with M.

    Takes one row per observed calendar month, so the global windows run
    over at most a few hundred rows, independent of the data size.
    """
    return months.select(
        "month",
        F.row_number().over(Window.orderBy("month")).cast("int").alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("months"),
    )


COHORT_MATRIX_CELLS_SQL = """
WITH um AS (
  SELECT DISTINCT u.userid, strftime(t.ts, '%Y-%m') AS month
  FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
), m AS (SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS pos FROM (SELECT DISTINCT month FROM um)),
c AS (SELECT userid, MIN(month) AS cohort FROM um GROUP BY userid),
cnt AS (
  SELECT c.cohort, um.month, COUNT(*) AS users FROM um JOIN c ON um.userid = c.userid GROUP BY 1, 2
)
SELECT mi.month AS cohort_month, CAST(mj.pos - mi.pos + 1 AS INTEGER) AS position,
       COALESCE(cnt.users, 0) AS users
FROM m mi JOIN m mj ON mi.pos <= mj.pos
LEFT JOIN cnt ON cnt.cohort = mi.month AND cnt.month = mj.month
"""


def cohort_matrix_cells(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``cohort_month, position, users``: the retention triangle over observed months.

    Observed months are numbered 1..M; for each pair ``i <= j`` the cell holds
    the users of cohort ``i`` active in month ``j`` at ``position = j - i + 1``.
    Zeros are kept, so there are exactly ``M(M+1)/2`` rows.

    The only work over users is one count per ``(cohort month, month)``,
    checkpointed to the shared checkpoint folder (it has at most ``M * M``
    rows), which cuts the lineage so the several small steps after it never
    recompute the work over all sessions: the month numbering, a grid
    generated per cohort month with ``sequence`` (no self join), and joins
    against the size-checked, broadcast numbering.
    """
    shared_root(usc.sparkSession)
    um = with_cohort(user_months(usc, times))
    counts = um.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("users")).checkpoint()
    numbered = broadcast_bounded(numbered_months(counts.select("month").distinct()))
    cohort_pos = numbered.select(F.col("month").alias("cohort_month"), F.col("pos").alias("i"))
    month_pos = numbered.select("month", F.col("pos").alias("j"))
    positioned = (
        counts.join(cohort_pos, "cohort_month")
        .join(month_pos, "month")
        .select("i", (F.col("j") - F.col("i") + 1).alias("position"), "users")
    )
    grid = numbered.select(
        F.col("month").alias("cohort_month"),
        F.col("pos").alias("i"),
        F.explode(F.sequence(F.lit(1), F.col("months") - F.col("pos") + 1)).alias("position"),
    )
    cells = grid.join(positioned, ["i", "position"], "left")
    return cells.select(
        month_text("cohort_month").alias("cohort_month"),
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
    )


def cohort_matrix(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``cohort_month, month1 … monthM``: the triangle pivoted wide, one column per observed month.

    ``month1`` is the cohort's new users; a cell past the last observed month
    is NULL, a cell nobody returned to is 0. The cells come from the
    checkpointed counts, so reading the month count (needed on the driver to
    name the columns) and pivoting do not recompute the plan over all sessions.
    """
    cells = cohort_matrix_cells(usc, times)
    m = cells.filter(F.col("position") == 1).count()
    wide = cells.groupBy("cohort_month").pivot("position", list(range(1, m + 1))).agg(F.first("users"))
    return wide.select(
        "cohort_month", *[F.col(str(p)).alias(f"month{p}") for p in range(1, m + 1)]
    ).orderBy("cohort_month")


# ---------------------------------------------------------------- first week

FIRST_WEEK_RETURN_SQL = """
WITH j AS (
  SELECT u.userid, t.ts FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
), f AS (SELECT userid, MIN(ts) AS first_ts FROM j GROUP BY userid),
r AS (
  SELECT DISTINCT j.userid FROM j JOIN f ON j.userid = f.userid
  WHERE j.ts > f.first_ts AND j.ts <= f.first_ts + INTERVAL 168 HOUR
)
SELECT strftime(f.first_ts, '%Y-%m') AS cohort_month, COUNT(*) AS users, COUNT(r.userid) AS returned_7d
FROM f LEFT JOIN r ON f.userid = r.userid GROUP BY 1
"""


def first_week_return(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``cohort_month, users, returned_7d``: new users who came back within 168 hours.

    A user returns with any session later than their first and at most seven
    days after it. Only the first and the last session time of each day
    matter: on the first day the last one tells whether there was another, on
    a later day the first one is the likeliest to fall into the week. Each
    task therefore sends at most one row per user and day to the shuffle,
    however many sessions an account has.
    """
    t = times.filter(F.col("ts").isNotNull()).select("sessionid", "ts")
    u = usc.filter(F.col("userid").isNotNull()).select("sessionid", "userid")
    days = u.join(t, "sessionid").groupBy("userid", F.to_date("ts").alias("day"))
    days = days.agg(F.min("ts").alias("first_of_day"), F.max("ts").alias("last_of_day"))
    first = days.groupBy("userid").agg(F.min("first_of_day").alias("first_ts"))
    week_end = F.timestamp_add("HOUR", F.lit(168), F.col("first_ts"))
    in_week = [(F.col(c) > F.col("first_ts")) & (F.col(c) <= week_end) for c in ("first_of_day", "last_of_day")]
    per_user = days.join(first, "userid").groupBy("userid", "first_ts").agg(F.max(in_week[0] | in_week[1]).alias("returned"))
    return per_user.groupBy(month_text("first_ts").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if("returned").alias("returned_7d")
    )


# ---------------------------------------------------------------- by first channel

CHANNEL_COHORT_RETENTION_SQL = """
WITH j AS (
  SELECT u.userid, u.sessionid, u.channel, t.ts
  FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
), fr AS (
  SELECT userid, channel AS first_channel, date_trunc('month', ts) AS cohort_month FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY ts, sessionid, channel NULLS FIRST) AS rn FROM j
  ) WHERE rn = 1
), um AS (SELECT DISTINCT userid, date_trunc('month', ts) AS month FROM j)
SELECT fr.first_channel, CAST(fr.cohort_month AS TIMESTAMP) AS cohort_month,
       CAST(date_diff('month', fr.cohort_month, um.month) + 1 AS INTEGER) AS month_n,
       COUNT(*) AS unique_users
FROM um JOIN fr ON um.userid = fr.userid
GROUP BY 1, 2, 3
"""


def channel_cohort_retention(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``first_channel, cohort_month, month_n, unique_users``: retention by first channel.

    A user's first row is the earliest session, ties to the smallest session
    id, then the smallest channel (NULL first), picked with a ``min`` over a
    struct, which keeps one candidate per user and task before the shuffle.
    """
    t = times.filter(F.col("ts").isNotNull()).select("sessionid", "ts").distinct()
    u = usc.filter(F.col("userid").isNotNull()).select("sessionid", "userid", "channel")
    joined = u.join(t, "sessionid")
    first = joined.groupBy("userid").agg(F.min(F.struct("ts", "sessionid", "channel")).alias("f"))
    first = first.select(
        "userid",
        F.col("f.channel").alias("first_channel"),
        month_start("f.ts").alias("cohort_month"),
    )
    # The same join gives the user-month pairs, so both branches share its shuffles.
    um = joined.select("userid", month_start("ts").alias("month")).distinct()
    cells = um.join(first, "userid")
    n = (calendar_month_offset("cohort_month", "month") + 1).alias("month_n")
    return cells.groupBy("first_channel", "cohort_month", n).agg(
        F.count(F.lit(1)).alias("unique_users")
    )


# ---------------------------------------------------------------- revenue

COHORT_REVENUE_SQL = """
WITH j AS (
  SELECT u.userid, t.ts FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
), c AS (SELECT userid, date_trunc('month', MIN(ts)) AS cohort_month FROM j GROUP BY userid),
r AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, date_trunc('month', t.ts)) + 1 AS INTEGER) AS month_n,
         x.amount
  FROM user_session_channel u
  JOIN session_timestamp t ON u.sessionid = t.sessionid
  JOIN session_transaction x ON u.sessionid = x.sessionid
  JOIN c ON u.userid = c.userid
  WHERE t.ts IS NOT NULL AND x.amount IS NOT NULL
), g AS (SELECT cohort_month, month_n, CAST(SUM(amount) AS BIGINT) AS revenue FROM r GROUP BY 1, 2)
SELECT CAST(cohort_month AS TIMESTAMP) AS cohort_month, month_n, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY cohort_month ORDER BY month_n) AS BIGINT) AS cumulative_revenue
FROM g
"""


def cohort_revenue(usc: DataFrame, times: DataFrame, txns: DataFrame) -> DataFrame:
    """``cohort_month, month_n, revenue, cumulative_revenue``: cohort revenue by months since joining.

    Revenue rows are owner × timestamp × transaction rows with a user, a time
    and an amount, refunds included. Both the timestamp and the transaction
    side are folded per session first and weighted by their row counts; the
    running total is a window over one cohort's cells (at most one per month).
    """
    months = session_grains(times, month_start, "month", keep_null_ts=False)
    u = usc.filter(F.col("userid").isNotNull()).select("sessionid", "userid")
    active = u.join(months, "sessionid")
    # Cohorts come from the same owner-to-month join the revenue uses, so both share its shuffles.
    cohorts = active.groupBy("userid").agg(F.min("month").alias("cohort_month"))
    purchases = session_purchases(txns).filter(F.col("amount_rows") > 0).select("sessionid", "gross")
    per_user_month = (
        active.join(purchases, "sessionid")
        .groupBy("userid", "month")
        .agg(F.sum(F.col("gross") * F.col("copies")).alias("revenue"))
    )
    cells = per_user_month.join(cohorts, "userid")
    n = (calendar_month_offset("cohort_month", "month") + 1).alias("month_n")
    per_cell = cells.groupBy("cohort_month", n).agg(F.sum("revenue").cast("long").alias("revenue"))
    running = Window.partitionBy("cohort_month").orderBy("month_n").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_cell.withColumn("cumulative_revenue", F.sum("revenue").over(running).cast("long"))


# ---------------------------------------------------------------- new and returning

RETURNING_USERS_BY_MONTH_SQL = """
WITH um AS (
  SELECT DISTINCT u.userid, date_trunc('month', t.ts) AS m
  FROM user_session_channel u JOIN session_timestamp t ON u.sessionid = t.sessionid
  WHERE u.userid IS NOT NULL AND t.ts IS NOT NULL
), c AS (SELECT userid, MIN(m) AS cm FROM um GROUP BY userid)
SELECT strftime(um.m, '%Y-%m') AS month, COUNT(*) AS active_users,
       COUNT(*) FILTER (WHERE um.m = c.cm) AS new_users,
       COUNT(*) FILTER (WHERE um.m > c.cm) AS returning_users
FROM um JOIN c ON um.userid = c.userid
GROUP BY 1
"""


def returning_users_by_month(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``month, active_users, new_users, returning_users`` per observed month.

    New users are active for the first time; returning users were active in
    some earlier month (this month's users minus all earlier users, as a set
    difference). Law: new + returning = active.
    """
    cohorts = with_cohort(user_months(usc, times))
    return cohorts.groupBy(month_text("month").alias("month")).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("month") == F.col("cohort_month")).alias("new_users"),
        F.count_if(F.col("month") > F.col("cohort_month")).alias("returning_users"),
    )
