"""Channel reports: session facts and the channel-by-month funnel.

The funnel starts from the listed channels, so a channel without sessions
still gets a row. Written literally, that plan puts the tiny channel list on
the preserved side of a left join, which cannot be broadcast, and every
session would be shuffled onto a handful of channel values. Instead the
sessions are semi-joined to the (broadcast, size-checked) channel list,
aggregated per ``(month, channel, userid)`` and then per ``(month, channel)``,
and only the small result is outer-joined back to the channel list. Because
``channel`` values are unique, the result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.functions import month_start, month_text, percent_half_up
from sessionworks.operators.broadcast import broadcast_bounded
from sessionworks.plans.sessions import session_grains, session_purchases, times_weighted

# ---------------------------------------------------------------- session facts

SESSION_FACTS_SQL = """
SELECT u.channel, u.userid, u.sessionid, date_trunc('month', t.ts) AS month, x.refunded, x.amount
FROM user_session_channel u
LEFT JOIN session_timestamp t ON u.sessionid = t.sessionid
LEFT JOIN session_transaction x ON u.sessionid = x.sessionid
"""


def session_facts(usc: DataFrame, times: DataFrame, txns: DataFrame) -> DataFrame:
    """``channel, userid, sessionid, month, refunded, amount``: one row per joined combination.

    Owner rows left-joined to timestamp rows and transaction rows; repeated
    session ids give every combination, as in SQL.
    """
    t = times.select("sessionid", month_start("ts").alias("month"))
    joined = usc.join(t, "sessionid", "left").join(txns, "sessionid", "left")
    return joined.select("channel", "userid", "sessionid", "month", "refunded", "amount")


# ---------------------------------------------------------------- funnel


def _listed_sessions(channels: DataFrame, usc: DataFrame) -> DataFrame:
    listed = broadcast_bounded(channels.select("channel"))
    return usc.join(listed, "channel", "left_semi").select("sessionid", "userid", "channel")


CHANNEL_MONTH_SUMMARY_SQL = """
WITH base AS (
  SELECT c.channel, u.userid, strftime(t.ts, '%Y-%m') AS month, x.refunded, x.amount
  FROM channel c
  LEFT JOIN user_session_channel u ON c.channel = u.channel
  LEFT JOIN session_transaction x ON u.sessionid = x.sessionid
  LEFT JOIN session_timestamp t ON u.sessionid = t.sessionid
), agg AS (
  SELECT month, channel,
         COUNT(DISTINCT userid) AS unique_users,
         COUNT(DISTINCT CASE WHEN amount > 0 THEN userid END) AS paid_users,
         CAST(SUM(amount) AS BIGINT) AS gross_revenue,
         CAST(SUM(CASE WHEN refunded = false THEN amount END) AS BIGINT) AS net_revenue
  FROM base GROUP BY month, channel
)
SELECT month, channel, unique_users, paid_users,
       CASE WHEN unique_users = 0 THEN NULL
            ELSE CAST(((20000 * paid_users + unique_users) // (2 * unique_users)) / 100.0 AS DECIMAL(7,2))
       END AS conversion_rate,
       gross_revenue, net_revenue
FROM agg
"""


def user_revenue(channels: DataFrame, usc: DataFrame, times: DataFrame, txns: DataFrame) -> DataFrame:
    """``month, channel, userid, gross, net, paid``: what each user adds to the cells of the summary."""
    sessions = _listed_sessions(channels, usc)
    months = session_grains(times, month_text, "month")
    purchases = session_purchases(txns).select("sessionid", "gross", "net", "max_amount")
    facts = sessions.join(months, "sessionid", "left").join(purchases, "sessionid", "left")
    return facts.groupBy("month", "channel", "userid").agg(
        F.sum(times_weighted("gross")).alias("gross"),
        F.sum(times_weighted("net")).alias("net"),
        F.max(F.col("max_amount") > 0).alias("paid"),
    )


def channel_month_summary(
    channels: DataFrame, usc: DataFrame, times: DataFrame, txns: DataFrame
) -> DataFrame:
    """Per ``(month, channel)``: users, paying users, conversion rate, gross and net revenue.

    ``month`` is ``yyyy-MM`` text, NULL without a timestamp. Only listed
    channels count, compared exactly. ``paid_users`` are distinct users with
    an amount above 0, refunded or not; ``conversion_rate`` is their share in
    percent, half up to 2 places, NULL without users; ``net_revenue`` sums
    amounts whose refund flag is false. Repeated rows multiply sums, as the
    joins do.
    """
    per_cell = user_revenue(channels, usc, times, txns).groupBy("month", "channel").agg(
        F.count("userid").alias("unique_users"),
        F.count_if(F.col("userid").isNotNull() & F.coalesce(F.col("paid"), F.lit(False))).alias(
            "paid_users"
        ),
        F.sum("gross").alias("gross_revenue"),
        F.sum("net").alias("net_revenue"),
    )
    out = channels.select("channel").join(per_cell, "channel", "left")
    unique = F.coalesce(F.col("unique_users"), F.lit(0)).cast("long")
    paid = F.coalesce(F.col("paid_users"), F.lit(0)).cast("long")
    return out.select(
        F.col("month"),
        F.col("channel"),
        unique.alias("unique_users"),
        paid.alias("paid_users"),
        percent_half_up(paid, unique).alias("conversion_rate"),
        F.col("gross_revenue").cast("long").alias("gross_revenue"),
        F.col("net_revenue").cast("long").alias("net_revenue"),
    )


CHANNEL_MONTH_PURCHASES_SQL = """
WITH facts AS (
  SELECT u.channel, u.userid, date_trunc('month', t.ts) AS month, x.refunded, x.amount
  FROM user_session_channel u
  LEFT JOIN session_timestamp t ON u.sessionid = t.sessionid
  LEFT JOIN session_transaction x ON u.sessionid = x.sessionid
), agg AS (
  SELECT c.channel, f.month,
         COUNT(DISTINCT f.userid) AS unique_users,
         COUNT(CASE WHEN f.amount > 0 THEN f.userid END) AS paid_sessions,
         CAST(SUM(f.amount) AS BIGINT) AS gross_revenue,
         CAST(SUM(CASE WHEN f.refunded = true THEN 0 ELSE f.amount END) AS BIGINT) AS net_revenue
  FROM channel c LEFT JOIN facts f ON c.channel = f.channel
  GROUP BY c.channel, f.month
)
SELECT channel, month, unique_users, paid_sessions,
       CASE WHEN unique_users = 0 OR paid_sessions = 0 THEN CAST(0 AS DECIMAL(7,2))
            ELSE CAST(((20000 * paid_sessions + unique_users) // (2 * unique_users)) / 100.0 AS DECIMAL(7,2))
       END AS purchase_rate,
       gross_revenue, net_revenue
FROM agg
"""


def channel_month_purchases(
    channels: DataFrame, usc: DataFrame, times: DataFrame, txns: DataFrame
) -> DataFrame:
    """Earlier funnel per ``(channel, month)``: users, paid sessions, purchase rate, revenue.

    ``month`` is the month start as a timestamp. ``paid_sessions`` counts
    joined rows with an amount above 0 and a user, so the rate may pass 100;
    the rate is 0 rather than NULL when either count is 0. ``net_revenue``
    counts a refunded amount as 0 and an unknown flag as paid.
    """
    sessions = _listed_sessions(channels, usc)
    months = session_grains(times, month_start, "month")
    purchases = session_purchases(txns).select("sessionid", "gross", "net_zeroed", "paid_rows")
    facts = sessions.join(months, "sessionid", "left").join(purchases, "sessionid", "left")
    has_user = F.col("userid").isNotNull()
    per_user = facts.groupBy("channel", "month", "userid").agg(
        F.sum(F.when(has_user, times_weighted("paid_rows"))).alias("paid"),
        F.sum(times_weighted("gross")).alias("gross"),
        F.sum(times_weighted("net_zeroed")).alias("net"),
    )
    per_cell = per_user.groupBy("channel", "month").agg(
        F.count("userid").alias("unique_users"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("paid_sessions"),
        F.sum("gross").alias("gross_revenue"),
        F.sum("net").alias("net_revenue"),
    )
    out = channels.select("channel").join(per_cell, "channel", "left")
    unique = F.coalesce(F.col("unique_users"), F.lit(0)).cast("long")
    paid = F.coalesce(F.col("paid_sessions"), F.lit(0)).cast("long")
    rate = F.when((unique == 0) | (paid == 0), F.lit(0).cast("decimal(7,2)")).otherwise(
        percent_half_up(paid, unique)
    )
    return out.select(
        "channel",
        "month",
        unique.alias("unique_users"),
        paid.alias("paid_sessions"),
        rate.alias("purchase_rate"),
        F.col("gross_revenue").cast("long").alias("gross_revenue"),
        F.col("net_revenue").cast("long").alias("net_revenue"),
    )


def channel_month_users_approx(
    channels: DataFrame, usc: DataFrame, times: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """``month, channel, unique_users_estimate``: sketch-based distinct users per funnel cell.

    Same rows as :func:`channel_month_summary`; a HyperLogLog++ sketch per
    cell replaces the exact distinct count, so users are not shuffled per
    cell. Exactly 0 where the cell has no user.
    """
    sessions = _listed_sessions(channels, usc)
    months = session_grains(times, month_text, "month").select("sessionid", "month")
    cells = sessions.join(months, "sessionid", "left").groupBy("month", "channel").agg(
        F.approx_count_distinct("userid", rsd).alias("n")
    )
    out = channels.select("channel").join(cells, "channel", "left")
    return out.select(
        "month",
        "channel",
        F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("unique_users_estimate"),
    )


# ---------------------------------------------------------------- channel lists

KNOWN_CHANNELS_SQL = """
WITH v AS (
  SELECT channel, true AS listed, false AS used FROM channel
  UNION ALL
  SELECT channel, false AS listed, true AS used FROM user_session_channel
)
SELECT channel, bool_or(listed) AS listed, bool_or(used) AS used FROM v GROUP BY channel
"""


def known_channels(channels: DataFrame, usc: DataFrame) -> DataFrame:
    """``channel, listed, used``: every channel value listed or used, NULL as one value."""
    tagged = channels.select("channel", F.lit(True).alias("listed"), F.lit(False).alias("used"))
    tagged = tagged.unionByName(
        usc.select("channel", F.lit(False).alias("listed"), F.lit(True).alias("used"))
    )
    return tagged.groupBy("channel").agg(F.max("listed").alias("listed"), F.max("used").alias("used"))


SESSION_COUNT_BY_CHANNEL_LIST_SQL = """
SELECT 'in' AS membership, COUNT(*) FILTER (WHERE channel IN ('Searchly', 'Vidtube')) AS sessions
FROM user_session_channel
UNION ALL
SELECT 'not_in', COUNT(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('Searchly', 'Vidtube'))
FROM user_session_channel
"""


def session_count_by_channel_list(
    usc: DataFrame, channel_list: Sequence[str] = ("Searchly", "Vidtube")
) -> DataFrame:
    """``membership, sessions``: rows whose channel is in the list, and non-null rows not in it.

    One scan and one global aggregate; NULL channels count in neither row.
    """
    values = list(channel_list)
    inside = F.col("channel").isin(values) if values else F.lit(False)
    counts = usc.agg(
        F.count_if(F.col("channel").isNotNull() & inside).alias("in_list"),
        F.count_if(F.col("channel").isNotNull() & ~inside).alias("not_in_list"),
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit("in").alias("membership"), F.col("in_list").alias("sessions")),
            F.struct(F.lit("not_in").alias("membership"), F.col("not_in_list").alias("sessions")),
        )
    )
    return counts.select(rows.alias("r")).select("r.membership", "r.sessions")


# ---------------------------------------------------------------- owner-table diagnostics

CONFLICTING_SESSION_ROWS_SQL = """
WITH g AS (
  SELECT sessionid, userid, channel, COUNT(*) AS n FROM user_session_channel GROUP BY sessionid, userid, channel
)
SELECT sessionid, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS variants
FROM g GROUP BY sessionid HAVING COUNT(*) > 1
"""


def conflicting_session_rows(usc: DataFrame) -> DataFrame:
    """``sessionid, rows, variants``: sessions whose owner rows disagree on user or channel.

    Such sessions are counted once per owner row by every report that joins
    on ``sessionid``. ``variants`` is the number of distinct ``(userid,
    channel)`` pairs (NULL equal to NULL), ``rows`` the owner rows. Both
    aggregations are partial before their shuffles, so a session id repeated
    very often costs one row per task.
    """
    per_variant = usc.groupBy("sessionid", "userid", "channel").agg(F.count(F.lit(1)).alias("n"))
    per_session = per_variant.groupBy("sessionid").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_session.filter(F.col("variants") > 1)


CHANNEL_NAME_VARIANTS_SQL = """
WITH v AS (
  SELECT channel, COUNT(*) AS rows FROM user_session_channel WHERE channel IS NOT NULL GROUP BY channel
)
SELECT v.channel, c.channel AS listed_channel, v.rows
FROM v JOIN channel c ON lower(trim(v.channel)) = lower(trim(c.channel))
WHERE v.channel <> c.channel
"""


def channel_name_variants(channels: DataFrame, usc: DataFrame) -> DataFrame:
    """``channel, listed_channel, rows``: stored channel values that differ from a listed name only in case or outer spaces.

    The channel reports compare names exactly and drop these sessions; the
    report tells which source values to fix. Session rows are first counted
    per stored value, so only distinct values meet the channel list.
    """
    values = usc.filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows")
    )
    listed = broadcast_bounded(channels.select(F.col("channel").alias("listed_channel")))
    key = F.lower(F.trim(F.col("channel")))
    matched = values.join(listed, key == F.lower(F.trim(F.col("listed_channel"))))
    return matched.filter(F.col("channel") != F.col("listed_channel")).select(
        "channel", "listed_channel", "rows"
    )
