"""Reports on visits: how long sessions last, how many are open at once, and what they lead to.

A session's start is its earliest timestamp and its end the latest one
reported. Orders within a user or over all sessions use
:func:`sessionworks.operators.running.running`, so neither a test account with
a tenth of all visits nor the whole time line has to fit into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionworks.functions import seconds_between
from sessionworks.operators.components import checkpointed, connected_components
from sessionworks.operators.running import running
from sessionworks.plans.payments import APPROVED_PAYMENTS_SQL, approved_payments

#: Days before a day that tell its usual number of sessions.
USUAL_DAYS = 28
ALERT_SPREADS = 3


def session_starts(times: DataFrame) -> DataFrame:
    """``sessionid, started_at`` of sessions with a timestamp."""
    return times.where("ts is not null").groupBy("sessionid").agg(F.min("ts").alias("started_at"))


def session_spans(times: DataFrame, ends: DataFrame) -> DataFrame:
    """``sessionid, started_at, ended_at`` of sessions with both."""
    ended = ends.where("ended_at is not null").groupBy("sessionid").agg(F.max("ended_at").alias("ended_at"))
    return session_starts(times).join(ended, "sessionid")


SESSION_SPANS_SQL = """
SELECT sessionid, started_at, ended_at
FROM (SELECT sessionid, MIN(ts) AS started_at FROM session_timestamp WHERE ts IS NOT NULL GROUP BY 1)
JOIN (SELECT sessionid, MAX(ended_at) AS ended_at FROM session_end WHERE ended_at IS NOT NULL GROUP BY 1) USING (sessionid)
"""

# ---------------------------------------------------------------- length

SESSION_LENGTH_BY_CHANNEL_SQL = f"""
SELECT channel, COUNT(*) AS sessions, AVG(seconds) AS average_seconds, MEDIAN(seconds) AS median_seconds
FROM (SELECT DISTINCT sessionid, channel FROM user_session_channel)
JOIN (
  SELECT sessionid, date_diff('microsecond', started_at, ended_at) / 1000000.0::DOUBLE AS seconds
  FROM ({SESSION_SPANS_SQL}) WHERE ended_at >= started_at
) USING (sessionid)
GROUP BY 1
"""


def session_length_by_channel(usc: DataFrame, times: DataFrame, ends: DataFrame) -> DataFrame:
    """``channel, sessions, average_seconds, median_seconds`` of the sessions that have an end.

    A session counts once for every channel it has a row of. The median is
    exact: sessions are counted per length, and the running count tells which
    lengths lie in the middle.
    """
    spans = session_spans(times, ends).where("ended_at >= started_at")
    lengths = spans.select("sessionid", seconds_between("started_at", "ended_at").alias("seconds"))
    counts = usc.select("sessionid", "channel").distinct().join(lengths, "sessionid").groupBy("channel", "seconds").agg(F.count("*").alias("n"))
    counts = running(counts, ["channel"], "seconds", {"up_to": "n"})
    totals = counts.groupBy(F.col("channel").alias("of")).agg(
        F.sum("n").alias("sessions"), (F.sum(F.col("n") * F.col("seconds")) / F.sum("n")).alias("average_seconds")
    )
    middle = [F.min(F.when(F.col("up_to") * 2 >= F.col("sessions") + more, F.col("seconds"))) for more in (0, 1)]
    return (
        counts.join(totals, F.col("channel").eqNullSafe(F.col("of")))
        .groupBy("channel", "sessions", "average_seconds")
        .agg(((middle[0] + middle[1]) / 2).alias("median_seconds"))
    )


# ---------------------------------------------------------------- open at once

PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT * FROM ({SESSION_SPANS_SQL}) WHERE ended_at > started_at),
d AS (
  SELECT CAST(unnest(generate_series(MIN(started_at)::DATE::TIMESTAMP, MAX(ended_at)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS TIMESTAMP) AS moment FROM s
), c AS (
  SELECT moment, SUM(change) AS change
  FROM (SELECT started_at AS moment, 1 AS change FROM s UNION ALL SELECT ended_at, -1 FROM s UNION ALL SELECT moment, 0 FROM d) GROUP BY 1
), o AS (SELECT moment, CAST(SUM(change) OVER (ORDER BY moment) AS BIGINT) AS n FROM c)
SELECT moment::DATE AS day, MAX(n) AS peak_sessions, arg_min(moment, (-n, moment)) AS peak_at FROM o GROUP BY 1 HAVING MAX(n) > 0
"""


def peak_concurrent_sessions(times: DataFrame, ends: DataFrame) -> DataFrame:
    """``day, peak_sessions, peak_at``: the most sessions open at one moment of each UTC day, and the first such moment.

    A session is open from its start up to, but not at, its end. Starts and
    ends are summed per moment; every midnight is a moment too, so a day takes
    over the sessions still open from the day before.
    """
    spans = session_spans(times, ends).where("ended_at > started_at")
    both = [F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("started_at", 1), ("ended_at", -1))]
    changes = spans.select(F.inline(F.array(*both))).groupBy("at").agg(F.sum("change").alias("change"))
    days = changes.agg(F.min(F.to_date("at")).alias("first"), F.max(F.to_date("at")).alias("last")).where("first is not null")
    midnights = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    midnights = midnights.select(F.col("day").cast("timestamp_ntz"), F.lit(0).cast("long"))
    moments = changes.union(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    peaks = running(moments, [], "at", {"open": "change"}).groupBy(F.to_date("at").alias("day"))
    peaks = peaks.agg(F.min(F.struct((-F.col("open")).alias("low"), F.col("at"))).alias("peak")).where("peak.low < 0")
    return peaks.select("day", (-F.col("peak.low")).alias("peak_sessions"), F.col("peak.at").alias("peak_at"))


# ---------------------------------------------------------------- traffic alerts

CHANNEL_TRAFFIC_ALERTS_SQL = """
WITH c AS (
  SELECT channel, CAST(t.ts AS DATE) AS day, COUNT(DISTINCT sessionid) AS sessions
  FROM user_session_channel JOIN session_timestamp t USING (sessionid) JOIN channel USING (channel)
  WHERE t.ts IS NOT NULL GROUP BY 1, 2
), d AS (SELECT CAST(unnest(generate_series(MIN(day)::TIMESTAMP, MAX(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM c),
g AS (SELECT channel, day, COALESCE(sessions, 0) AS sessions FROM (SELECT channel, day FROM channel CROSS JOIN d) LEFT JOIN c USING (channel, day)),
w AS (
  SELECT *, AVG(sessions) OVER u AS usual, STDDEV_SAMP(sessions) OVER u AS spread, COUNT(*) OVER u AS days
  FROM g WINDOW u AS (PARTITION BY channel ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT channel, day, sessions, usual, spread FROM w WHERE days = 28 AND ABS(sessions - usual) > 3 * spread
"""


def daily_channel_sessions(channel: DataFrame, usc: DataFrame, times: DataFrame) -> DataFrame:
    """``channel, day, sessions``: distinct sessions of each listed channel on each UTC day that has any."""
    owned = usc.join(channel, "channel", "left_semi").select("sessionid", "channel").distinct()
    seen = times.where("ts is not null").select("sessionid", F.to_date("ts").alias("day")).distinct()
    return owned.join(seen, "sessionid").groupBy("channel", "day").agg(F.count("*").alias("sessions"))


def channel_traffic_alerts(channel: DataFrame, usc: DataFrame, times: DataFrame) -> DataFrame:
    """``channel, day, sessions, usual, spread``: days on which a listed channel leaves its level of the 28 days before.

    ``usual`` and ``spread`` are the mean and the standard deviation of those
    days. Days without sessions count as 0. The windows run over one row per
    channel and calendar day.
    """
    counts = daily_channel_sessions(channel, usc, times)
    ever = Window.partitionBy()
    calendar = counts.select("channel", F.min("day").over(ever).alias("first"), F.max("day").over(ever).alias("last")).distinct()
    grid = calendar.select("channel", F.explode(F.sequence("first", "last")).alias("day")).join(counts, ["channel", "day"], "left")
    before = Window.partitionBy("channel").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    levels = grid.fillna(0, "sessions").select(
        "*",
        F.avg("sessions").over(before).alias("usual"),
        F.stddev_samp("sessions").over(before).alias("spread"),
        F.count("*").over(before).alias("days"),
    )
    off = F.abs(F.col("sessions") - F.col("usual")) > ALERT_SPREADS * F.col("spread")
    return levels.where((F.col("days") == USUAL_DAYS) & off).drop("days")


# ---------------------------------------------------------------- attribution

CHANNEL_ATTRIBUTION_SQL = """
WITH t AS (SELECT sessionid, MIN(ts) AS moment FROM session_timestamp WHERE ts IS NOT NULL GROUP BY 1),
v AS (SELECT DISTINCT userid, sessionid, channel, moment FROM user_session_channel JOIN t USING (sessionid) WHERE userid IS NOT NULL),
x AS (SELECT DISTINCT * FROM session_transaction WHERE amount IS NOT NULL),
p AS (SELECT row_number() OVER () AS id, userid, moment, amount FROM x JOIN (SELECT DISTINCT userid, sessionid, moment FROM v) USING (sessionid)),
path AS (
  SELECT p.id, p.amount, v.channel, COUNT(*) OVER (PARTITION BY p.id) AS n,
         row_number() OVER (PARTITION BY p.id ORDER BY v.moment, v.sessionid, v.channel NULLS FIRST) AS k
  FROM p JOIN v ON p.userid = v.userid AND v.moment <= p.moment
)
SELECT channel, CAST(SUM(CASE WHEN k = 1 THEN amount ELSE 0 END) AS BIGINT) AS first_touch,
       CAST(SUM(CASE WHEN k = n THEN amount ELSE 0 END) AS BIGINT) AS last_touch, SUM(amount / n::DOUBLE) AS even_share
FROM path GROUP BY 1
"""


def channel_attribution(usc: DataFrame, times: DataFrame, txns: DataFrame) -> DataFrame:
    """``channel, first_touch, last_touch, even_share``: purchase amounts credited to the visits that led to them.

    A purchase's path is all visits of its user up to the time of the purchase.
    No path is ever listed. All paths of a user begin with the same visit, and
    a path ends with the last visit at the purchase's own moment. A visit's
    even shares are those of all later purchases, each divided by the number of
    visits before it: two running sums over a user's visits.
    """
    owned = usc.where("userid is not null").select("userid", "sessionid", "channel").distinct()
    spent = txns.where("amount is not null").distinct().groupBy("sessionid").agg(F.sum("amount").alias("amount"), F.count("*").alias("purchases"))
    visits = owned.join(session_starts(times), "sessionid").join(spent, "sessionid", "left")
    # A session may have several channels; its purchases count once per user.
    once = F.row_number().over(Window.partitionBy("sessionid", "userid").orderBy("channel")) == 1
    bought = [F.when(once, F.col(c)).otherwise(0).alias(c) for c in ("amount", "purchases")]
    visits = visits.fillna(0, ["amount", "purchases"]).select("userid", "started_at", "sessionid", "channel", *bought, F.lit(1).alias("visit"))
    visits = running(visits, ["userid"], "started_at", {"visits_before": "visit"})

    moment = Window.partitionBy("userid", "started_at")
    place, together = F.row_number().over(moment.orderBy("sessionid", "channel")), F.count("*").over(moment)
    visits = visits.select(
        "userid", "started_at", "channel", "amount", "purchases",
        (F.col("amount") / F.col("visits_before")).alias("share"),
        ((place == 1) & (together == F.col("visits_before"))).alias("is_first"),
        F.when(place == together, F.sum("amount").over(moment)).otherwise(0).alias("last_touch"),
    )
    later = {"even_share": "share", "purchases_after": "purchases", "amount_after": "amount"}
    credits = running(visits, ["userid"], "started_at", later, backwards=True).where("purchases_after > 0")
    credits = credits.withColumn("first_touch", F.when(F.col("is_first"), F.col("amount_after")).otherwise(0))
    return credits.groupBy("channel").agg(*[F.sum(c).alias(c) for c in ("first_touch", "last_touch", "even_share")])


# ---------------------------------------------------------------- last visit before a payment

PAYMENT_LAST_VISIT_SQL = f"""
WITH p AS ({APPROVED_PAYMENTS_SQL}),
v AS (
  SELECT userid, ts, sessionid, channel FROM user_session_channel JOIN session_timestamp USING (sessionid)
  WHERE userid IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userid, ts ORDER BY sessionid DESC, channel DESC NULLS LAST) = 1
)
SELECT p.payment_id, p.userid, p.amount, p.paid_at, v.sessionid, v.channel, v.ts AS visited_at
FROM p ASOF LEFT JOIN v ON p.userid = v.userid AND p.paid_at >= v.ts
"""


def payment_last_visit(payments: DataFrame, usc: DataFrame, times: DataFrame) -> DataFrame:
    """``payment_id, userid, amount, paid_at, sessionid, channel, visited_at``: approved payments and the visit before.

    Payments and visits of a user are put in one order; the latest visit so
    far is a running maximum. Of visits at the same time, that with the
    greatest session id, then channel, counts.
    """
    joined = usc.where("userid is not null").join(times.where("ts is not null"), "sessionid")
    visit = F.max(F.struct("ts", "sessionid", "channel")).alias("visit")
    visits = joined.groupBy("userid", F.col("ts").alias("at")).agg(visit)
    paid = approved_payments(payments).select("userid", F.col("paid_at").alias("at"), "payment_id", "amount")
    both = paid.unionByName(visits, allowMissingColumns=True)
    found = running(both, ["userid"], "at", {"last": "visit"}, how="max").where("payment_id is not null")
    return found.select(
        "payment_id", "userid", "amount", F.col("at").alias("paid_at"), "last.sessionid", "last.channel", F.col("last.ts").alias("visited_at")
    )


# ---------------------------------------------------------------- accounts of one person


def linked_accounts(usc: DataFrame) -> DataFrame:
    """``userid, group_id, accounts``: accounts that shared a session, directly or through others.

    ``group_id`` is the smallest account of the group. Each account of a shared
    session is linked to the session's smallest account only.
    """
    owned = usc.where("userid is not null").select("sessionid", "userid")
    shared = owned.groupBy("sessionid").agg(F.min("userid").alias("first"), F.max("userid").alias("last")).where("first < last")
    groups = connected_components(owned.join(shared, "sessionid").select("first", "userid"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    members = groups.join(sizes, "component").withColumnRenamed("node", "userid")
    return owned.select("userid").distinct().join(members, "userid", "left").select(
        "userid", F.coalesce("component", "userid").alias("group_id"), F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts")
    )


# ---------------------------------------------------------------- visits of a user
#
# Sessions less than half an hour apart belong to one visit. All moments in the
# same half hour of the clock therefore do, and a user has 48 of those a day. The
# orders within a user below run over half hours or visits, never over sessions.

VISIT_GAP = dt.timedelta(minutes=30)
VISIT = ["userid", "visit_start", "visit_end"]

USER_VISITS_SQL = """
WITH v AS (
  SELECT DISTINCT userid, sessionid, ts FROM user_session_channel JOIN session_timestamp USING (sessionid)
  WHERE userid IS NOT NULL AND ts IS NOT NULL
), b AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM v
), n AS (SELECT *, SUM(begins) OVER (PARTITION BY userid ORDER BY ts) AS visit_no FROM b)
SELECT userid, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(DISTINCT sessionid) AS sessions FROM n GROUP BY userid, visit_no
"""


def user_visits(usc: DataFrame, times: DataFrame) -> DataFrame:
    """``userid, visit_start, visit_end, sessions``: each user's sessions grouped into visits.

    A visit ends when more than 30 minutes pass without a new session.
    ``sessions`` are the different ones in it.
    """
    rows = user_moments(usc, times)
    return count_sessions(merged_visits(half_hours(rows)), rows)


def user_moments(usc: DataFrame, times: DataFrame) -> DataFrame:
    """Different ``userid, sessionid, ts`` of sessions with an owner and a time."""
    owners = usc.where("userid is not null").select("userid", "sessionid").distinct()
    return owners.join(times.where("ts is not null").distinct(), "sessionid").select("userid", "sessionid", "ts")


def _half_hour(moment: str) -> Column:
    return F.hour(moment) * 2 + F.floor(F.minute(moment) / 30)


def half_hours(rows: DataFrame) -> DataFrame:
    """The first and last moment of each user's half hours, as short visits."""
    by = [F.to_date("ts"), _half_hour("ts")]
    return rows.groupBy("userid", *by).agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end")).select(*VISIT)


def merged_visits(parts: DataFrame, *totals: Column) -> DataFrame:
    """Visits from parts of visits, joined where no more than 30 minutes lie between them.

    ``parts`` tells how many each had; ``totals`` are further aggregates over a visit's parts.
    """
    order = Window.partitionBy("userid").orderBy("visit_start", "visit_end")
    before = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("visit_start") > before + F.lit(VISIT_GAP))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("visit_no", F.sum("begins").over(order))
    ends = [F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.count("*").alias("parts"), *totals]
    return numbered.groupBy("userid", "visit_no").agg(*ends).drop("visit_no")


def count_sessions(visits: DataFrame, rows: DataFrame) -> DataFrame:
    """``visits`` with the number of different sessions in ``rows`` that fall into each.

    Both sides meet in half hours, so the visits of a very busy user are spread over many tasks.
    """
    first_day, last_day = F.to_date("visit_start"), F.to_date("visit_end")
    first = _half_hour("visit_start")
    last = F.datediff(last_day, first_day) * 48 + _half_hour("visit_end")
    met = visits.select(*VISIT, first_day.alias("first_day"), F.explode(F.sequence(first, last)).alias("slot"))
    met = met.select(*VISIT, F.expr("date_add(first_day, cast(slot div 48 as int))").alias("day"), (F.col("slot") % 48).alias("slot"))
    placed = rows.select(F.col("userid").alias("of"), "sessionid", "ts", F.to_date("ts").alias("on"), _half_hour("ts").alias("at"))
    same = (F.col("userid") == F.col("of")) & (F.col("day") == F.col("on")) & (F.col("slot") == F.col("at"))
    found = met.join(placed, same & F.col("ts").between(F.col("visit_start"), F.col("visit_end")))
    return found.select(*VISIT, "sessionid").distinct().groupBy(*VISIT).agg(F.count("*").alias("sessions"))


# ---------------------------------------------------------------- paths to the first purchase

#: Per cent of all paths that must contain a sequence.
MIN_PATHS = 2


def channel_paths(usc: DataFrame, times: DataFrame, txns: DataFrame, min_percent: int = MIN_PATHS) -> DataFrame:
    """``channels, users, share``: sequences of channels that often occur on the way to a first purchase.

    A user's path is the channels of all sessions up to the first one with a
    purchase. A path contains a sequence if its channels occur in that order,
    with or without others in between. Each of ``min_percent`` of the paths or
    more has to contain it. A missing channel is a channel.

    Longer sequences are looked for only where their beginning is frequent
    (PrefixSpan). A path is one row, so it must fit into memory.
    """
    visit = F.struct("started_at", "sessionid", "channel")
    owned = usc.where("userid is not null").distinct().join(session_starts(times), "sessionid").select("userid", visit.alias("visit"))
    bought = txns.where("amount > 0").select("sessionid").distinct()
    first = owned.join(bought, F.col("visit.sessionid") == bought["sessionid"]).groupBy("userid").agg(F.min("visit").alias("first"))
    path = owned.join(first, "userid").where("visit <= first").groupBy("userid").agg(F.sort_array(F.collect_list("visit")).alias("path"))
    # The search takes no NULL, so names get a sign in front and a missing one is the empty text.
    name = F.transform("path.channel", lambda c: F.array(F.coalesce(F.concat(F.lit("="), c), F.lit(""))))
    paths = checkpointed(path.select(name.alias("sequence")))
    total = paths.count()
    needed = -(-total * min_percent // 100)
    search = PrefixSpan(minSupport=(max(needed, 1) - 0.5) / max(total, 1), maxPatternLength=2**31 - 1)
    found = search.findFrequentSequentialPatterns(paths)
    channels = F.transform("sequence", lambda c: F.when(c[0] != "", F.substring(c[0], 2, 2**31 - 1)))
    return found.select(channels.alias("channels"), F.col("freq").alias("users"), (F.col("freq") / total).alias("share"))
