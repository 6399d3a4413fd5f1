"""How long users stay, and how likely each is to come back, learned from how users came back before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionworks.functions import seconds_between, time_literal
from sessionworks.operators.components import checkpointed

HORIZON = dt.timedelta(days=30)
#: Periods before the moment of prediction, in days, whose visits are counted.
PERIODS = (7, 30, 90)
#: Days without a session after which a user counts as gone.
LEFT_AFTER = 90


def _behaviour(visits: DataFrame, moment: dt.datetime) -> DataFrame:
    """``userid`` and features of the visits before ``moment``."""
    seen = visits.where(F.col("ts") < time_literal(moment))
    days_ago = seconds_between("ts", time_literal(moment)) / 86400
    counts = {f"last_{d}": F.count_if(days_ago <= d) for d in PERIODS} | {"ever": F.count("*")}
    users = seen.groupBy("userid").agg(
        F.log1p(F.min(days_ago)).alias("recency"),
        F.log1p(F.max(days_ago)).alias("known_for"),
        *[F.log1p(n).alias(name) for name, n in counts.items()],
    )
    features = VectorAssembler(inputCols=[c for c in users.columns if c != "userid"], outputCol="features")
    return features.transform(users).select("userid", "features")


def return_scores(usc: DataFrame, times: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``userid, score``: the chance, from 0 to 1, that a user seen before ``cutoff`` comes back within 30 days of it.

    A logistic regression on how recently and how often a user came. It learns
    from all users known 30 days before the cutoff and whether they came in
    those 30 days; nothing at or after the cutoff is read. If all of them did
    the same, or there were none, everybody gets that share, or 0.
    """
    owned = usc.where("userid is not null").select("sessionid", "userid").distinct()
    visits = owned.join(times.where(F.col("ts") < time_literal(cutoff)).distinct(), "sessionid").select("userid", "ts")
    visits = checkpointed(visits)
    start = cutoff - HORIZON
    back = visits.where(F.col("ts") >= time_literal(start)).select("userid").distinct().withColumn("came", F.lit(1.0))
    known = checkpointed(_behaviour(visits, start).join(back, "userid", "left").fillna(0.0, "came"))
    share = known.agg(F.avg("came")).first()[0] or 0.0
    users = _behaviour(visits, cutoff)
    if share in (0.0, 1.0):
        return users.select("userid", F.lit(share).alias("score"))
    model = LogisticRegression(labelCol="came", regParam=1e-4).fit(known)
    return model.transform(users).select("userid", vector_to_array("probability")[1].alias("score"))


USER_LIFETIME_CURVE_SQL = """
WITH u AS (
  SELECT userid, MIN(ts)::DATE AS first, MAX(ts)::DATE AS last FROM user_session_channel JOIN session_timestamp USING (sessionid)
  WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY 1
), d AS (
  SELECT CAST(last - first AS INTEGER) AS days, COUNT(*) AS n, COUNT(*) FILTER (WHERE last <= (SELECT MAX(last) FROM u) - 90) AS left_users
  FROM u GROUP BY 1
), r AS (SELECT days, CAST(SUM(n) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, left_users FROM d)
SELECT *, product(1 - left_users / at_risk::DOUBLE) OVER (ORDER BY days) AS still_active FROM r
"""


def user_lifetime_curve(usc: DataFrame, times: DataFrame, left_after: int = LEFT_AFTER) -> DataFrame:
    """``days, at_risk, left_users, still_active``: the share of users still active so many days after their first session.

    A user whose last session lies ``left_after`` days or more before the end of
    the data has left on that day. How long the others stay is not known yet.
    They count as long as they were seen and then drop out of the comparison
    (the Kaplan-Meier estimate), where a plain share would call them gone.
    There is a row for every number of days after which some user was last seen.
    """
    seen = times.where("ts is not null").groupBy("sessionid").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    users = usc.where("userid is not null").join(seen, "sessionid").groupBy("userid")
    users = checkpointed(users.agg(F.to_date(F.min("first")).alias("first"), F.to_date(F.max("last")).alias("last")))
    end = users.agg(F.max("last")).first()[0]
    gone = F.col("last") <= F.date_sub(F.lit(end), left_after)
    days = users.groupBy(F.datediff("last", "first").alias("days")).agg(F.count("*").alias("n"), F.count_if(gone).alias("left_users"))
    # From here on there is at most one row per day of the calendar.
    days = days.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days"))))
    share = F.product(1 - F.col("left_users") / F.col("at_risk")).over(Window.orderBy("days"))
    return days.select("days", "at_risk", "left_users", share.alias("still_active"))
