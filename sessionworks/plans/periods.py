"""Active users of any range of days, from one small stored sketch per day and channel.

Distinct users cannot be added up over days. The stored sketches can: the union
of several days' sketches estimates the users of all of them together, each
once. Sessions are read only for the days that are new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.operators.components import checkpointed
from sessionworks.streaming.feeds import replace_keys

#: Logarithm of the sketches' size. The usual error is 0.6 %, so one of 5 % does not occur.
SKETCH_SIZE = 15
LAST_DAYS = (7, 28)


def add_daily_users(usc: DataFrame, times: DataFrame, table: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Add the days of ``times`` to ``table``, which has ``day, channel, users`` (a sketch of the user ids); returns it.

    ``times`` holds all timestamps of the days to be added; a day that is
    stored already is replaced, all or nothing, and the others stay. Sessions
    without a user or a time do not count.
    """
    starts = times.where("ts is not null").select("sessionid", F.to_date("ts").alias("day")).distinct()
    active = usc.where("userid is not null").join(starts, "sessionid")
    daily = active.groupBy("day", "channel").agg(F.hll_sketch_agg("userid", size).alias("users"))
    return replace_keys(usc.sparkSession, table, checkpointed(daily), ["day"])


def period_active_users(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """``first_day, last_day, channel, active_users``: estimated users active in each of ``periods``, per channel.

    ``daily`` is a table from :func:`add_daily_users`, ``periods`` any list of
    ``first_day, last_day``, both included. A channel without active users in a
    period has no row for it. A missing channel is a channel.
    """
    days = periods.select("first_day", "last_day").distinct()
    days = days.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    users = F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("active_users")
    return daily.join(days, "day").groupBy("first_day", "last_day", "channel").agg(users)


def last_days(daily: DataFrame, lengths: Sequence[int] = LAST_DAYS) -> DataFrame:
    """For every stored day, the periods of the last so many days up to it."""
    first = F.explode(F.array(*[F.date_sub("day", n - 1) for n in lengths]))
    return daily.select("day").distinct().select(first.alias("first_day"), F.col("day").alias("last_day"))
