"""Daily sessions expected per channel in the coming weeks.

A forecast is a straight line through past days, in which recent days weigh
more, times a factor for the day of the week. How fast the weight of a day
fades, and how much of the line's slope carries on, differs between steady and
changing channels. So each combination first forecasts periods that are already
over, and the one with the smallest error there makes the channel's forecast.
All of it works on one row per channel and calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionworks.functions import time_literal
from sessionworks.operators.components import checkpointed
from sessionworks.plans.visits import daily_channel_sessions

#: Days forecast.
AHEAD = 28
#: Days after which a day weighs half.
HALF_LIVES = (14.0, 42.0, 126.0)
#: Parts of the slope that carry on.
TRENDS = (0.0, 0.5, 1.0)
#: Past periods of ``AHEAD`` days on which the combinations are tried.
TRIALS = 4
#: Average days added to each day of the week, so that a short history gives no wild factors.
AVERAGE_DAYS = 2.0
LINE = ["channel", "start", "half_life"]


def channel_sessions_forecast(channel: DataFrame, usc: DataFrame, times: DataFrame, cutoff: dt.date) -> DataFrame:
    """``channel, day, forecast``: expected sessions of every listed channel on the 28 days beginning with ``cutoff``.

    Only timestamps before ``cutoff`` are read. Days without sessions count as
    0, so a channel that never had any is forecast 0. No forecast is negative.
    """
    seen = times.where(F.col("ts") < time_literal(dt.datetime.combine(cutoff, dt.time())))
    counts = checkpointed(daily_channel_sessions(channel, usc, seen))
    starts = [cutoff - dt.timedelta(days=AHEAD * n) for n in range(TRIALS + 1)]
    # Every trial has some days to learn from, also for a channel that is new or unused.
    latest_first = F.lit(starts[-1] - dt.timedelta(days=AHEAD))
    firsts = channel.select("channel").distinct().join(counts.groupBy("channel").agg(F.min("day").alias("first")), "channel", "left")
    days = F.sequence(F.least("first", latest_first), F.lit(cutoff - dt.timedelta(days=1)))
    history = firsts.select("channel", F.explode(days).alias("day")).join(counts, ["channel", "day"], "left").fillna(0, "sessions")
    forecasts = checkpointed(_forecasts(history, starts))
    errors = forecasts.join(history, ["channel", "day"]).groupBy("channel", "half_life", "trend")
    errors = errors.agg(F.sum(F.abs(F.col("forecast") - F.col("sessions"))).alias("error"))
    best = errors.groupBy("channel").agg(F.min_by(F.struct("half_life", "trend"), F.struct("error", "half_life", "trend")).alias("best"))
    best = best.select("channel", "best.*")
    return forecasts.where(F.col("start") == F.lit(cutoff)).join(best, best.columns).select("channel", "day", "forecast")


def _forecasts(history: DataFrame, starts: list[dt.date]) -> DataFrame:
    """``channel, start, half_life, trend, day, forecast`` for each start and combination, learned from the days before the start."""
    learned = history.withColumn("start", F.explode(F.array(*map(F.lit, starts)))).where("day < start")
    learned = learned.withColumn("half_life", F.explode(F.array(*map(F.lit, HALF_LIVES))))
    age = F.datediff("start", "day")
    learned = learned.withColumn("age", age).withColumn("w", F.pow(F.lit(0.5), F.col("age") / F.col("half_life")))
    terms = {"w": "w", "wx": "w * age", "wy": "w * sessions", "wxx": "w * age * age", "wxy": "w * age * sessions"}
    by_weekday = learned.groupBy(*LINE, F.weekday("day").alias("weekday")).agg(*[F.expr(f"sum({e})").alias(n) for n, e in terms.items()])
    w, wx, wy, wxx, wxy = (F.sum(name).over(Window.partitionBy(*LINE)) for name in terms)
    lines = by_weekday.select(
        *LINE,
        "weekday",
        (wx / w).alias("age"),
        (wy / w).alias("level"),
        ((w * wxy - wx * wy) / (w * wxx - wx * wx)).alias("slope"),
        ((F.col("wy") + AVERAGE_DAYS * wy / w) / (F.col("w") + AVERAGE_DAYS)).alias("weekday_level"),
    )
    factor = F.when(F.col("level") > 0, F.col("weekday_level") / F.col("level")).otherwise(0.0)
    ahead = F.pmod(F.col("weekday") - F.weekday("start"), F.lit(7)) + F.col("week") * 7
    lines = lines.withColumn("trend", F.explode(F.array(*map(F.lit, TRENDS)))).withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(AHEAD // 7 - 1))))
    expected = F.col("level") - F.col("trend") * F.col("slope") * (F.col("age") + ahead)
    return lines.select(*LINE, "trend", F.date_add("start", ahead).alias("day"), (F.greatest(expected, F.lit(0.0)) * factor).alias("forecast"))
