"""A small hand-made session data set with the edge cases the reports must get right.

The rows are made up for the tests: a refunded purchase, a zero amount, a
NULL refund flag, a session without a timestamp, an unlisted channel, a
listed channel without sessions, a timestamp without an owner row, and a
user who skips a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from sessionworks.sources.tables import (
    CHANNEL,
    SESSION_TIMESTAMP,
    SESSION_TRANSACTION,
    USER_SESSION_CHANNEL,
)

T = dt.datetime

SESSIONS = [
    # sessionid, userid, channel, ts, refunded, amount; "-" means no row in that table
    ("s01", 1, "Google", T(2019, 5, 1, 9, 0), False, 100),
    ("s02", 1, "Google", T(2019, 5, 31, 23, 59, 59), True, 50),
    ("s03", 2, "Google", T(2019, 5, 10, 9, 30), False, 0),
    ("s04", 3, "Google", T(2019, 5, 20, 14, 0), "-", "-"),
    ("s05", 1, "Youtube", T(2019, 6, 1, 0, 0), True, 30),
    ("s06", 4, "Youtube", T(2019, 6, 15, 14, 0), "-", "-"),
    ("s07", 2, "Google", T(2019, 8, 4, 9, 15), None, 70),
    ("s08", 5, "Youtube", "-", "-", "-"),
    ("s09", 3, "Other", T(2019, 8, 20, 21, 0), False, 70),
    ("s99", "-", "-", T(2019, 7, 7, 12, 0), "-", "-"),
]


def golden_tables(spark: SparkSession):
    channel = spark.createDataFrame([("Google",), ("Youtube",), ("tiktok",)], CHANNEL)
    usc = spark.createDataFrame(
        [(u, s, c) for s, u, c, *_ in SESSIONS if u != "-"], USER_SESSION_CHANNEL
    )
    times = spark.createDataFrame([(s, ts) for s, _, _, ts, *_ in SESSIONS if ts != "-"], SESSION_TIMESTAMP)
    txns = spark.createDataFrame(
        [(s, r, a) for s, _, _, _, r, a in SESSIONS if a != "-"], SESSION_TRANSACTION
    )
    return channel, usc, times, txns
