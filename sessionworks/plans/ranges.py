"""How far a channel's monthly revenue could differ by chance.

Revenue depends on which users happened to buy. The bootstrap asks what it would
have been had other users of the same kind come: every user is taken a random
number of times, Poisson distributed with mean 1, and the sum is drawn many
times. Users with the same amount are drawn together, because the number of
times that ``n`` users are taken is itself Poisson distributed, with mean ``n``.
So the work grows with the number of different amounts, not of users.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.plans.channels import user_revenue

#: Draws of each sum. The share of them below the range is then 2.5 % within 1.5 points in practice always.
DRAWS = 2000
SEED = 8
#: Tasks over which the amounts of one channel and month are spread.
PARTS = 16


def revenue_ranges(channels: DataFrame, usc: DataFrame, times: DataFrame, txns: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``month, channel, gross_revenue, low, high``: the range that holds the middle 95 % of redrawn revenue.

    One row for each row of the channel summary with revenue. Sessions without
    a user count as one user's. The draws depend on the amounts alone, so the
    same rows in any order give the same range.
    """
    parts = user_revenue(channels, usc, times, txns).where("gross is not null")
    amounts = parts.groupBy("month", "channel", "gross").agg(F.count("*").alias("users"))
    spread = amounts.repartition("month", "channel", F.pmod(F.xxhash64("gross"), F.lit(PARTS)))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(draws, np.int64))
        revenue = defaultdict(int)
        for batch in batches:
            for month, channel, amount, users in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                times_taken = np.random.default_rng([SEED, amount % 2**64]).poisson(users, draws)
                sums[month, channel] += amount * times_taken
                revenue[month, channel] += amount * users
        for (month, channel), drawn in sums.items():
            row = {"month": month, "channel": channel, "gross": revenue[month, channel], "drawn": drawn}
            yield pa.RecordBatch.from_pylist([row], pa.schema(DRAWN))

    drawn = spread.mapInArrow(draw, "month string, channel string, gross long, drawn array<long>")
    drawn = drawn.select("month", "channel", "gross", F.posexplode("drawn").alias("no", "drawn"))
    drawn = drawn.groupBy("month", "channel", "no").agg(F.sum("gross").alias("gross"), F.sum("drawn").alias("drawn"))
    ends = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY drawn)").cast("double") for p in (0.025, 0.975)]
    return drawn.groupBy("month", "channel").agg(F.max("gross").alias("gross_revenue"), ends[0].alias("low"), ends[1].alias("high"))


DRAWN = [("month", pa.string()), ("channel", pa.string()), ("gross", pa.int64()), ("drawn", pa.list_(pa.int64()))]
