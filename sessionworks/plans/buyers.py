"""Reports on paying users: segments, shops with common buyers, and the comparison of two groups."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworks.functions import time_literal
from sessionworks.operators.components import checkpointed
from sessionworks.operators.running import running
from sessionworks.plans.payments import APPROVED_PAYMENTS_SQL, approved_payments

MIN_COMMON_BUYERS = 3

#: Pairs of shops that one task makes and counts, which bounds its memory.
PAIRS_PER_TASK = 1_000_000

# ---------------------------------------------------------------- segments

RFM_SEGMENTS_SQL = f"""
WITH u AS (
  SELECT userid, MAX(paid_at) AS last_paid_at, COUNT(*) AS payments, CAST(SUM(COALESCE(amount, 0)) AS BIGINT) AS amount
  FROM ({APPROVED_PAYMENTS_SQL}) GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // COUNT(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary
FROM u
"""


def rfm_segments(payments: DataFrame) -> DataFrame:
    """``userid, last_paid_at, payments, amount, recency, frequency, monetary``: each paying user's fifths, 5 being the best.

    Users with equal values are in the same fifth. The four values at which a
    fifth begins are found from the number of users per value, so the users
    themselves are never sorted or ranked.
    """
    users = approved_payments(payments).groupBy("userid").agg(
        F.max("paid_at").alias("last_paid_at"),
        F.count("*").alias("payments"),
        F.sum(F.coalesce("amount", F.lit(0))).alias("amount"),
    )
    users = checkpointed(users)
    total = users.count()
    scores = {"recency": "last_paid_at", "frequency": "payments", "monetary": "amount"}
    return users.select("*", *[_fifth(users, total, column).alias(name) for name, column in scores.items()])


def _fifth(users: DataFrame, total: int, column: str) -> Column:
    """1 plus the number of fifths that begin at or below the value."""
    counts = running(users.groupBy(column).agg(F.count("*").alias("n")), [], column, {"up_to": "n"})
    lower = F.col("up_to") - F.col("n")
    begins = counts.agg(*[F.min(F.when(lower * 5 >= k * total, F.col(column))) for k in range(1, 5)]).first()
    begins = [time_literal(v) if isinstance(v, dt.datetime) else F.lit(v) for v in begins if v is not None]
    reached = [(F.col(column) >= value).cast("int") for value in begins]
    return reduce(Column.__add__, reached, F.lit(1))


# ---------------------------------------------------------------- shops with common buyers

SHOP_AFFINITY_SQL = f"""
WITH b AS (SELECT DISTINCT userid, shop FROM ({APPROVED_PAYMENTS_SQL})),
n AS (SELECT shop, COUNT(*) AS buyers FROM b GROUP BY 1),
p AS (
  SELECT a.shop AS shop_a, c.shop AS shop_b, COUNT(*) AS buyers_both
  FROM b a JOIN b c ON a.userid = c.userid AND a.shop < c.shop GROUP BY 1, 2 HAVING COUNT(*) >= 3
), l AS (
  SELECT shop_a, shop_b, x.buyers AS buyers_a, y.buyers AS buyers_b, buyers_both,
         buyers_both::DOUBLE * (SELECT COUNT(DISTINCT userid) FROM b) / (x.buyers::DOUBLE * y.buyers) AS lift
  FROM p JOIN n x ON shop_a = x.shop JOIN n y ON shop_b = y.shop
)
SELECT * FROM l WHERE lift > 1
"""


def shop_affinity(payments: DataFrame) -> DataFrame:
    """``shop_a, shop_b, buyers_a, buyers_b, buyers_both, lift``: pairs of shops that share more buyers than by chance.

    Shops with too few buyers are left out before shops are paired. Pairs are
    counted in the task that makes them before they are shuffled.
    """
    bought = checkpointed(approved_payments(payments).select("userid", "shop").distinct())
    buyers = bought.select("userid").distinct().count()
    shops = bought.groupBy("shop").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= MIN_COMMON_BUYERS)
    pairs = shop_pairs(bought.join(shops, "shop")).groupBy("shop_a", "shop_b", "buyers_a", "buyers_b")
    pairs = pairs.agg(F.count("*").alias("buyers_both")).where(F.col("buyers_both") >= MIN_COMMON_BUYERS)
    by_chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs.withColumn("lift", F.col("buyers_both") * F.lit(float(buyers)) / by_chance).where("lift > 1")


def shop_pairs(bought: DataFrame) -> DataFrame:
    """``shop_a, buyers_a, shop_b, buyers_b`` for each two shops of each buyer in ``bought`` (``userid, shop, buyers``).

    The number of tasks follows the number of pairs. That grows with the square
    of a buyer's shops, so a buyer of very many shops is dealt to several tasks:
    each takes a slice of the first shops and all second ones.
    """
    spark = bought.sparkSession
    made = F.expr("shops * (shops - 1) div 2")
    users = bought.groupBy("userid").agg(F.count("*").alias("shops")).select("userid", made.alias("made"))
    total = users.agg(F.sum("made")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // PAIRS_PER_TASK)
    large = users.where(F.col("made") > PAIRS_PER_TASK).select("userid", F.ceil(F.col("made") / PAIRS_PER_TASK).alias("slices"))
    bought = bought.join(F.broadcast(large), "userid", "left").withColumn("slices", F.coalesce("slices", F.lit(1).cast("long")))
    slice_a = F.pmod(F.xxhash64("shop"), "slices")
    slice_b = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    a, b = (
        bought.select("userid", part.alias("slice"), F.col("shop").alias(f"shop_{x}"), F.col("buyers").alias(f"buyers_{x}"))
        .repartition(tasks, "userid", "slice")
        for x, part in (("a", slice_a), ("b", slice_b))
    )
    return a.join(b, ["userid", "slice"]).where("shop_a < shop_b").drop("userid", "slice")


# ---------------------------------------------------------------- two variants

EXPERIMENT_READOUT_SQL = """
WITH x AS (
  SELECT sessionid, SUM(COALESCE(amount, 0)) AS revenue, MAX(CASE WHEN amount > 0 THEN 1 ELSE 0 END) AS buyer
  FROM (SELECT DISTINCT * FROM session_transaction) GROUP BY 1
), u AS (
  SELECT userid, userid % 2 = 0 AS a, COALESCE(SUM(revenue), 0) AS revenue, COALESCE(MAX(buyer), 0) AS buyer
  FROM (SELECT DISTINCT userid, sessionid FROM user_session_channel WHERE userid IS NOT NULL) LEFT JOIN x USING (sessionid) GROUP BY 1
), m AS (SELECT 'buyer' AS metric, a, buyer::DOUBLE AS v FROM u UNION ALL SELECT 'revenue', a, revenue::DOUBLE FROM u),
s AS (
  SELECT metric, COUNT(*) FILTER (WHERE a) AS users_a, COUNT(*) FILTER (WHERE NOT a) AS users_b,
         AVG(v) FILTER (WHERE a) AS mean_a, AVG(v) FILTER (WHERE NOT a) AS mean_b,
         VAR_SAMP(v) FILTER (WHERE a) AS va, VAR_SAMP(v) FILTER (WHERE NOT a) AS vb
  FROM m GROUP BY 1
)
SELECT metric, users_a, users_b, mean_a, mean_b, mean_b - mean_a AS difference,
       (mean_b - mean_a) / NULLIF(SQRT(va / users_a + vb / users_b), 0) AS z_score
FROM s
"""


def experiment_readout(usc: DataFrame, txns: DataFrame, in_a: Column) -> DataFrame:
    """``metric, users_a, users_b, mean_a, mean_b, difference, z_score`` for the metrics ``buyer`` and ``revenue``.

    ``in_a`` tells from ``userid`` whether a user saw variant a; all others saw
    b. Users without a purchase count with 0.
    """
    amount = F.coalesce("amount", F.lit(0))
    spent = txns.distinct().groupBy("sessionid").agg(F.sum(amount).alias("revenue"), F.max((amount > 0).cast("int")).alias("buyer"))
    owned = usc.where("userid is not null").select("userid", "sessionid").distinct()
    users = owned.join(spent, "sessionid", "left").groupBy("userid").agg(
        *[F.coalesce(total(name), F.lit(0)).cast("double").alias(name) for name, total in (("buyer", F.max), ("revenue", F.sum))]
    )
    users = users.select("buyer", "revenue", in_a.alias("in_a"))
    sides = {"a": F.col("in_a"), "b": ~F.col("in_a")}
    metrics = []
    for metric in ("buyer", "revenue"):
        columns = [F.lit(metric).alias("metric")]
        for side, seen in sides.items():
            value = F.when(seen, F.col(metric))
            columns += [F.count(value).alias(f"users_{side}"), F.avg(value).alias(f"mean_{side}"), F.var_samp(value).alias(f"v_{side}")]
        metrics.append(F.struct(*columns))
    rows = users.agg(F.array(*metrics).alias("metrics")).select(F.inline("metrics"))
    difference = F.col("mean_b") - F.col("mean_a")
    error = F.sqrt(F.try_divide("v_a", "users_a") + F.try_divide("v_b", "users_b"))
    return rows.select(
        "metric", "users_a", "users_b", "mean_a", "mean_b", difference.alias("difference"), F.try_divide(difference, error).alias("z_score")
    )
