"""Revenue reports over session owners and purchases.

Purchases are folded to one row per session before they meet the owner
table (see :mod:`sessionworks.plans.sessions`), so a repeated session id
multiplies sums exactly as the raw join would, without materialising the
product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.functions import is_false, is_not_false, is_not_true, is_true
from sessionworks.plans.sessions import session_purchases

TOP_USERS_BY_REVENUE_SQL = """
SELECT u.userid, CAST(SUM(x.amount) AS BIGINT) AS gross_revenue
FROM user_session_channel u JOIN session_transaction x ON u.sessionid = x.sessionid
GROUP BY u.userid
ORDER BY gross_revenue DESC NULLS FIRST, u.userid ASC NULLS LAST
LIMIT 10
"""


def top_users_by_revenue(usc: DataFrame, txns: DataFrame, k: int = 10) -> DataFrame:
    """``userid, gross_revenue``: the ``k`` users with the largest purchase total, refunds included.

    Ordered by revenue descending with NULL first (a user whose amounts are
    all NULL ranks first), then ``userid`` ascending with NULL last. The
    limit is a per-task top-k followed by a merge of ``k`` rows per task, not
    a global sort.
    """
    purchases = session_purchases(txns).select("sessionid", "gross")
    per_user = usc.select("sessionid", "userid").join(purchases, "sessionid").groupBy("userid").agg(
        F.sum("gross").alias("gross_revenue")
    )
    return per_user.orderBy(
        F.col("gross_revenue").desc_nulls_first(), F.col("userid").asc_nulls_last()
    ).limit(k)


USER_REVENUE_PROFILE_SQL = """
WITH u AS (SELECT * FROM user_session_channel WHERE userid IS NOT NULL),
s AS (
  SELECT u.userid, COUNT(DISTINCT u.sessionid) AS sessions, COUNT(DISTINCT u.channel) AS channels
  FROM u GROUP BY u.userid
),
f AS (
  SELECT u.userid, MIN(t.ts) AS first_ts
  FROM u JOIN session_timestamp t ON u.sessionid = t.sessionid GROUP BY u.userid
),
p AS (
  SELECT u.userid, COUNT(x.amount) AS purchases, CAST(SUM(x.amount) AS BIGINT) AS gross_revenue,
         CAST(SUM(CASE WHEN x.refunded = false THEN x.amount END) AS BIGINT) AS net_revenue
  FROM u JOIN session_transaction x ON u.sessionid = x.sessionid GROUP BY u.userid
)
SELECT s.userid, s.sessions, f.first_ts, s.channels,
       COALESCE(p.purchases, 0) AS purchases, p.gross_revenue, p.net_revenue
FROM s LEFT JOIN f ON s.userid = f.userid LEFT JOIN p ON s.userid = p.userid
"""


def user_revenue_profile(usc: DataFrame, times: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per user: sessions, first visit, channels, purchases, gross and net revenue.

    ``purchases`` counts owner-row × transaction-row pairs with an amount;
    ``gross_revenue`` equals the user's total in :func:`top_users_by_revenue`.

    Two distinct counts in one aggregate would make Spark expand every row
    once per distinct column. Instead the session measures are folded per
    ``(userid, sessionid)`` and then per user, the channels are counted from
    distinct ``(userid, channel)`` pairs, and the two one-row-per-user
    results are joined on ``userid``; each step is partially aggregated
    before its shuffle.
    """
    first = times.filter(F.col("ts").isNotNull()).groupBy("sessionid").agg(F.min("ts").alias("first_ts"))
    purchases = session_purchases(txns).select("sessionid", "amount_rows", "gross", "net")
    owners = usc.filter(F.col("userid").isNotNull())
    per_session = (
        owners.select("userid", "sessionid")
        .join(first, "sessionid", "left")
        .join(purchases, "sessionid", "left")
        .groupBy("userid", "sessionid")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.sum("amount_rows").alias("amount_rows"),
            F.sum("gross").alias("gross"),
            F.sum("net").alias("net"),
        )
    )
    per_user = per_session.groupBy("userid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("first_ts").alias("first_ts"),
        F.coalesce(F.sum("amount_rows"), F.lit(0)).cast("long").alias("purchases"),
        F.sum("gross").cast("long").alias("gross_revenue"),
        F.sum("net").cast("long").alias("net_revenue"),
    )
    channels = (
        owners.filter(F.col("channel").isNotNull())
        .select("userid", "channel")
        .distinct()
        .groupBy("userid")
        .agg(F.count(F.lit(1)).alias("channels"))
    )
    joined = per_user.join(channels, "userid", "left")
    return joined.select(
        "userid",
        "sessions",
        "first_ts",
        F.coalesce(F.col("channels"), F.lit(0)).cast("long").alias("channels"),
        "purchases",
        "gross_revenue",
        "net_revenue",
    )


AMOUNT_BANDS_SQL = """
SELECT CASE WHEN amount IS NULL THEN NULL
            WHEN amount < 0 THEN 'negative'
            WHEN amount = 0 THEN 'zero'
            WHEN amount < 50 THEN 'small'
            WHEN amount < 200 THEN 'medium'
            ELSE 'large' END AS band,
       COUNT(*) AS rows, CAST(SUM(amount) AS BIGINT) AS amount
FROM session_transaction GROUP BY 1
"""


def amount_bands(txns: DataFrame) -> DataFrame:
    """``band, rows, amount``: transaction rows and revenue by amount band (NULL band kept)."""
    amount = F.col("amount")
    band = (
        F.when(amount < 0, "negative")
        .when(amount == 0, "zero")
        .when(amount < 50, "small")
        .when(amount < 200, "medium")
        .when(amount >= 200, "large")
    )
    return txns.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("long").alias("amount")
    )


REFUND_FLAG_COUNTS_SQL = """
SELECT 'is_true' AS predicate, COUNT(*) FILTER (WHERE refunded IS TRUE) AS rows FROM session_transaction
UNION ALL SELECT 'is_not_true', COUNT(*) FILTER (WHERE refunded IS NOT TRUE) FROM session_transaction
UNION ALL SELECT 'is_false', COUNT(*) FILTER (WHERE refunded IS FALSE) FROM session_transaction
UNION ALL SELECT 'is_not_false', COUNT(*) FILTER (WHERE refunded IS NOT FALSE) FROM session_transaction
"""


def refund_flag_counts(txns: DataFrame) -> DataFrame:
    """``predicate, rows``: rows accepted by each null-safe refund test, in one scan."""
    tests = {
        "is_true": is_true("refunded"),
        "is_not_true": is_not_true("refunded"),
        "is_false": is_false("refunded"),
        "is_not_false": is_not_false("refunded"),
    }
    counts = txns.agg(*[F.count_if(c).alias(name) for name, c in tests.items()])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("predicate"), F.col(name).alias("rows"))
                for name in tests
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.predicate", "r.rows")


TRANSACTIONS_WITHOUT_SESSION_SQL = """
SELECT x.* FROM session_transaction x
WHERE NOT EXISTS (SELECT 1 FROM user_session_channel u WHERE u.sessionid = x.sessionid)
"""


def transactions_without_session(txns: DataFrame, usc: DataFrame) -> DataFrame:
    """Transaction rows, repeats kept, whose session has no owner row.

    The owner side is reduced to distinct session ids first, so the anti-join
    probes one row per id.
    """
    owned = usc.select("sessionid").distinct()
    return txns.join(owned, "sessionid", "left_anti").select("sessionid", "refunded", "amount")


# ---------------------------------------------------------------- reconciliation

REVENUE_RECONCILIATION_SQL = """
WITH o AS (
  SELECT sessionid, COUNT(*) FILTER (WHERE channel IN (SELECT channel FROM channel)) AS listed FROM user_session_channel GROUP BY 1
), t AS (SELECT sessionid, COUNT(*) AS n FROM session_timestamp GROUP BY 1),
c AS (
  SELECT x.amount, o.listed IS NULL AS no_owner, COALESCE(o.listed, 0) * COALESCE(t.n, 1) AS copies
  FROM session_transaction x LEFT JOIN o USING (sessionid) LEFT JOIN t USING (sessionid) WHERE x.amount IS NOT NULL
)
SELECT CASE WHEN no_owner THEN 'no_owner' WHEN copies = 0 THEN 'unlisted_channel' WHEN copies = 1 THEN 'once' ELSE 'repeated' END AS fate,
       COUNT(*) AS rows, CAST(SUM(amount) AS BIGINT) AS recorded, CAST(SUM(amount * copies) AS BIGINT) AS reported
FROM c GROUP BY 1
"""


def revenue_reconciliation(channel: DataFrame, usc: DataFrame, times: DataFrame, txns: DataFrame) -> DataFrame:
    """``fate, rows, recorded, reported``: why recorded purchases and the gross revenue of the channel summary differ.

    The summary counts an amount once for every pair of an owner row with a
    listed channel and a timestamp row of the session. Every table is reduced
    to one row per session before the joins.
    """
    spent = txns.where("amount is not null").groupBy("sessionid").agg(F.count("*").alias("rows"), F.sum("amount").alias("recorded"))
    listed = channel.select(F.col("channel").alias("known")).distinct()
    owners = usc.select("sessionid", "channel").join(listed, F.col("channel") == F.col("known"), "left")
    owners = owners.groupBy("sessionid").agg(F.count("known").alias("listed"))
    starts = times.groupBy("sessionid").agg(F.count("*").alias("starts"))
    counted = spent.join(owners, "sessionid", "left").join(starts, "sessionid", "left")
    copies = F.coalesce("listed", F.lit(0)) * F.coalesce("starts", F.lit(1))
    fate = F.when(F.col("listed").isNull(), "no_owner").when(copies == 0, "unlisted_channel").when(copies == 1, "once").otherwise("repeated")
    return counted.groupBy(fate.alias("fate")).agg(
        F.sum("rows").alias("rows"), F.sum("recorded").alias("recorded"), F.sum(F.col("recorded") * copies).alias("reported")
    )
