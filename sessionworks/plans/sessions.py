"""Building blocks shared by the session reports.

Session tables carry no enforced key, so a ``sessionid`` may repeat in any
of them and a join multiplies the repeats. The reports keep that meaning
exactly, but they shrink the timestamp and transaction sides to one row per
session (and time grain) *before* joining, carrying a multiplicity where a
sum needs it. A session id that repeats very often then costs a handful of
rows per task instead of a product of its repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworks.functions import is_false

Grain = Callable[[Column], Column]


def session_grains(times: DataFrame, grain: Grain, name: str, keep_null_ts: bool = True) -> DataFrame:
    """``sessionid, <name>, copies``: timestamp rows per session and time grain.

    ``copies`` is how many timestamp rows fall in that grain, so sums over a
    join with it stay equal to sums over the raw join.
    """
    t = times if keep_null_ts else times.filter(F.col("ts").isNotNull())
    return t.groupBy("sessionid", grain(F.col("ts")).alias(name)).agg(
        F.count(F.lit(1)).alias("copies")
    )


def session_purchases(txns: DataFrame) -> DataFrame:
    """One row per session with its purchases folded together.

    ``txn_rows`` (transaction rows), ``amount_rows`` (rows with an amount),
    ``gross`` (sum of amount), ``net`` (sum of amount where refunded is
    false), ``net_zeroed`` (sum of amount with refunded rows as 0, null flag
    counted), ``paid_rows`` (rows with amount > 0) and ``max_amount``. Sums are
    NULL when no term is present, as SQL's ``SUM``.
    """
    amount = F.col("amount")
    return txns.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.count(amount).alias("amount_rows"),
        F.sum(amount).alias("gross"),
        F.sum(F.when(is_false("refunded"), amount)).alias("net"),
        F.sum(F.when(F.col("refunded").eqNullSafe(True), F.lit(0)).otherwise(amount)).alias(
            "net_zeroed"
        ),
        F.count_if(amount > 0).alias("paid_rows"),
        F.max(amount).alias("max_amount"),
    )


def times_weighted(col: str, copies: str = "copies") -> Column:
    """A per-session sum repeated once per matching timestamp row."""
    return F.col(col) * F.coalesce(F.col(copies), F.lit(1))
