"""Streams that report early and correct themselves: visits as they close, and the visit before each payment.

Both jobs keep what they know in tables partitioned by micro-batch. A micro-batch
reads the partitions of those before it and replaces its own, so one that is
replayed after a stop gives the same rows, and none is lost or counted twice.
A user with a tenth of all sessions would be one key of one task in a
streaming state; in these tables the user's rows are spread like all others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionworks.functions import time_literal
from sessionworks.operators.components import checkpointed
from sessionworks.operators.running import running
from sessionworks.plans.visits import VISIT, VISIT_GAP, count_sessions, half_hours, merged_visits, user_moments
from sessionworks.streaming.feeds import _foreach_batch
from sessionworks.warehouse.loads import overwrite_partition
from sessionworks.warehouse.publish import publish, quote, table_kind
from sessionworks.warehouse.tables import create_table

DELAY = dt.timedelta(days=1)
WEEK = dt.timedelta(days=7)
BATCH = "batch"

PAYMENT_VISITS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, userid, paid_at FROM payments),
v AS (SELECT DISTINCT userid, ts FROM user_session_channel JOIN session_timestamp USING (sessionid))
SELECT payment_id, p.userid, paid_at, MAX(ts) AS last_visit_at
FROM p LEFT JOIN v ON p.userid = v.userid AND ts BETWEEN paid_at - INTERVAL 7 DAY AND paid_at
GROUP BY 1, 2, 3
"""


class _Parts:
    """Tables named after a job's result, each with a partition per micro-batch."""

    def __init__(self, spark: SparkSession, name: str, schemas: Mapping[str, str]):
        self.spark, self.name = spark, name
        for part, schema in schemas.items():
            if table_kind(spark, f"{name}_{part}") is None:
                create_table(spark, f"{name}_{part}", T.StructType.fromDDL(f"{schema}, {BATCH} string"), [BATCH])

    def read(self, part: str, before: str | None = None) -> DataFrame:
        rows = self.spark.table(f"{self.name}_{part}")
        return (rows if before is None else rows.where(F.col(BATCH) < before)).drop(BATCH)

    def of(self, part: str, batch: str) -> DataFrame:
        return self.spark.table(f"{self.name}_{part}").where(F.col(BATCH) == batch).drop(BATCH)

    def last(self, part: str) -> str:
        """The latest micro-batch, even if it had no rows."""
        found = self.spark.sql(f"SHOW PARTITIONS {quote(f'{self.name}_{part}')}").collect()
        return max((r[0].removeprefix(f"{BATCH}=") for r in found), default="")

    def write(self, part: str, rows: DataFrame, batch: str) -> DataFrame:
        overwrite_partition(self.spark, f"{self.name}_{part}", rows, BATCH, batch)
        return self.of(part, batch)


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _latest(rows: DataFrame, column: str) -> dt.datetime:
    return rows.agg(F.max(column)).first()[0] or dt.datetime.min + 2 * WEEK


def live_visits(times: DataFrame, usc: DataFrame, table: str, checkpoint: str, delay: dt.timedelta = DELAY) -> DataFrame:
    """Keep ``userid, visit_start, visit_end, sessions`` of :func:`sessionworks.plans.visits.user_visits` while timestamps arrive.

    ``times`` is a stream of session timestamps, ``usc`` the static owner rows.
    A visit is closed when timestamps have arrived that are ``delay`` and half
    an hour later than its end; it then goes to ``<table>_closed``. A
    timestamp more than ``delay`` behind the latest one of earlier
    micro-batches goes to ``<table>_late``. When all that has arrived is
    taken, ``table`` is published: the closed and the open visits, corrected by
    the late rows, which may lengthen a visit, join two or add one.
    """
    spark = times.sparkSession
    visit = "userid long, visit_start timestamp_ntz, visit_end timestamp_ntz"
    moments = "userid long, sessionid string, ts timestamp_ntz"
    parts = _Parts(spark, table, {"rows": moments, "late": moments, "open": visit, "closed": f"{visit}, sessions long"})
    latest: list[dt.datetime] = []

    def take(batch: DataFrame, batch_id: int) -> None:
        now = _batch_name(batch_id)
        if not latest:
            latest.append(_latest(parts.read("rows", before=now), "ts"))
        due = latest[0] - delay
        border = time_literal(due)
        rows = parts.write("rows", user_moments(usc, batch), now)
        first, last = rows.agg(F.min("ts"), F.max("ts")).first()
        any_late = first is not None and first < due
        parts.write("late", rows.where(F.col("ts") < border) if any_late else rows.limit(0), now)
        latest[0] = max(latest[0], last or latest[0])
        before = parts.of("open", _batch_name(batch_id - 1))
        visits = merged_visits(half_hours(rows.where(F.col("ts") >= border)).unionByName(before)).drop("parts")
        visits = checkpointed(visits.withColumn("is_closed", F.col("visit_end") < time_literal(latest[0] - delay - VISIT_GAP)))
        parts.write("open", visits.where("not is_closed"), now)
        closed = visits.where("is_closed").select(*VISIT)
        first = closed.agg(F.min("visit_start")).first()[0]
        if first is not None:
            closed = count_sessions(closed, parts.read("rows").where(F.col("ts") >= time_literal(first)))
            parts.write("closed", closed, now)

    _foreach_batch(times, checkpoint, "append", take)
    return publish(_corrected_visits(parts), table)


def _corrected_visits(parts: _Parts) -> DataFrame:
    """Closed and open visits joined with the late rows; only those that changed or are open are counted again."""
    loose = parts.of("open", parts.last("open")).unionByName(half_hours(parts.read("late")))
    found = parts.read("closed").unionByName(loose, allowMissingColumns=True)
    found = checkpointed(merged_visits(found, F.max("sessions").alias("sessions")))
    is_same = (F.col("parts") == 1) & F.col("sessions").isNotNull()
    same, others = found.where(is_same).select(*VISIT, "sessions"), found.where(~is_same).select(*VISIT)
    first, last = others.agg(F.min("visit_start"), F.max("visit_end")).first()
    if first is None:
        return same
    rows = parts.read("rows").where(F.col("ts").between(time_literal(first), time_literal(last)))
    return same.unionByName(count_sessions(others, rows))


def payment_visits(
    payments: DataFrame,
    times: DataFrame,
    usc: DataFrame,
    table: str,
    checkpoint: str,
    delay: dt.timedelta = DELAY,
    within: dt.timedelta = WEEK,
) -> DataFrame:
    """``payment_id, userid, paid_at, last_visit_at``: each payment and the buyer's latest visit in the week before it.

    ``payments`` and ``times`` are streams, ``usc`` holds the static owner
    rows. A visit is the time of a session of the same user, up to ``within``
    before the payment or at the same moment. Whichever of the two arrives
    later finds the other; a visit that arrives late only ever moves
    ``last_visit_at`` up, so ``<table>_matches`` keeps all that was found and
    the latest counts. A payment goes to ``<table>_unmatched`` once timestamps
    have arrived that are ``delay`` later than it and no visit was found.
    """
    spark = payments.sparkSession
    payment = "payment_id long, userid long, paid_at timestamp_ntz"
    tables = {"payments": payment, "visits": "userid long, ts timestamp_ntz", "unmatched": payment}
    parts = _Parts(spark, table, tables | {"matches": f"{payment}, last_visit_at timestamp_ntz"})
    key = ["payment_id", "userid", "paid_at"]
    latest: list[dt.datetime] = []

    def between(rows: DataFrame, column: str, others: DataFrame, other: str, earlier: dt.timedelta, later: dt.timedelta) -> DataFrame:
        """``rows`` near enough to ``others``, whose first and last moment bound the scan."""
        low, high = others.agg(F.min(other), F.max(other)).first()
        if low is None:
            return rows.limit(0)
        return rows.where(F.col(column).between(time_literal(low - earlier), time_literal(high + later)))

    def take(batch: DataFrame, batch_id: int) -> None:
        now, nothing = _batch_name(batch_id), dt.timedelta()
        if not latest:
            latest.append(_latest(parts.read("visits", before=now), "ts"))
        paid = parts.write("payments", batch.where("is_payment").select(*key).distinct(), now)
        arrived = user_moments(usc, batch.where("not is_payment").select("sessionid", "ts"))
        seen = parts.write("visits", arrived.select("userid", "ts").distinct(), now)
        known = between(parts.read("visits", before=now), "ts", paid, "paid_at", within, nothing).unionByName(seen)
        earlier = between(parts.read("payments", before=now), "paid_at", seen, "ts", nothing, within)
        found = last_visits(paid, known, within)
        found = found.unionByName(last_visits(earlier, seen, within).where("last_visit_at is not null"))
        parts.write("matches", found, now)

        due, latest[0] = latest[0] - delay, max(latest[0], _latest(seen, "ts"))
        passed = F.col("paid_at") < time_literal(latest[0] - delay)
        waiting = parts.read("payments", before=now).where(F.col("paid_at") >= time_literal(due)).unionByName(paid).where(passed)
        matched = parts.read("matches").where(F.col("last_visit_at").isNotNull() & passed).select(*[F.col(c).alias(f"m_{c}") for c in key])
        same = (F.col("payment_id") == F.col("m_payment_id")) & (F.col("userid") == F.col("m_userid")) & (F.col("paid_at") == F.col("m_paid_at"))
        parts.write("unmatched", waiting.distinct().join(matched, same, "left_anti"), now)

    visits = times.select("sessionid", "ts", F.lit(False).alias("is_payment"))
    both = payments.select(*key, F.lit(True).alias("is_payment")).unionByName(visits, allowMissingColumns=True)
    _foreach_batch(both, checkpoint, "append", take)
    return parts.read("matches").groupBy(*key).agg(F.max("last_visit_at").alias("last_visit_at"))


def last_visits(payments: DataFrame, visits: DataFrame, within: dt.timedelta) -> DataFrame:
    """``payments`` with ``last_visit_at``, the user's latest ``ts`` of ``visits`` at or up to ``within`` before ``paid_at``."""
    paid = payments.select("payment_id", "userid", F.col("paid_at").alias("at"), F.lit(True).alias("is_payment"))
    came = visits.select("userid", F.col("ts").alias("at"), "ts")
    found = running(paid.unionByName(came, allowMissingColumns=True), ["userid"], "at", {"last": "ts"}, how="max").where("is_payment")
    recent = F.when(F.col("last") >= F.col("at") - F.lit(within), F.col("last"))
    return found.select("payment_id", "userid", F.col("at").alias("paid_at"), recent.alias("last_visit_at"))
