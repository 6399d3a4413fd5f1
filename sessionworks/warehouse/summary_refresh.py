"""The channel summary kept up to date from changed rows alone.

A summary of distinct users cannot be corrected by adding and subtracting
totals: whether a deleted session costs its month a user depends on the user's
other sessions. So the job stores, for every user, month and channel, how many
joined rows there are. A user counts while that number is above zero.

A run looks at the sessions named in the changes only. Their rows as they are
now, and as they were before, give what each user's numbers gain or lose. These
differences are stored as a partition named after the run. The stored summary
then takes over the users who came or went and the changed sums.

The summary and the names of the runs it contains are one version of one
table, so a run counts whole or not at all. A run that failed can be repeated,
and one that was applied is skipped.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionworks.functions import is_false, month_text, percent_half_up
from sessionworks.operators.broadcast import broadcast_bounded
from sessionworks.operators.components import checkpointed
from sessionworks.warehouse.loads import overwrite_partition
from sessionworks.warehouse.publish import publish, quote, table_kind
from sessionworks.warehouse.tables import create_table

CELL = ["month", "channel"]
USER = [*CELL, "userid"]
#: Joined rows, those with an amount above 0, with an amount, with an unrefunded amount, and the sums of the last two.
COUNTS = ["joined", "paid", "priced", "kept", "gross", "net"]
SUMMARY = [*CELL, "unique_users", "paid_users", "conversion_rate", "gross_revenue", "net_revenue"]
#: Columns of the changed rows of each table, besides ``change``.
CHANGED = {"usc": ["sessionid", "userid", "channel"], "times": ["sessionid", "ts"], "txns": ["sessionid", "refunded", "amount"]}


def refresh_channel_summary(
    channels: DataFrame,
    tables: Mapping[str, DataFrame],
    table: str,
    run: str,
    changes: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Bring ``table``, a stored channel-by-month summary, up to date; returns it.

    ``tables`` holds the session tables ``usc``, ``times`` and ``txns`` as they
    are now. ``changes`` has the rows that came into them or went since the
    last run: the columns of the table and ``change``, 1 for a row added and -1
    for one deleted; a table without changes may be missing. ``run`` names
    these changes. Without ``changes``, or for a new ``table``, everything is
    counted anew, as it must be after a change of the channel list.

    The result equals :func:`sessionworks.plans.channels.channel_month_summary`
    over the tables. A row deleted that was never there, or added that is not
    there, is an error.
    """
    spark = channels.sparkSession
    state, users = f"{table}_state", f"{table}_users"
    if table_kind(spark, users) is None:
        fields = [T.StructField(c, T.StringType()) for c in CELL] + [T.StructField(c, T.LongType()) for c in ["userid", *COUNTS]]
        create_table(spark, users, T.StructType([*fields, T.StructField("run", T.StringType())]), ["run"])
    anew = changes is None or table_kind(spark, state) is None
    runs = spark.table(state).where("run is not null").select("run") if not anew else spark.createDataFrame([], "run string")
    if not anew and not runs.where(F.col("run") == run).isEmpty():
        return spark.table(table)

    listed = broadcast_bounded(channels.select("channel"))
    counted = {name: df.select(*CHANGED[name], F.lit(1).alias("copies")) for name, df in tables.items()}
    if anew:
        moved = _user_counts(counted, listed)
    else:
        now, before = _changed_sessions(counted, changes)
        lost = _user_counts(before, listed).select(*USER, *[(-F.col(c)).alias(c) for c in COUNTS])
        moved = _user_counts(now, listed).unionByName(lost).groupBy(*USER).agg(*[F.sum(c).alias(c) for c in COUNTS])
        moved = moved.where(" or ".join(f"{c} <> 0" for c in COUNTS))
    overwrite_partition(spark, users, moved, "run", run)

    own = spark.table(users).where(F.col("run") == run).drop("run")
    cells = own.withColumns({f"{c}_before": F.lit(0).cast("long") for c in ("joined", "paid")})
    if not anew:
        touched = broadcast_bounded(own.select(*[F.col(c).alias(f"own_{c}") for c in USER]))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in USER])
        earlier = spark.table(users).join(F.broadcast(runs), "run", "left_semi").join(touched, same, "left_semi")
        earlier = earlier.select(*USER, *[F.col(c).alias(f"{c}_before") for c in ("joined", "paid")])
        cells = cells.unionByName(earlier, allowMissingColumns=True)
        cells = cells.groupBy(*USER).agg(*[F.sum(c).alias(c) for c in cells.columns if c not in USER])
    gained = [F.sum(_came(c)).alias(f"{c}_users") for c in ("joined", "paid")]
    cells = cells.groupBy(*CELL).agg(*gained, *[F.sum(c).alias(c) for c in COUNTS])
    if not anew:
        cells = cells.unionByName(spark.table(state).where("joined > 0").select(*cells.columns))
        cells = cells.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in cells.columns if c not in CELL])
    applied = runs.union(spark.createDataFrame([(run,)], "run string"))
    publish(_summary(channels, cells).unionByName(applied, allowMissingColumns=True), state)
    if table_kind(spark, table) is None:
        columns = ", ".join(f"`{c}`" for c in SUMMARY)
        spark.sql(f"CREATE VIEW {quote(table)} AS SELECT {columns} FROM {quote(state)} WHERE run IS NULL")
    return spark.table(table)


def _changed_sessions(
    counted: Mapping[str, DataFrame], changes: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """All rows of the sessions named in the changes, as they are now and as they were before, with their ``copies``."""
    named = reduce(DataFrame.union, [df.select("sessionid") for df in changes.values()])
    named = broadcast_bounded(checkpointed(named.distinct()))
    now, before = {}, {}
    for name, df in counted.items():
        columns = CHANGED[name]
        now[name] = df.join(named, "sessionid", "left_semi").groupBy(*columns).agg(F.sum("copies").alias("copies"))
        before[name] = now[name]
        if name in changes:
            undone = changes[name].select(*columns, (-F.col("change")).cast("long").alias("copies"))
            copies = F.sum("copies")
            wrong = F.raise_error(F.lit(f"the changes of {name} do not fit the table")).cast("long")
            both = now[name].unionByName(undone).groupBy(*columns)
            before[name] = both.agg(F.when(copies >= 0, copies).otherwise(wrong).alias("copies")).where("copies > 0")
    return now, before


def _user_counts(counted: Mapping[str, DataFrame], listed: DataFrame) -> DataFrame:
    """:data:`COUNTS` per user, month and channel over the joined tables, whose rows stand for ``copies`` rows each."""
    copies, amount = F.col("copies"), F.col("amount")
    unrefunded = is_false("refunded") & amount.isNotNull()
    starts = counted["times"].groupBy("sessionid", month_text("ts").alias("month")).agg(F.sum("copies").alias("starts"))
    bought = counted["txns"].groupBy("sessionid").agg(
        F.sum("copies").alias("joined"),
        F.sum(F.when(amount > 0, copies)).alias("paid"),
        F.sum(F.when(amount.isNotNull(), copies)).alias("priced"),
        F.sum(F.when(unrefunded, copies)).alias("kept"),
        F.sum(copies * amount).alias("gross"),
        F.sum(F.when(unrefunded, copies * amount)).alias("net"),
    )
    owners = counted["usc"].join(listed, "channel", "left_semi")
    facts = owners.join(starts, "sessionid", "left").join(bought, "sessionid", "left")
    times = copies * F.coalesce("starts", F.lit(1))
    without = {c: F.lit(1 if c == "joined" else 0) for c in COUNTS}
    return facts.groupBy(*USER).agg(*[F.sum(times * F.coalesce(c, without[c])).alias(c) for c in COUNTS])


def _came(count: str) -> Column:
    """1 for a user who now counts and did not before, -1 for one who no longer does."""
    before = F.col(f"{count}_before")
    change = (before + F.col(count) > 0).cast("int") - (before > 0).cast("int")
    return F.when(F.col("userid").isNotNull(), change).otherwise(0)


def _summary(channels: DataFrame, cells: DataFrame) -> DataFrame:
    """The summary's columns and the counts behind them; a channel without sessions has one row without a month."""
    rows = channels.select("channel").join(cells.where("joined > 0"), "channel", "left")
    users, paid = (F.coalesce(c, F.lit(0)) for c in ("joined_users", "paid_users"))
    return rows.select(
        *CELL,
        users.alias("unique_users"),
        percent_half_up(paid, users).alias("conversion_rate"),
        F.when(F.col("priced") > 0, F.col("gross")).alias("gross_revenue"),
        F.when(F.col("kept") > 0, F.col("net")).alias("net_revenue"),
        paid.alias("paid_users"),
        users.alias("joined_users"),
        *COUNTS,
    )
