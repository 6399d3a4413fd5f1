"""Payment-feed reports.

The ``payments`` feed holds versions of payments: exact re-sent rows and
later corrections of the same ``payment_id``. Most reports first take each
payment's *current version*: its row with the latest ``received_at``, ties to
the row greatest in column order with NULL lowest. That is one partially
aggregated ``max`` per ``payment_id`` (see
:func:`sessionworks.operators.latest_per_key`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionworks.functions import (
    is_json,
    json_text,
    like_pattern,
    micros_between,
    month_text,
    parse_timestamp_ntz,
    seconds_between,
    time_literal,
)
from sessionworks.operators import latest_per_key
from sessionworks.operators.components import checkpointed
from sessionworks.operators.versions import ranked_row

PAYMENT_COLUMNS = [
    "payment_id",
    "userid",
    "shop",
    "category",
    "amount",
    "status",
    "paid_at",
    "received_at",
    "detail",
]

# DuckDB form of the current version: latest received_at, then every column
# descending with NULL lowest.
CURRENT_PAYMENTS_SQL = """
SELECT payment_id, userid, shop, category, amount, status, paid_at, received_at, detail FROM (
  SELECT *, row_number() OVER (
    PARTITION BY payment_id
    ORDER BY received_at DESC NULLS LAST, payment_id DESC NULLS LAST, userid DESC NULLS LAST,
             shop DESC NULLS LAST, category DESC NULLS LAST, amount DESC NULLS LAST,
             status DESC NULLS LAST, paid_at DESC NULLS LAST, received_at DESC NULLS LAST,
             detail DESC NULLS LAST) AS rn
  FROM payments
) WHERE rn = 1
"""

APPROVED_PAYMENTS_SQL = f"SELECT * FROM ({CURRENT_PAYMENTS_SQL}) WHERE status = 'approved'"


def current_payments(
    payments: DataFrame, cutoff: dt.datetime | None = None, columns: Sequence[str] = PAYMENT_COLUMNS
) -> DataFrame:
    """One current version per ``payment_id`` among rows received at or before ``cutoff``.

    All columns unchanged; cancelled payments stay. The cutoff is a range
    predicate on ``received_at`` and reaches the Parquet scan.

    ``columns`` may be a leading part of the column order. Ties are broken
    column by column in that order, so leaving out only trailing columns
    cannot change the values picked for the columns kept; reports that never
    read ``detail`` leave it out and do not shuffle the JSON text.
    """
    columns = list(columns)
    if columns != PAYMENT_COLUMNS[: len(columns)] or "received_at" not in columns:
        raise ValueError("columns must be a leading part of the payment columns, through received_at")
    rows = payments.select(*columns)
    if cutoff is not None:
        rows = rows.filter(F.col("received_at") <= time_literal(cutoff))
    return latest_per_key(rows, ["payment_id"], ["received_at"])


# Every payment column but the JSON detail, which the spend and hour reports never read.
REPORT_COLUMNS = PAYMENT_COLUMNS[:-1]


PAYMENTS_HISTORY_SQL = """
SELECT *, lead(received_at) OVER (PARTITION BY payment_id ORDER BY received_at) AS valid_to
FROM (
  SELECT * FROM payments QUALIFY row_number() OVER (
    PARTITION BY payment_id, received_at
    ORDER BY userid DESC NULLS LAST, shop DESC NULLS LAST, category DESC NULLS LAST, amount DESC NULLS LAST,
             status DESC NULLS LAST, paid_at DESC NULLS LAST, detail DESC NULLS LAST) = 1
)
"""


def payments_history(payments: DataFrame) -> DataFrame:
    """All payment columns and ``valid_to``: one row per version of a payment and when the next one replaced it.

    ``valid_to`` is NULL for the current version. Rows received at the same
    time are one version, the greatest in column order.
    """
    versions = latest_per_key(payments.select(*PAYMENT_COLUMNS), ["payment_id", "received_at"], [])
    later = Window.partitionBy("payment_id").orderBy("received_at")
    return versions.withColumn("valid_to", F.lead("received_at").over(later))


def approved_payments(payments: DataFrame) -> DataFrame:
    """Current versions whose status is exactly ``'approved'``, without the detail text."""
    return current_payments(payments, columns=REPORT_COLUMNS).filter(F.col("status") == "approved")


def _hour(c: str) -> Column:
    return F.hour(c).cast("int")


PAYMENTS_CURRENT_SNAPSHOT_SQL = CURRENT_PAYMENTS_SQL

PAYMENTS_BY_HOUR_SQL = f"""
SELECT CAST(hour(paid_at) AS INTEGER) AS hour, COUNT(*) AS payments
FROM ({APPROVED_PAYMENTS_SQL}) GROUP BY 1
"""


def payments_by_hour(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, hour, payments``: approved payments per hour of day of ``paid_at``, optionally per ``by``.

    Current versions are unique per ``payment_id``, so a row count is the
    distinct payment count without a second distinct shuffle.
    """
    return approved_payments(payments).groupBy(*by, _hour("paid_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("payments")
    )


PAYMENTS_BY_HOUR_PER_USER_SQL = f"""
SELECT userid, CAST(hour(paid_at) AS INTEGER) AS hour, COUNT(DISTINCT payment_id) AS payments
FROM ({APPROVED_PAYMENTS_SQL}) GROUP BY 1, 2
"""


def payments_by_hour_per_user(payments: DataFrame) -> DataFrame:
    """``userid, hour, payments``: each user's approved payments per hour of day."""
    return payments_by_hour(payments, by=["userid"])


MONTHLY_SPEND_SQL = f"""
SELECT strftime(paid_at, '%Y-%m') AS month, CAST(SUM(amount) AS BIGINT) AS amount
FROM ({APPROVED_PAYMENTS_SQL}) GROUP BY 1
"""


def monthly_spend(payments: DataFrame, by: Sequence[str] = (), with_count: bool = False) -> DataFrame:
    """``*by, month, amount[, payments]``: approved spend per calendar month of ``paid_at``.

    ``amount`` ignores NULL amounts and is NULL when all are NULL; with
    ``with_count`` the number of payments is added.
    """
    measures = [F.sum("amount").cast("long").alias("amount")]
    if with_count:
        measures.append(F.count(F.lit(1)).alias("payments"))
    return approved_payments(payments).groupBy(*by, month_text("paid_at").alias("month")).agg(*measures)


MONTHLY_SPEND_PER_USER_SQL = f"""
SELECT userid, strftime(paid_at, '%Y-%m') AS month, CAST(SUM(amount) AS BIGINT) AS amount,
       COUNT(DISTINCT payment_id) AS payments
FROM ({APPROVED_PAYMENTS_SQL}) GROUP BY 1, 2
"""


def monthly_spend_per_user(payments: DataFrame) -> DataFrame:
    """``userid, month, amount, payments``: each user's approved spend and count per month."""
    return monthly_spend(payments, by=["userid"], with_count=True)


MONTHLY_SPEND_BY_CATEGORY_SQL = f"""
SELECT category, strftime(paid_at, '%Y-%m') AS month, CAST(SUM(amount) AS BIGINT) AS amount,
       COUNT(DISTINCT payment_id) AS payments
FROM ({APPROVED_PAYMENTS_SQL}) GROUP BY 1, 2
"""


def monthly_spend_by_category(payments: DataFrame) -> DataFrame:
    """``category, month, amount, payments``: approved spend and count per category and month."""
    return monthly_spend(payments, by=["category"], with_count=True)


TOP_SHOPS_BY_MONTH_SQL = f"""
SELECT month, rank, shop, amount FROM (
  SELECT month, shop, amount,
         CAST(row_number() OVER (PARTITION BY month ORDER BY amount DESC NULLS LAST, shop ASC) AS INTEGER) AS rank
  FROM (SELECT strftime(paid_at, '%Y-%m') AS month, shop, CAST(SUM(amount) AS BIGINT) AS amount
        FROM ({APPROVED_PAYMENTS_SQL}) GROUP BY 1, 2)
) WHERE rank <= 5
"""


def top_shops_by_month(payments: DataFrame, k: int = 5) -> DataFrame:
    """``month, rank, shop, amount``: the ``k`` shops with the most approved spend per month.

    Shops compare as stored. Ranked by amount descending (NULL last), then
    shop ascending. The ``rank <= k`` filter over ``row_number`` lets Spark
    keep only ``k`` rows per month in each task before the shuffle.
    """
    per_shop = approved_payments(payments).groupBy(month_text("paid_at").alias("month"), "shop").agg(
        F.sum("amount").cast("long").alias("amount")
    )
    order = Window.partitionBy("month").orderBy(F.col("amount").desc_nulls_last(), F.col("shop").asc())
    ranked = per_shop.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("month", "rank", "shop", "amount")


def _current_at(cutoff: str) -> str:
    return CURRENT_PAYMENTS_SQL.replace(
        "FROM payments", f"FROM payments WHERE received_at <= TIMESTAMP '{cutoff}'"
    )


PAYMENTS_SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({_current_at("2020-06-01 00:00:00")}),
     n AS ({_current_at("2020-06-08 00:00:00")})
SELECT 'old' AS side, * FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
UNION ALL
SELECT 'new' AS side, * FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
"""


def payments_snapshot_diff(
    payments: DataFrame,
    old_cutoff: dt.datetime = dt.datetime(2020, 6, 1),
    new_cutoff: dt.datetime = dt.datetime(2020, 6, 8),
) -> DataFrame:
    """``side, <payment columns>``: rows of one current snapshot missing from the other.

    A payment corrected between the cutoffs gives one ``'old'`` and one
    ``'new'`` row; a payment first seen after ``old_cutoff`` only a ``'new'`` row.

    Both snapshots hold one row per ``payment_id`` (which is part of the
    row), so comparing them per payment equals the set difference of the two
    tables. Both current versions come from a single grouped pass over the
    rows received up to ``new_cutoff``: one conditional ``max`` per cutoff,
    partially aggregated before one shuffle.
    """
    if not old_cutoff < new_cutoff:
        raise ValueError("old_cutoff must be earlier than new_cutoff")
    rows = payments.select(*PAYMENT_COLUMNS).filter(F.col("received_at") <= time_literal(new_cutoff))
    ranked = ranked_row(PAYMENT_COLUMNS, ["received_at"])
    both = rows.groupBy("payment_id").agg(
        F.max(F.when(F.col("received_at") <= time_literal(old_cutoff), ranked)).alias("o"),
        F.max(ranked).alias("n"),
    )
    changed = both.filter(~F.col("o.row").eqNullSafe(F.col("n.row")))
    old_side = changed.filter(F.col("o").isNotNull()).select(
        F.lit("old").alias("side"), *[F.col(f"o.row.{c}").alias(c) for c in PAYMENT_COLUMNS]
    )
    new_side = changed.select(
        F.lit("new").alias("side"), *[F.col(f"n.row.{c}").alias(c) for c in PAYMENT_COLUMNS]
    )
    return old_side.unionByName(new_side)


# ---------------------------------------------------------------- JSON details

# Output column and JSON key path of each detail field.
DETAIL_PATHS = {
    "pay_method": ("pay", "method"),
    "installments": ("pay", "installments"),
    "device_os": ("device", "os"),
    "app_ver": ("device", "app.ver"),
    "approved_at_text": ("approved_at",),
}

PAYMENT_DETAIL_FIELDS_SQL = """
SELECT payment_id, received_at,
       CASE WHEN json_valid(detail) THEN json_extract_string(detail, '$.pay.method') END AS pay_method,
       CASE WHEN json_valid(detail) THEN json_extract_string(detail, '$.pay.installments') END AS installments,
       CASE WHEN json_valid(detail) THEN json_extract_string(detail, '$.device.os') END AS device_os,
       CASE WHEN json_valid(detail) THEN json_extract_string(detail, '$.device."app.ver"') END AS app_ver,
       CASE WHEN json_valid(detail) THEN json_extract_string(detail, '$.approved_at') END AS approved_at_text
FROM payments
"""


def detail_fields(detail: Column) -> dict[str, Column]:
    """Text of each detail path.

    NULL for NULL or invalid JSON and for a missing path; strings come
    without quotes and numbers as their digits. Each field is a streaming
    JSON path lookup in the JVM, which measured as fast as parsing the
    document once into a variant and reading the fields from that.
    """
    return {name: json_text(detail, *path) for name, path in DETAIL_PATHS.items()}


def payment_detail_fields(payments: DataFrame) -> DataFrame:
    """``payment_id, received_at`` and the detail fields, one row per payments row."""
    fields = detail_fields(F.col("detail"))
    return payments.select(
        "payment_id", "received_at", *[c.alias(name) for name, c in fields.items()]
    )


APPROVAL_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

PAYMENT_APPROVAL_DELAY_SQL = f"""
SELECT payment_id, a AS approved_at,
       CAST(epoch_us(a) - epoch_us(paid_at) AS DOUBLE) / 1000000.0 AS delay_seconds
FROM (
  SELECT payment_id, paid_at,
         CASE WHEN json_valid(detail)
              THEN try_strptime(json_extract_string(detail, '$.approved_at'), '%Y-%m-%d %H:%M:%S') END AS a
  FROM ({CURRENT_PAYMENTS_SQL})
)
"""


def parse_approval_time(text: Column) -> Column:
    """Text in ``yyyy-MM-dd HH:mm:ss`` as a UTC ``TIMESTAMP_NTZ``; NULL when it does not fit."""
    return parse_timestamp_ntz(text, APPROVAL_TEXT_FORMAT)


def payment_approval_delay(payments: DataFrame) -> DataFrame:
    """``payment_id, approved_at, delay_seconds``: approval minus payment time, per current payment."""
    current = current_payments(payments)
    approved = parse_approval_time(detail_fields(F.col("detail"))["approved_at_text"])
    with_time = current.select("payment_id", "paid_at", approved.alias("approved_at"))
    delay = seconds_between("paid_at", "approved_at")
    return with_time.select("payment_id", "approved_at", delay.alias("delay_seconds"))


# ---------------------------------------------------------------- arrival

LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(paid_at AS DATE) AS day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE received_at >= CAST(paid_at AS DATE) + INTERVAL 1 DAY) AS late_rows,
       CAST(COALESCE(MAX(CASE WHEN received_at >= CAST(paid_at AS DATE) + INTERVAL 1 DAY
            THEN floor((epoch_us(received_at) - epoch_us(CAST(CAST(paid_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))) / 86400000000.0) END), 0) AS INTEGER)
         AS max_delay_days
FROM payments GROUP BY 1
"""


def late_arrivals_by_day(payments: DataFrame) -> DataFrame:
    """``day, rows, late_rows, max_delay_days``: rows received after their payment day closed.

    A row is late when received at or after the start of the next day; its
    delay is the whole days between that instant and ``received_at``.
    """
    day = F.col("paid_at").cast("date")
    day_end = F.date_add(day, 1).cast("timestamp_ntz")
    late = F.col("received_at") >= day_end
    micros = micros_between(day_end, "received_at")
    whole_days = F.floor(micros.cast("double") / F.lit(86_400_000_000.0)).cast("int")
    return payments.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, whole_days)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def recent_payments(payments: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Payment rows received in the day before ``now`` (default: the moment the job runs, UTC).

    ``now - 1 day < received_at <= now``; the range reaches the Parquet scan.
    """
    end = time_literal(now) if now is not None else F.convert_timezone(None, F.lit("UTC"), F.current_timestamp())
    start = F.timestamp_add("DAY", F.lit(-1), end)
    return payments.filter((F.col("received_at") > start) & (F.col("received_at") <= end))


# ---------------------------------------------------------------- shop patterns

SHOP_NAME_LIKE_SQL = """
SELECT shop, COUNT(*) AS rows FROM payments WHERE shop LIKE '%Market%' GROUP BY shop
"""


def shop_name_like(payments: DataFrame, pattern: str = "%Market%") -> DataFrame:
    """``shop, rows``: shops matching a case-sensitive LIKE pattern, with their row counts."""
    return payments.filter(F.col("shop").like(like_pattern(pattern))).groupBy("shop").agg(
        F.count(F.lit(1)).alias("rows")
    )


SHOP_NAME_ILIKE_SQL = """
SELECT shop, COUNT(*) AS rows FROM payments WHERE shop ILIKE '%market%' GROUP BY shop
"""


def shop_name_ilike(payments: DataFrame, pattern: str = "%market%") -> DataFrame:
    """``shop, rows``: shops matching a LIKE pattern regardless of case, with their row counts."""
    return payments.filter(F.col("shop").ilike(like_pattern(pattern))).groupBy("shop").agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------- unsound rows


def payment_fault() -> Column:
    """Why a payment row is unsound, or NULL: the first of ``no_amount``, ``negative_amount``, ``received_before_paid``, ``bad_detail``."""
    is_object = is_json("detail") & F.col("detail").rlike(r"^\s*\{")
    return (
        F.when(F.col("amount").isNull(), "no_amount")
        .when(F.col("amount") < 0, "negative_amount")
        .when(F.col("received_at") < F.col("paid_at"), "received_before_paid")
        .when(F.col("detail").isNotNull() & ~is_object, "bad_detail")
    )


# ---------------------------------------------------------------- subscriptions

#: Days from one payment to the next.
REGULAR = {"weekly": (6, 8), "monthly": (28, 31)}
MIN_REGULAR = 4


def recurring_payments(payments: DataFrame) -> DataFrame:
    """``userid, shop, amount, period, first_paid_at, last_paid_at, payments``: payments that return every week or every month.

    ``payments`` has one row per payment. Those of one user to one shop with
    the same amount are looked at in the order of ``paid_at``. A series has at
    least four, as many as possible, with 6 to 8 days (weekly) or 28 to 31 days
    (monthly) between all neighbours. Two on one day end it.

    Payments are first put together per day, so an order has one row per
    calendar day at most, however often a user pays the same amount.
    """
    same = ["userid", "shop", "amount"]
    days = payments.groupBy(*same, F.to_date("paid_at").alias("day")).agg(
        F.min("paid_at").alias("first"), F.max("paid_at").alias("last"), F.count("*").alias("n")
    )
    order = Window.partitionBy(*same).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(order))
    period = F.coalesce(*[F.when(gap.between(*bounds), name) for name, bounds in REGULAR.items()])
    steps = days.select("*", period.alias("period"), F.lag("last").over(order).alias("before"), F.lag("n").over(order).alias("n_before"))
    # A step continues a series if the step before had the same period and the day between them one payment.
    goes_on = F.lag("period").over(order).eqNullSafe(F.col("period")) & (F.col("n_before") == 1)
    steps = steps.withColumn("series", F.sum((~goes_on).cast("int")).over(order)).where("period is not null")
    found = steps.groupBy(*same, "period", "series").agg(
        F.min("before").alias("first_paid_at"), F.max("first").alias("last_paid_at"), (F.count("*") + 1).alias("payments")
    )
    return found.where(F.col("payments") >= MIN_REGULAR).drop("series")


# ---------------------------------------------------------------- names with typing errors


def similar_shop_names(payments: DataFrame) -> DataFrame:
    """``shop_a, shop_b, errors, rows_a, rows_b``: shops whose names differ by one or two typing errors.

    An error is a character put in, left out or replaced. Names as stored are
    compared, so letter case and spaces count. ``rows_a`` and ``rows_b`` tell
    how often each name occurs.

    If two names are at most two errors apart, leaving out up to two characters
    of each can make them equal. Every name is indexed under all that is left of
    it in these ways, and only names that meet there are compared.
    """
    names = payments.where("shop is not null").groupBy("shop").agg(F.count("*").alias("rows"))
    names = checkpointed(names)

    def shorter(name: Column) -> Column:
        """The name without each of its characters in turn."""
        at = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
        return F.transform(at, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))

    once = shorter(F.col("shop"))
    left = F.array_distinct(F.concat(F.array("shop"), once, F.flatten(F.transform(once, shorter))))
    index = names.select("shop", F.explode(left).alias("rest")).select("shop", F.xxhash64("rest").alias("rest"))
    pairs = index.toDF("shop_a", "rest").join(index.toDF("shop_b", "rest"), "rest").where("shop_a < shop_b")
    pairs = pairs.select("shop_a", "shop_b").distinct().withColumn("errors", F.levenshtein("shop_a", "shop_b"))
    rows = [names.toDF(f"shop_{x}", f"rows_{x}") for x in "ab"]
    return pairs.where("errors <= 2").join(rows[0], "shop_a").join(rows[1], "shop_b").select(
        "shop_a", "shop_b", "errors", "rows_a", "rows_b"
    )


# ---------------------------------------------------------------- drift of amounts

#: Size of the sketches. Shares read from one are off by 0.002 at most, and exact below some thousands of amounts.
SKETCH_SIZE = 4000
#: Equal steps in which a distribution is read from its sketch.
STEPS = 1000
DAYS_BEFORE = 28


def payment_amount_drift(payments: DataFrame) -> DataFrame:
    """``day, amounts, amounts_before, shift, drifted``: days whose amounts are spread unlike those of the 28 days before.

    ``shift`` is the largest difference between the share of the day's amounts
    and the share of the earlier ones that lie at or below any one value, with
    an error of 0.01 at most. A day is ``drifted`` if that is more than chance
    would give with so many amounts. Days are those of receipt.

    Each day's amounts are read once, into a sketch of its distribution; the
    28 days before a day are the union of their sketches.
    """
    rows = payments.where(F.col("amount").isNotNull() & F.col("received_at").isNotNull())
    daily = rows.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("amounts"), F.kll_sketch_agg_bigint("amount", SKETCH_SIZE).alias("own")
    )
    daily = checkpointed(daily)
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", DAYS_BEFORE))).alias("day")
    before = daily.select(later, "amounts", "own").groupBy("day").agg(
        F.sum("amounts").alias("amounts_before"), F.kll_merge_agg_bigint("own", SKETCH_SIZE).alias("others")
    )
    ranks = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])

    def steps(sketch: str, sign: int) -> Column:
        """The value at which each step of the distribution is reached."""
        return F.transform(F.kll_sketch_get_quantile_bigint(sketch, ranks), lambda v: F.struct(v.alias("value"), F.lit(sign).alias("step")))

    day = ["day", "amounts", "amounts_before"]
    reached = daily.join(before, "day").select(*day, F.inline(F.concat(steps("own", 1), steps("others", -1))))
    reached = reached.groupBy(*day, "value").agg(F.sum("step").alias("step"))
    apart = F.abs(F.sum("step").over(Window.partitionBy("day").orderBy("value"))) / STEPS
    shifts = reached.withColumn("apart", apart).groupBy(*day).agg(F.max("apart").alias("shift"))
    chance = 2 * F.sqrt(1 / F.col("amounts") + 1 / F.col("amounts_before"))
    return shifts.withColumn("drifted", F.col("shift") - 0.01 > chance)
