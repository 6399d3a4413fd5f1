"""Column expressions for the places where Spark's obvious form gives another answer.

All helpers build JVM-side expressions, so they stay inside whole-stage
codegen. Timestamps are ``TIMESTAMP_NTZ`` read as UTC; every helper here is
independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- calendar


def time_literal(value: dt.datetime) -> Column:
    """A UTC moment as ``TIMESTAMP_NTZ``; ``F.lit`` would make it depend on the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_text(ts: ColumnOrName) -> Column:
    """Calendar month of a timestamp as text ``yyyy-MM``; null for null.

    Formatted from the timestamp's date, so a wall-clock time that does not
    exist in the session time zone cannot shift it into another month.
    """
    return F.date_format(_col(ts).cast("date"), "yyyy-MM")


def hour_start(ts: ColumnOrName) -> Column:
    """Start of the timestamp's hour, as ``TIMESTAMP_NTZ``, independent of the session time zone."""
    c = _col(ts)
    return F.timestamp_add("HOUR", F.hour(c), c.cast("date").cast("timestamp_ntz"))


def month_start(ts: ColumnOrName) -> Column:
    """First instant of the timestamp's calendar month, as ``TIMESTAMP_NTZ``."""
    return F.trunc(_col(ts).cast("date"), "MM").cast("timestamp_ntz")


def month_index(ts: ColumnOrName) -> Column:
    """Months since year 0 (``year * 12 + month - 1``); differences count month boundaries."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def calendar_month_offset(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of calendar-month boundaries from ``start`` to ``end``.

    31 May to 1 June is 1, unlike Spark's elapsed-month count, which gives 0.
    """
    return (month_index(end) - month_index(start)).cast("int")


def week_start(ts: ColumnOrName) -> Column:
    """The Monday on or before the timestamp's day, as a date."""
    return F.trunc(_col(ts).cast("date"), "week")


def weekday_sunday0(ts: ColumnOrName) -> Column:
    """Day of week with Sunday 0 through Saturday 6 (Spark's ``dayofweek`` starts at 1)."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def utc_to_local(ts: ColumnOrName, zone: str) -> Column:
    """Wall-clock time in ``zone`` for a UTC ``TIMESTAMP_NTZ``, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in whole microseconds.

    Taken from the interval between the two, as ``timestamp_diff`` would read
    them in the session time zone and lose or gain an hour where clocks change.
    """
    gap = _col(end) - _col(start)
    days, hours, minutes, seconds = (F.extract(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole_minutes = (days.cast("long") * 24 + hours) * 60 + minutes
    return whole_minutes * 60_000_000 + (seconds * 1_000_000).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in seconds, with the microseconds kept as a fraction."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def parse_timestamp_ntz(text: ColumnOrName, pattern: str) -> Column:
    """Text in exactly ``pattern`` as ``TIMESTAMP_NTZ``; NULL when it does not fit.

    ``try_to_timestamp`` checks the pattern strictly; the value itself comes
    from a time-zone-free cast, so the session time zone plays no part.
    Suited to patterns whose text the cast reads back (date, then time).
    """
    c = _col(text)
    fits = F.try_to_timestamp(c, F.lit(pattern)).isNotNull()
    return F.when(fits, c.try_cast("timestamp_ntz"))


# ---------------------------------------------------------------- numbers


def percent_half_up(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``100 * numerator / denominator`` rounded half up to 2 places as ``DECIMAL(7,2)``.

    Computed in integer hundredths: with ``r = 10000 n mod d`` the quotient
    ``(10000 n - r) / d`` is a whole number, and one more hundredth is added
    when ``2 r >= d``. Null when the denominator is 0 or null.
    """
    n = _col(numerator).cast("long") * F.lit(10000)
    d = _col(denominator).cast("long")
    r = F.pmod(n, d)
    whole = ((n - r) / d).cast("long")
    hundredths = whole + F.when(F.lit(2) * r >= d, 1).otherwise(0)
    hundredths = F.when(d != 0, hundredths)
    return (hundredths.cast("decimal(18,0)") / F.lit(100)).cast("decimal(7,2)")


# ---------------------------------------------------------------- JSON


#: A JSON string. Possessive, so that long ones cost no stack.
JSON_STRING = r'"[^"\\\x00-\x1f]*+(?:\\.[^"\\\x00-\x1f]*+)*+"'


def is_json(doc: ColumnOrName) -> Column:
    """Whether a text is one valid JSON value; repeated keys are valid.

    Spark's own reader also takes single quotes and ignores what follows the
    value. Inside brackets the value must be the only element, and without its
    strings no quote may be left. Inside braces it must be valid too, or a text
    could close the bracket itself.
    """
    c = _col(doc)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    alone = alone & F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()
    return F.coalesce(alone & ~F.regexp_replace(c, JSON_STRING, "").rlike("['\"]"), F.lit(False))


def json_text(doc: ColumnOrName, *path: str) -> Column:
    """Text at a nested JSON path; keys may contain dots.

    NULL when the document is NULL, is not valid JSON or lacks the path.
    A string gives its value without quotes, a number its digits.
    """
    keys = "".join("['" + k.replace("'", "\\'") + "']" for k in path)
    return F.when(is_json(doc), F.get_json_object(_col(doc), "$" + keys))


def like_pattern(pattern: str) -> str:
    """A pattern for ``like`` in which only ``%`` and ``_`` are special, and a backslash is itself."""
    return pattern.replace("\\", "\\\\")


# ---------------------------------------------------------------- null-safe booleans


def is_true(b: ColumnOrName) -> Column:
    return _col(b).eqNullSafe(F.lit(True))


def is_false(b: ColumnOrName) -> Column:
    return _col(b).eqNullSafe(F.lit(False))


def is_not_true(b: ColumnOrName) -> Column:
    return ~is_true(b)


def is_not_false(b: ColumnOrName) -> Column:
    return ~is_false(b)
