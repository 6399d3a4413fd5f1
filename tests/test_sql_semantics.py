"""The SQL vocabulary the reports are written in, and where Spark's defaults need care."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sessionworks.functions import parse_timestamp_ntz
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def views(spark):
    channel, usc, times, txns = golden_tables(spark)
    channel.createOrReplaceTempView("g_channel")
    usc.createOrReplaceTempView("g_usc")
    times.createOrReplaceTempView("g_times")
    txns.createOrReplaceTempView("g_txns")
    return spark


def one(spark, sql):
    return [tuple(r) for r in spark.sql(sql).collect()]


def test_division_by_zero_fails_and_by_null_is_null(spark):
    with pytest.raises(Exception):
        spark.sql("SELECT 10 / 0").collect()
    assert one(spark, "SELECT 10 / CAST(NULL AS INT)") == [(None,)]
    assert one(spark, "SELECT 7 / 2") == [(3.5,)]


def test_decimal_rounding_is_half_up(spark):
    assert one(spark, "SELECT ROUND(CAST(3.125 AS DECIMAL(10,3)), 2)") == [(Decimal("3.13"),)]


def test_week_year_pattern_is_rejected(spark):
    with pytest.raises(Exception):
        spark.sql("SELECT date_format(TIMESTAMP_NTZ'2019-05-05 00:00:00', 'YYYY-MM')").collect()


def test_strict_timestamp_parsing(spark):
    df = spark.createDataFrame([("2019-01-01 04:01:42",), ("2019-1-01 04:01:42",), ("2019-02-30 00:00:00",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp_ntz("s", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [dt.datetime(2019, 1, 1, 4, 1, 42), None, None, None]


def test_set_operations(views):
    spark = views
    users_may = "SELECT u.userid FROM g_usc u JOIN g_times t ON u.sessionid = t.sessionid WHERE t.ts < TIMESTAMP_NTZ'2019-06-01 00:00:00'"
    users_aug = "SELECT u.userid FROM g_usc u JOIN g_times t ON u.sessionid = t.sessionid WHERE t.ts >= TIMESTAMP_NTZ'2019-08-01 00:00:00'"
    assert sorted(one(spark, f"{users_may} INTERSECT {users_aug}")) == [(2,), (3,)]
    assert one(spark, f"{users_may} EXCEPT {users_aug}") == [(1,)]
    assert sorted(one(spark, f"{users_may} EXCEPT ALL {users_aug}")) == [(1,), (1,)]
    assert len(one(spark, f"{users_may} UNION {users_aug}")) == 3
    assert len(one(spark, f"{users_may} UNION ALL {users_aug}")) == 6


def test_outer_joins_keep_their_sides(views):
    spark = views
    right = one(spark, "SELECT t.sessionid FROM g_usc u RIGHT JOIN g_times t ON u.sessionid = t.sessionid WHERE u.sessionid IS NULL")
    assert right == [("s99",)]
    full = one(
        spark,
        "SELECT COALESCE(u.sessionid, t.sessionid) FROM g_usc u FULL JOIN g_times t ON u.sessionid = t.sessionid "
        "WHERE u.sessionid IS NULL OR t.sessionid IS NULL",
    )
    assert sorted(full) == [("s08",), ("s99",)]


def test_lateral_alias_cte_and_ordinals(views):
    spark = views
    rows = one(
        spark,
        """
        WITH paid AS (SELECT sessionid, amount FROM g_txns WHERE amount > 0),
             big AS (SELECT sessionid FROM paid WHERE amount >= 70)
        SELECT COUNT(*) AS n, n * 2 AS doubled FROM big
        """,
    )
    assert rows == [(3, 6)]
    grouped = one(spark, "SELECT channel, COUNT(*) FROM g_usc GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1")
    assert grouped == [("Google", 5)]


def test_pivot_leaves_empty_cells_null(views):
    spark = views
    df = spark.table("g_usc").groupBy("userid").pivot("channel", ["Google", "Youtube"]).agg(F.count(F.lit(1)))
    got = {r.userid: (r.Google, r.Youtube) for r in df.collect()}
    assert got[1] == (2, 1) and got[4] == (None, 1)


def test_conditional_and_null_functions(views):
    spark = views
    rows = one(
        spark,
        """
        SELECT sessionid,
               CASE WHEN amount > 50 THEN 'big' WHEN amount > 0 THEN 'small' END,
               COALESCE(refunded, false),
               NULLIF(amount, 0),
               CAST(amount AS DECIMAL(10,0)),
               substring(sessionid, 2, 2),
               split_part('a,b,c', ',', 2)
        FROM g_txns WHERE sessionid IN ('s03', 's07') ORDER BY 1
        """,
    )
    assert rows == [
        ("s03", None, False, None, Decimal("0"), "03", "b"),
        ("s07", "big", False, 70, Decimal("70"), "07", "b"),
    ]


def test_timestamp_arithmetic(spark):
    rows = one(
        spark,
        "SELECT timestampadd(MONTH, 1, TIMESTAMP_NTZ'2019-01-31 10:00:00'), "
        "left(CAST(TIMESTAMP_NTZ'2019-05-31 23:59:59' AS STRING), 7), "
        "months_between(TIMESTAMP'2019-06-01 00:00:00', TIMESTAMP'2019-05-31 00:00:00') < 1",
    )
    assert rows == [(dt.datetime(2019, 2, 28, 10, 0), "2019-05", True)]
