"""The refreshed channel summary equals a full rebuild after any mix of added and deleted rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionworks.plans.channels import channel_month_summary
from sessionworks.sources.tables import CHANNEL, SESSION_TIMESTAMP, SESSION_TRANSACTION, USER_SESSION_CHANNEL
from sessionworks.warehouse import summary_refresh
from sessionworks.warehouse.summary_refresh import refresh_channel_summary
from tests.golden import T
from tests.warehouse_helpers import fresh_namespace, multiset

SCHEMAS = {"usc": USER_SESSION_CHANNEL, "times": SESSION_TIMESTAMP, "txns": SESSION_TRANSACTION}


def random_row(rng, name):
    session = f"s{rng.randint(1, 12)}"
    if name == "usc":
        return rng.choice([1, 2, 3, None]), session, rng.choice(["Google", "Youtube", "unlisted", None])
    if name == "times":
        return session, rng.choice([T(2020, 1, 31, 23), T(2020, 2, 1), T(2020, 2, 9), None])
    return session, rng.choice([True, False, None]), rng.choice([0, 5, 7, -3, None])


class Tables:
    """Session tables as lists of rows, with the changes since they were last handed over."""

    def __init__(self, spark, seed):
        self.spark, self.rng = spark, random.Random(seed)
        self.rows = {name: [random_row(self.rng, name) for _ in range(25)] for name in SCHEMAS}

    def change(self, n):
        changes = {}
        for name, rows in self.rows.items():
            changed = Counter()
            for _ in range(n):
                if rows and self.rng.random() < 0.6:
                    changed[rows.pop(self.rng.randrange(len(rows)))] -= 1
                else:
                    rows.append(random_row(self.rng, name))
                    changed[rows[-1]] += 1
            changes[name] = [(*row, change) for row, n in changed.items() for change in [n // abs(n or 1)] * abs(n)]
        return {k: self.spark.createDataFrame(v, _with_change(SCHEMAS[k])) for k, v in changes.items()}

    def frames(self):
        return {name: self.spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in self.rows.items()}


def _with_change(schema):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) + ", change int"


@pytest.fixture
def channels(spark):
    return spark.createDataFrame([("Google",), ("Youtube",), ("tiktok",)], CHANNEL)


def rebuilt(channels, frames):
    return multiset(channel_month_summary(channels, frames["usc"], frames["times"], frames["txns"]))


@pytest.mark.parametrize("seed", [1, 2])
def test_refresh_equals_rebuild(spark, channels, seed):
    tables, name = Tables(spark, seed), f"{fresh_namespace(spark)}.summary"
    assert multiset(refresh_channel_summary(channels, tables.frames(), name, "first")) == rebuilt(channels, tables.frames())
    for run, n in enumerate([1, 6, 30]):  # the last leaves few rows
        changes = tables.change(n)
        got = refresh_channel_summary(channels, tables.frames(), name, f"run {run}", changes)
        assert multiset(got) == rebuilt(channels, tables.frames())
        again = refresh_channel_summary(channels, tables.frames(), name, f"run {run}", changes)
        assert multiset(again) == rebuilt(channels, tables.frames())


def test_failed_run_changes_nothing_and_can_be_repeated(spark, channels, monkeypatch):
    tables, name = Tables(spark, 3), f"{fresh_namespace(spark)}.summary"
    before = multiset(refresh_channel_summary(channels, tables.frames(), name, "first"))
    changes = tables.change(5)

    def fail(*args):
        raise OSError("storage is gone")

    monkeypatch.setattr(summary_refresh, "publish", fail)
    with pytest.raises(OSError):
        refresh_channel_summary(channels, tables.frames(), name, "second", changes)
    assert multiset(spark.table(name)) == before
    monkeypatch.undo()
    got = refresh_channel_summary(channels, tables.frames(), name, "second", changes)
    assert multiset(got) == rebuilt(channels, tables.frames())


def test_changes_that_do_not_fit_are_refused(spark, channels):
    tables, name = Tables(spark, 4), f"{fresh_namespace(spark)}.summary"
    refresh_channel_summary(channels, tables.frames(), name, "first")
    never_added = spark.createDataFrame([("s1", T(1999, 1, 1), 1)], _with_change(SESSION_TIMESTAMP))
    with pytest.raises(Exception, match="do not fit"):
        refresh_channel_summary(channels, tables.frames(), name, "second", {"times": never_added})


def test_everything_deleted(spark, channels):
    tables, name = Tables(spark, 5), f"{fresh_namespace(spark)}.summary"
    refresh_channel_summary(channels, tables.frames(), name, "first")
    gone = {k: df.withColumn("change", F.lit(-1)) for k, df in tables.frames().items()}
    tables.rows = {k: [] for k in SCHEMAS}
    got = refresh_channel_summary(channels, tables.frames(), name, "second", gone)
    assert multiset(got) == multiset(spark.createDataFrame([(None, c, 0, 0, None, None, None) for c in ("Google", "Youtube", "tiktok")], got.schema))
