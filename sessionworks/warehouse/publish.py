"""All-or-nothing replacement of a table's contents.

A Parquet table cannot be overwritten from itself, and a path overwrite that
fails midway has already deleted the old files. *Publishing* avoids both:

1. write the new rows as a new, uniquely named version table;
2. run the caller's checks against that written version;
3. point a view carrying the public name at the new version, with one
   catalog statement (``CREATE OR REPLACE VIEW``).

Until step 3 the public name still shows the previous version, so any
failure leaves it unchanged and readable; step 3 either happens or not.
Readers that resolved the previous version keep working, because versions
are never dropped here (``prune_versions`` is an explicit maintenance step).
A published name is a view; appends and partition overwrites use plain
tables (see :mod:`sessionworks.warehouse.tables`).
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Check = Callable[[DataFrame], None]

VERSION_MARK = "__v"


class PublishError(RuntimeError):
    """A published name is held by something that is not a published view."""


def split_name(name: str) -> tuple[str, str]:
    if "." not in name:
        raise ValueError(f"qualify {name!r} with its namespace, as namespace.table")
    db, table = name.rsplit(".", 1)
    return db, table


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_kind(spark: SparkSession, name: str) -> str | None:
    """``'VIEW'``, ``'MANAGED'``, ``'EXTERNAL'`` or None when the name does not resolve."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).tableType


def new_version_name(name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{name}{VERSION_MARK}{stamp}_{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    name: str,
    checks: Iterable[Check] = (),
    partition_by: Iterable[str] = (),
) -> DataFrame:
    """Replace the contents (and schema) behind ``name`` with ``df``, all or nothing.

    ``checks`` are called with the written version and raise to refuse it.
    Returns the published rows, read back through the public name.
    """
    publish_together({name: df}, checks, partition_by)
    return df.sparkSession.table(name)


def publish_together(tables: Mapping[str, DataFrame], checks: Iterable[Check] = (), partition_by: Iterable[str] = ()) -> None:
    """Replace the contents behind several names; none changes before all new versions are written and checked.

    If a name then cannot be switched, those switched before it show their previous contents again.
    """
    checks, parts = list(checks), list(partition_by)
    for name, df in tables.items():
        split_name(name)
        kind = table_kind(df.sparkSession, name)
        if kind not in (None, "VIEW"):
            raise PublishError(f"{name} is a plain {kind.lower()} table, not a published view")
    versions = {name: new_version_name(name) for name in tables}
    begun = []
    try:
        for name, df in tables.items():
            begun.append((df.sparkSession, versions[name]))
            _write_version(df, versions[name], parts)
            for check in checks:
                check(df.sparkSession.table(versions[name]))
    except Exception:
        # These versions were made by this call; remove them so a failed run leaves nothing behind.
        for spark, version in begun:
            spark.sql(f"DROP TABLE IF EXISTS {quote(version)}")
        raise
    switched = []
    try:
        for name, df in tables.items():
            spark = df.sparkSession
            before = _view_text(spark, name) if len(tables) > 1 and table_kind(spark, name) == "VIEW" else None
            spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS SELECT * FROM {quote(versions[name])}")
            switched.append((spark, name, before))
    except Exception:
        for spark, name, before in switched:
            spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {before}" if before else f"DROP VIEW {quote(name)}")
        raise


def _write_version(df: DataFrame, version: str, parts: list[str]) -> None:
    """Create the table ``version`` with the rows of ``df``.

    A partitioned one is created empty and then filled: an insert tells the
    catalog which partitions it wrote. A table created with its rows has all
    its folders listed afterwards, each by a task of its own.
    """
    if not parts:
        df.write.format("parquet").mode("errorifexists").saveAsTable(version)
        return
    df.limit(0).write.format("parquet").mode("errorifexists").partitionBy(*parts).saveAsTable(version)
    columns = df.sparkSession.table(version).columns
    df.select(*[f"`{c}`" for c in columns]).write.insertInto(version)


def _view_text(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    return next((r.data_type or "" for r in described if r.col_name == "View Text"), "")


def _shown_versions(spark: SparkSession, name: str) -> list[str]:
    """All version tables that a view reads."""
    text = _view_text(spark, name)
    return [f"{db}.{table}" for db, table in re.findall(rf"FROM `([^`]+)`\.`([^`]*{VERSION_MARK}[^`]*)`", text)]


def current_version(spark: SparkSession, name: str) -> str | None:
    """The version table a published name points at, or None if it is not a view of exactly one."""
    shown = _shown_versions(spark, name) if table_kind(spark, name) == "VIEW" else []
    return shown[0] if len(shown) == 1 else None


def versions_in_use(spark: SparkSession, namespace: str) -> set[str]:
    """The version tables that the views of a namespace point at, whatever the views are called now."""
    views = [t.name for t in spark.catalog.listTables(namespace) if t.tableType == "VIEW" and not t.isTemporary]
    return {v for view in views for v in _shown_versions(spark, f"{namespace}.{view}")}


def prune_versions(spark: SparkSession, name: str, keep: int = 2) -> list[str]:
    """Drop all but the newest ``keep`` versions of ``name``; never one that a view of its namespace shows.

    A renamed view keeps showing a version written under its old name.

    An explicit maintenance step: publishing never drops versions itself, so
    readers that are still scanning an older version are not cut off.
    """
    db, table = split_name(name)
    prefix = f"{table}{VERSION_MARK}"
    versions = sorted(
        t.name for t in spark.catalog.listTables(db) if t.name.startswith(prefix) and not t.isTemporary
    )
    used = versions_in_use(spark, db)
    dropped = []
    for v in versions[: max(len(versions) - keep, 0)]:
        full = f"{db}.{v}"
        if full in used:
            continue
        spark.sql(f"DROP TABLE IF EXISTS {quote(full)}")
        dropped.append(full)
    return dropped


def raise_if(condition_df: DataFrame, message: str) -> None:
    """Raise ``message`` when ``condition_df`` has any row (a check helper)."""
    if not condition_df.isEmpty():
        raise ValueError(message)


def require_rows(version: DataFrame) -> None:
    """Check: refuse an empty version."""
    if version.isEmpty():
        raise ValueError("the new version has no rows")


def require_unique(*keys: str) -> Check:
    """Check: refuse a version in which a key (NULL counting as a value) occurs twice.

    One grouped count, partially aggregated before its shuffle.
    """

    def check(version: DataFrame) -> None:
        repeated = version.groupBy(*keys).count().filter("count > 1").limit(1)
        raise_if(repeated, f"key {', '.join(keys)} repeats in the new version")

    return check
