"""Table maintenance in the catalog: create, append, truncate, rename, alter, delete, archive.

Parquet tables in Spark's built-in catalog have no ``DELETE``, ``MERGE``,
``DROP COLUMN`` or ``RENAME COLUMN``. Those operations are rewrites here:
the new contents are computed from the old and published all or nothing
(:func:`sessionworks.warehouse.publish.publish`). Appends, truncation and
renames use the catalog's own statements on plain tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionworks.warehouse.publish import current_version, publish, quote, split_name, table_kind

#: Old bytes per new file. Merged files compress better, so it is well above the size that new files should have.
COMPACT_FILE_BYTES = 256 << 20


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create an empty plain Parquet table; fails if the name is taken."""
    split_name(name)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {quote(name)} ({ddl_columns(schema)}) USING parquet{parts}")
    return spark.table(name)


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Create and fill a plain table from a query; fails if the name is taken."""
    df.write.format("parquet").mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Drop a table or published view; a missing name is an error unless ``if_exists``."""
    kind = table_kind(spark, name)
    if kind is None:
        if if_exists:
            return
        raise ValueError(f"{name} does not exist")
    what = "VIEW" if kind == "VIEW" else "TABLE"
    spark.sql(f"DROP {what} {quote(name)}")


def _require_plain(spark: SparkSession, name: str, action: str) -> None:
    kind = table_kind(spark, name)
    if kind is None:
        raise ValueError(f"{name} does not exist")
    if kind == "VIEW":
        raise TypeError(f"{action} needs a plain table; {name} is a published view")


def insert_select(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Append a query result to an existing table, by column position.

    A plain table gets new files only. A published view, which also takes
    deletes and column changes, is rewritten all or nothing.
    """
    if table_kind(spark, name) == "VIEW":
        current = spark.table(name)
        types = [f.dataType for f in current.schema.fields]
        added = df.toDF(*current.columns).select(*[F.col(f"`{c}`").cast(t) for c, t in zip(current.columns, types, strict=True)])
        return publish(current.union(added), name)
    _require_plain(spark, name, "append")
    df.write.insertInto(name)
    return spark.table(name)


def insert_values(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Append literal rows by position; a short row gets trailing NULLs."""
    schema = spark.table(name).schema
    width = len(schema.fields)
    padded = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    return insert_select(spark, name, spark.createDataFrame(padded, schema))


def full_refresh(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace all rows of a plain table; running it N times equals once. Not failure-safe."""
    _require_plain(spark, name, "overwrite")
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def truncate_table(spark: SparkSession, name: str) -> DataFrame:
    """Remove every row of a plain table, keeping its definition."""
    _require_plain(spark, name, "truncate")
    spark.sql(f"TRUNCATE TABLE {quote(name)}")
    return spark.table(name)


def rename_table(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Rename a table within its namespace; a taken new name fails before any change."""
    old_db, _ = split_name(old)
    new_db, _ = split_name(new)
    if old_db != new_db:
        raise ValueError("a table can only be renamed within its namespace")
    if table_kind(spark, new) is not None:
        raise ValueError(f"{new} already exists")
    kind = table_kind(spark, old)
    if kind is None:
        raise ValueError(f"{old} does not exist")
    what = "VIEW" if kind == "VIEW" else "TABLE"
    spark.sql(f"ALTER {what} {quote(old)} RENAME TO {quote(new)}")
    return spark.table(new)


def _as_published(spark: SparkSession, name: str) -> None:
    if table_kind(spark, name) not in ("VIEW",):
        raise TypeError(f"{name} must be a published view for a rewrite")


def alter_columns(
    spark: SparkSession,
    name: str,
    add: Sequence[tuple[str, str]] = (),
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add (as NULL), rename, then drop columns of a published table, all or nothing.

    The rows stay as they were; the rewrite is published as a new version.
    """
    _as_published(spark, name)
    df = spark.table(name)
    for column, type_name in add:
        if column in df.columns:
            raise ValueError(f"{name} already has a column {column}")
        df = df.withColumn(column, F.lit(None).cast(type_name))
    for old, new in (rename or {}).items():
        if old not in df.columns:
            raise ValueError(f"{name} has no column {old}")
        df = df.withColumnRenamed(old, new)
    missing = [c for c in drop if c not in df.columns]
    if missing:
        raise ValueError(f"{name} has no columns {missing}")
    df = df.drop(*drop)
    return publish(df, name)


def delete_rows(spark: SparkSession, name: str, where: Column | None = None) -> DataFrame:
    """Delete all rows, or those where ``where`` is true, from a published table.

    A NULL predicate keeps the row, as SQL ``DELETE … WHERE`` does. The
    remaining rows are published all or nothing; rerunning changes nothing.
    """
    _as_published(spark, name)
    df = spark.table(name)
    kept = df.limit(0) if where is None else df.filter(~F.coalesce(where, F.lit(False)))
    return publish(kept, name)


def row_hashes(df: DataFrame) -> list[Column]:
    """Two different 64-bit hashes of a whole row, in which a NULL in another column counts as a difference."""
    parts = [x for c in df.columns for x in (df[c], df[c].isNull())]
    return [F.xxhash64(*parts), F.xxhash64(F.lit(1), *reversed(parts))]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold the same rows as multisets (NULL equal to NULL).

    Rows of ``a`` count +1 and rows of ``b`` count -1; a grouped sum must leave
    no row with a non-zero balance. Rows are grouped by two hashes of 64 bits,
    so the shuffle carries those instead of the rows.
    """
    if a.schema.simpleString() != b.schema.simpleString():
        return False
    sides = []
    for df, sign in ((a, 1), (b, -1)):
        one, two = row_hashes(df)
        sides.append(df.select(one.alias("one"), two.alias("two"), F.lit(sign).alias("balance")))
    balance = sides[0].union(sides[1]).groupBy("one", "two").agg(F.sum("balance").alias("balance"))
    return balance.filter("balance <> 0").isEmpty()


def row_checksum(df: DataFrame) -> tuple[int, int]:
    """``(rows, checksum)``: row count and the sum of a 64-bit hash of every row, in one scan.

    Each value is hashed together with its NULL flag, so moving a NULL to
    another column changes the hash; the sum ignores row order. Equal
    checksums mean equal multisets of rows unless 64-bit hash sums collide.
    """
    parts = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*parts).cast("decimal(38,0)")), F.lit(0)).alias("checksum"),
    ).first()
    return int(row["rows"]), int(row["checksum"])


def data_files(table: DataFrame) -> tuple[int, int]:
    """``(files, bytes)`` of the data files that hold a table's rows."""
    files = table.select("_metadata.file_path", "_metadata.file_size").distinct()
    return tuple(files.agg(F.count("*"), F.coalesce(F.sum("file_size"), F.lit(0))).first())


@contextmanager
def _files_packed_by_size(spark: SparkSession, task_bytes: int) -> Iterator[None]:
    """A scan's tasks take files of about ``task_bytes`` together, however many files these are.

    Otherwise each file counts as 4 MB more, so that some tasks get a few large
    files and others many small ones, and they differ widely in bytes.
    """
    settings = {"maxPartitionBytes": max(task_bytes, 1 << 20), "openCostInBytes": 0, "minPartitionNum": 1}
    settings = {f"spark.sql.files.{name}": str(value) for name, value in settings.items()}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def compact_table(spark: SparkSession, name: str, file_bytes: int = COMPACT_FILE_BYTES) -> DataFrame:
    """Rewrite a published table into files of about ``file_bytes``, all or nothing.

    Returns one row: ``rows, files_before, files_after, bytes_after``. Small
    files are read together by one task, so no row is shuffled, and each task
    reads about as many bytes as the others. The new files
    are shown only after their rows proved equal to the old ones; the old
    version stays until :func:`sessionworks.warehouse.publish.prune_versions`.
    """
    _as_published(spark, name)
    columns = spark.table(name).columns
    old = spark.table(current_version(spark, name))
    files_before, size = data_files(old)
    old = old.select(*columns)

    packed = ExitStack()

    def unchanged(version: DataFrame) -> None:
        packed.close()  # the comparison may use many tasks again
        if not same_rows(old, version):
            raise RuntimeError(f"the compacted copy of {name} differs from it")

    files = max(1, -(-size // file_bytes))
    with packed:
        packed.enter_context(_files_packed_by_size(spark, -(-size // files)))
        new = publish(old.coalesce(files), name, checks=[unchanged])
    files_after, bytes_after = data_files(spark.table(current_version(spark, name)))
    row = (new.count(), files_before, files_after, bytes_after)
    return spark.createDataFrame([row], "rows long, files_before long, files_after long, bytes_after long")


def archive_table(spark: SparkSession, name: str, archive_namespace: str = "archive") -> DataFrame:
    """Move a table into the archive namespace: copy, prove the copy equal, then drop the source.

    If copying or the comparison fails, the source stays and the partial
    copy made by this call is removed.
    """
    _, table = split_name(name)
    target = f"{archive_namespace}.{table}"
    if table_kind(spark, target) is not None:
        raise ValueError(f"{target} already exists")
    create_namespace(spark, archive_namespace)
    source = spark.table(name)
    try:
        source.write.format("parquet").mode("errorifexists").saveAsTable(target)
        if not same_rows(source, spark.table(target)):
            raise RuntimeError(f"archived copy of {name} differs from the source")
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {quote(target)}")
        raise
    drop_table(spark, name)
    return spark.table(target)
