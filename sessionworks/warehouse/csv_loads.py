"""Loading delivered CSV files into tables, and restoring a key afterwards."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionworks.operators import latest_per_key
from sessionworks.operators.broadcast import broadcast_bounded
from sessionworks.sources.delimited import (
    BAD_FIELD,
    NAME_GENDER,
    parse_lines,
    parse_lines_strict,
    read_csv_files,
    rejected_files,
)
from sessionworks.warehouse.publish import publish, require_unique


def load_csv_file(
    lines: DataFrame, file_name: str, table: str, schema: T.StructType = NAME_GENDER
) -> DataFrame:
    """Replace ``table`` with the rows of one delivered file, all or nothing.

    The file is parsed with the declared schema in fail-fast mode, so a line
    with a wrong field count fails the write of the new version and the
    table keeps exactly its previous rows. Loading the same file again gives
    the same table.
    """
    rows = parse_lines_strict(lines.filter(F.col("file_name") == file_name), schema)
    return publish(rows, table)


def csv_to_table(
    spark: SparkSession,
    path: str,
    table: str,
    schema: T.StructType = NAME_GENDER,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Extract, transform and load delivered CSV files as one lazy plan, published all or nothing.

    The files are read with the declared schema in fail-fast mode; an
    optional ``transform`` (a function of the DataFrame) runs in the same
    plan; a malformed line fails the write of the new version, so the table
    keeps its previous rows. Rerunning on the same files gives the same table.
    """
    rows = read_csv_files(spark, path, schema)
    if transform is not None:
        rows = rows.transform(transform)
    return publish(rows, table)


@dataclass
class BulkLoad:
    """Rows loaded from the accepted files, and the rejected files with their first bad line."""

    loaded: DataFrame
    rejected: DataFrame


def bulk_load_csv(
    lines: DataFrame,
    table: str,
    rejected_table: str | None = None,
    schema: T.StructType = NAME_GENDER,
) -> BulkLoad:
    """Load every delivered file at once; a file with any malformed line contributes nothing.

    Output rows carry ``file_name`` and ``line_no``. The rejected files are
    found with one grouped aggregate and removed with an anti-join against
    that (size-checked, broadcast) list, so no file's lines are ever
    gathered into one task. The table is replaced all or nothing.
    """
    parsed = parse_lines(lines, schema)
    rejected = rejected_files(parsed)
    if rejected_table is not None:
        rejected = publish(rejected, rejected_table)
    accepted = parsed.join(
        broadcast_bounded(rejected.select("file_name")), "file_name", "left_anti"
    ).drop(BAD_FIELD)
    return BulkLoad(loaded=publish(accepted, table), rejected=rejected)


def dedup_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Restore an unenforced key: keep the greatest row per key by ``order``, publish all or nothing.

    Running it again on the same input changes nothing.
    """
    kept = latest_per_key(rows, keys, order)
    if columns is not None:
        kept = kept.select(*columns)
    return publish(kept, table, checks=[require_unique(*keys)])
