"""Copying tables through tab-separated staging files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionworks.sources.tsv import export_tsv, read_tsv
from sessionworks.warehouse.tables import full_refresh, row_checksum, same_rows


def copy_tables(
    spark: SparkSession,
    sources: Sequence[tuple[str, DataFrame]],
    target_namespace: str,
    stage_root: str | None,
    verify: str | None = "exact",
) -> DataFrame:
    """Copy tables in the given order: stage each as TSV, then bulk-load it into its existing target.

    Each source is written whole to ``<stage_root>/<name>.tsv`` (a directory
    of part files written in parallel), read back with the target's schema
    and loaded into ``<target_namespace>.<name>``, replacing its rows. Without
    a ``stage_root`` the source is written to the target directly.

    ``verify`` compares what is about to be loaded with the source, and a
    difference fails the copy before the target changes: ``"exact"`` compares
    the multisets of rows, by hashes of each row, with one shuffle;
    ``"checksum"`` compares row counts and sums of row hashes in one scan of
    each side without a shuffle, for very large tables; ``None`` skips the
    comparison. Returns ``table_name, rows`` per table.
    """
    if verify not in ("exact", "checksum", None):
        raise ValueError(f"unknown verify mode {verify!r}")
    counts = []
    for name, df in sources:
        target = f"{target_namespace}.{name}"
        if stage_root is None:
            loaded = df
        else:
            staged = export_tsv(df, f"{stage_root.rstrip('/')}/{name}.tsv")
            loaded = read_tsv(spark, staged, spark.table(target).schema)
            same = {"exact": same_rows, "checksum": lambda a, b: row_checksum(a) == row_checksum(b)}.get(verify)
            if same is not None and not same(df, loaded):
                raise RuntimeError(f"staged copy of {name} differs from its source")
        counts.append((name, full_refresh(spark, target, loaded).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
