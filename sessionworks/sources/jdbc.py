"""Reading from and writing to operational databases over JDBC.

Reads are split into parallel key ranges, so each executor fetches its own
slice; writes go out per partition in batches. Connection settings
(``url``, ``user``, ``password``, ``driver``) come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table, or a ``(SELECT …) alias`` query, in ``num_partitions`` parallel ranges.

    ``partition_column`` must be numeric, date or timestamp. Without
    ``bounds`` its minimum and maximum are read first with one small
    aggregate query that runs in the database. Rows outside the bounds are
    still read (by the first and last range), so bounds only shape the split.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        probe = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, probe, properties=props).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (row["lo"], row["hi"])
    lo, hi = bounds
    if hi <= lo:
        return spark.read.jdbc(url, table, properties=props)
    # As text, since dates and timestamps are bounds too.
    split = {"partitionColumn": partition_column, "lowerBound": str(lo), "upperBound": str(hi), "numPartitions": str(num_partitions)}
    return spark.read.format("jdbc").options(**props, **split, url=url, dbtable=table).load()


def jdbc_export(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "overwrite",
    batch_size: int = 10_000,
    max_connections: int = 8,
) -> None:
    """Send a finished table to a serving database.

    Each partition commits on its own, so the export is not atomic; write
    into a staging table and switch it in the database when readers must
    never see a partial table. ``max_connections`` is the number of partitions
    that write, which spares the database; what comes before runs in parallel as usual.
    """
    props = {**properties, "batchsize": str(batch_size), "truncate": "true"}
    df.repartition(max_connections).write.jdbc(url, table, mode=mode, properties=props)
