"""Raw warehouse tables: their declared schemas and a Parquet reader.

Each raw table is one Parquet dataset named after the table inside a folder.
Reads select the declared columns by name, so a scan only ever carries the
columns a report touches after Catalyst's column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHANNEL = T.StructType([T.StructField("channel", T.StringType())])

USER_SESSION_CHANNEL = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("sessionid", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

SESSION_TIMESTAMP = T.StructType(
    [
        T.StructField("sessionid", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

SESSION_TRANSACTION = T.StructType(
    [
        T.StructField("sessionid", T.StringType()),
        T.StructField("refunded", T.BooleanType()),
        T.StructField("amount", T.LongType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("shop", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("detail", T.StringType()),
    ]
)

SESSION_END = T.StructType(
    [
        T.StructField("sessionid", T.StringType()),
        T.StructField("ended_at", T.TimestampNTZType()),
    ]
)

NAME_GENDER_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "channel": CHANNEL,
    "user_session_channel": USER_SESSION_CHANNEL,
    "session_timestamp": SESSION_TIMESTAMP,
    "session_transaction": SESSION_TRANSACTION,
    "session_end": SESSION_END,
    "payments": PAYMENTS,
    "name_gender_lines": NAME_GENDER_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder``, projected onto its declared columns."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """Lazy accessors for the raw tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    @property
    def usc(self) -> DataFrame:
        return self.user_session_channel

    @property
    def times(self) -> DataFrame:
        return self.session_timestamp

    @property
    def txns(self) -> DataFrame:
        return self.session_transaction

    @property
    def ends(self) -> DataFrame:
        return self.session_end
