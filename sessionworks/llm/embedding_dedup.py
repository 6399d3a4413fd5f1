"""Near-duplicate vectors by random-hyperplane hashing and exact cosine checks.

Each of several tables gives a vector the signs of its products with its own
random hyperplanes; vectors with equal signs meet in a bucket. Within a bucket
all cosines are computed in double precision, so a link is never wrong; one is
missed only if the vectors part in every table. Each doubling of the vectors adds
a hyperplane, so buckets stay small, and as many tables as keep the share of
missed pairs the same. At a cosine of 0.98 a table of 16 hyperplanes keeps a pair
together with probability 0.35, and 24 tables miss 4 pairs in 100,000 at most;
closer pairs are missed far less often.

Equal vectors are compared once, with their count. A large bucket is cut into
pieces, and each pair of pieces is a group of its own, so one bucket is worked
on by many tasks. Tasks return link counts and one row per linked vector,
never a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.llm.batches import group_starts, whole_groups
from sessionworks.operators.components import checkpointed, connected_components

MIN_COSINE = 0.98
#: Largest chance that a pair of exactly the smallest cosine is missed.
MISSED = 4e-5
#: Vectors of one label in a bucket, were they spread evenly; small tables still get the fewest hyperplanes.
BUCKET_ROWS = 256
FEWEST_HYPERPLANES, MOST_HYPERPLANES = 16, 31
#: A smaller cosine needs more tables; beyond this number it gets fewer hyperplanes and larger buckets instead.
MOST_TABLES = 128
SEED = 20
#: Vectors of a bucket compared in one group; larger buckets are cut into such pieces.
PIECE_ROWS = 4096
#: Rows of a cosine matrix held at once.
ROWS_AT_ONCE = 512
GROUP = ["label", "size", "table_no", "signature", "piece", "other_piece"]


def hash_tables(rows: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Number of tables, and of hyperplanes in each, for so many vectors of one label."""
    together = 1 - math.acos(min(min_cosine, 1.0)) / math.pi  # chance that one hyperplane does not part a pair
    wanted = math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS))
    hyperplanes = min(max(wanted, FEWEST_HYPERPLANES), MOST_HYPERPLANES)

    def tables() -> int:
        return 1 if together == 1 else math.ceil(math.log(MISSED) / math.log1p(-(together**hyperplanes)))

    while tables() > MOST_TABLES and hyperplanes > 1:
        hyperplanes -= 1
    return tables(), hyperplanes


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int | None = None, hyperplanes: int | None = None
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and an
    integer ``label``; other columns are not read. Vectors are linked if their
    labels and lengths are equal and their cosine is at least ``min_cosine``.
    A NULL label, and a vector that is NULL, empty, all zero or holds a NULL
    or non-finite number, links with nothing. ``component_id`` is the smallest
    ``vec_id`` reachable over links, the row's own included; ``kept`` marks
    the rows that carry it. A repeated row counts as another vector. Without
    ``tables`` and ``hyperplanes``, both follow the label with the most rows.
    """
    if tables is None or hyperplanes is None:
        largest = vectors.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0]
        tables, hyperplanes = hash_tables(largest or 0, min_cosine)
    v = F.col("embedding")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable & F.exists(v, lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", v.cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.select(
        "*",
        F.when(F.col("usable"), F.xxhash64("label", "embedding")).alias("key_a"),
        F.when(F.col("usable"), F.xxhash64(F.lit(1), "embedding", "label")).alias("key_b"),
    )
    distinct = rows.where("usable").groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.any_value("label").alias("label"),
        F.any_value("embedding").alias("embedding"),
    )
    distinct = checkpointed(
        distinct.select(
            F.monotonically_increasing_id().alias("node"), "*", _signatures("embedding", tables, hyperplanes).alias("signatures")
        )
    )
    found = checkpointed(_links(distinct, min_cosine))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "root"))
    member = distinct.select("node", "key_a", "key_b", "first_id", "copies").join(groups, "node", "left")
    member = member.join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "component").select(
        "key_a", "key_b", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = rows.select("vec_id", "key_a", "key_b").join(named, ["key_a", "key_b"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _signatures(embedding: str, tables: int, hyperplanes: int):
    """An array column with the vector's signs in each table, as one integer per table."""

    @F.pandas_udf("array<int>")
    def sign(vectors: pd.Series) -> pd.Series:
        sizes = vectors.map(len).to_numpy()
        out = np.empty(len(vectors), object)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.default_rng([SEED, size]).standard_normal((size, tables * hyperplanes))
            matrix = np.stack(vectors.iloc[at].to_list())
            matrix /= np.abs(matrix).max(1, keepdims=True)
            bits = 1 << np.arange(hyperplanes)
            packed = [(matrix @ part > 0) @ bits for part in np.split(planes, tables, axis=1)]
            out[at] = list(np.stack(packed, axis=1).astype(np.int32))
        return pd.Series(out)

    return sign(embedding)


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """``(node, root, links)``: per group, each linked node, the group's node it hangs on, and its direct links."""
    placed = distinct.select("node", "label", F.size("embedding").alias("size"), F.posexplode("signatures").alias("table_no", "signature"))
    bucket = GROUP[:4]
    sizes = placed.groupBy(bucket).agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"), F.count("*").alias("n"))
    placed = placed.join(sizes.where("n > 1"), bucket)
    own = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    placed = placed.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    placed = placed.select("node", *bucket, "own", F.least("own", "met").alias("piece"), F.greatest("own", "met").alias("other_piece"))
    placed = placed.join(distinct.select("node", "copies", "embedding", "signatures"), "node")
    placed = placed.repartition(*GROUP).sortWithinPartitions(*GROUP)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            starts = group_starts(table, GROUP)
            found = [_compare(table.slice(a, b - a), min_cosine) for a, b in zip(starts, [*starts[1:], len(table)], strict=True)]
            columns = [np.concatenate(x) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "root", "links"])

    return placed.mapInArrow(compare, "node long, root long, links long")


def _compare(group: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within one group, or between its two pieces if it has two."""
    node, own, copies = (np.asarray(group[x]) for x in ("node", "own", "copies"))
    matrix = _matrix(group["embedding"])
    matrix /= np.abs(matrix).max(1, keepdims=True)
    matrix /= np.sqrt((matrix * matrix).sum(1, keepdims=True))
    signatures, table_no = _matrix(group["signatures"]), group["table_no"][0].as_py()
    left = np.flatnonzero(own == own.min())
    right = left if own.min() == own.max() else np.flatnonzero(own == own.max())
    if group["piece"][0] != group["other_piece"][0] and right is left:
        right = left[:0]
    pairs_a, pairs_b = [], []
    for low in range(0, len(left), ROWS_AT_ONCE):
        part = left[low : low + ROWS_AT_ONCE]
        a, b = np.nonzero(matrix[part] @ matrix[right].T >= min_cosine)
        a, b = part[a], right[b]
        if right is left:
            a, b = a[a < b], b[a < b]
        first = (signatures[a] == signatures[b]).argmax(1) == table_no  # a pair counts in its first common table
        pairs_a.append(a[first])
        pairs_b.append(b[first])
    a, b = np.concatenate(pairs_a), np.concatenate(pairs_b)
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    root = np.arange(len(node))
    while len(a):
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    linked = links > 0
    return node[linked], node[root][linked], links[linked].astype(np.int64)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a new matrix."""
    return np.array(lists.combine_chunks().flatten()).reshape(len(lists), -1)
