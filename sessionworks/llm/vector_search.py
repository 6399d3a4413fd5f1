"""Nearest vectors by one-bit codes, with exact cosines for the vectors whose error bounds allow a place.

A vector is scaled to length one, turned by a random rotation into at least
256 dimensions and stored as the signs of its coordinates. With one more number
per vector, how well its signs point in its own direction, the signs give an
unbiased estimate of its cosine with a query, and a bound on the error that
shrinks with the length of the code. In every block of the index, the best
estimates are checked first. They tell how large a cosine must be; then every
vector whose upper bound reaches it is checked in double precision too.

Equal vectors are searched once, under their smallest ids. Every block meets
every query, so no neighbour is lost to a bucket border. A task holds one block,
and queries stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionworks.llm.batches import group_starts
from sessionworks.operators.components import checkpointed

NEIGHBOURS = 5
#: Shortest code. Longer vectors get a bit for every number.
BITS = 256
#: Width of the error bound in standard deviations of the estimate.
BOUND = 3.0
SEED = 11
#: Numbers of a block's vectors together; a task holds one block.
BLOCK_NUMBERS = 1 << 18
QUERIES_AT_ONCE = 1024
PAIRS_AT_ONCE = 1 << 16
KEY = ["key_a", "key_b"]


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the rows of ``vectors`` with the largest cosines to each row that is a query.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other
    columns are read by ``is_query`` alone. A query does not find its own id.
    Ranks start at 1; equal cosines go by the smaller id. Only vectors of the
    same length are compared. A vector that is NULL, empty, all zero or holds a
    NULL or non-finite number takes no part, nor does a row without an id. Rows
    that repeat id and vector count once; an id with several vectors is
    searched, and can be found, with each.
    """
    return search(build_index(vectors, neighbours), vectors.where(is_query), neighbours)


def _usable(vectors: DataFrame) -> DataFrame:
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    rows = rows.select("vec_id", v.cast("array<double>").alias("embedding"))
    return rows.select("*", F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding").alias("key_b"))


def build_index(vectors: DataFrame, neighbours: int = NEIGHBOURS, bits: int = BITS) -> DataFrame:
    """``(ids, size, embedding, code, alignment)`` for every different vector, written to the shared checkpoint folder.

    ``ids`` are the smallest ids of the vector, one more than the
    ``neighbours`` that a search may ask for, as a query may be one of them.
    """
    rows = _usable(vectors)
    place = F.row_number().over(Window.partitionBy(*KEY).orderBy("vec_id"))
    ids = rows.select(*KEY, "vec_id").distinct().withColumn("place", place).where(F.col("place") <= neighbours + 1)
    ids = ids.groupBy(*KEY).agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    different = rows.groupBy(*KEY).agg(F.any_value("embedding").alias("embedding")).join(ids, KEY)
    coded = different.select("ids", F.size("embedding").alias("size"), "embedding", _code("embedding", bits).alias("coded"))
    return checkpointed(coded.select("ids", "size", "embedding", "coded.code", "coded.alignment"))


def search(index: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Nearest vectors of an index from :func:`build_index` for every row of ``queries``, as :func:`nearest_vectors` returns them."""
    asked = _usable(queries).withColumnRenamed("vec_id", "query_id")
    blocks = index.groupBy("size").agg(F.ceil(F.count("*") * F.first("size") / BLOCK_NUMBERS).cast("int").alias("blocks"))
    stored = index.join(blocks, "size").withColumn("block", F.pmod(F.xxhash64("ids"), F.col("blocks")).cast("int"))
    passing = asked.groupBy(*KEY).agg(F.any_value("embedding").alias("embedding")).withColumn("size", F.size("embedding"))
    passing = passing.join(blocks, "size").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    both = stored.withColumn("asks", F.lit(0)).unionByName(passing.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    both = both.drop("blocks").repartition("size", "block").sortWithinPartitions("size", "block", "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, block = None, [], None
        for batch in batches:
            starts = group_starts(batch, ["size", "block", "asks"])
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                part = batch.slice(start, end - start)
                place = (part["size"][0].as_py(), part["block"][0].as_py())
                if place != here:
                    here, parts, block = place, [], None
                if not part["asks"][0].as_py():
                    parts.append(part)
                elif parts:
                    block = block or _Block(pa.Table.from_batches(parts))
                    for low in range(0, len(part), QUERIES_AT_ONCE):
                        yield block.nearest(part.slice(low, QUERIES_AT_ONCE), neighbours + 1)

    found = both.mapInArrow(compare, "key_a long, key_b long, score double, ids array<long>")
    found = found.select(*KEY, "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy(*KEY).orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1)
    answers = asked.select("query_id", *KEY).distinct().join(found, KEY).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", *KEY).orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


@lru_cache(maxsize=8)
def rotation(size: int, bits: int) -> np.ndarray:
    """A random matrix that keeps lengths and angles, from ``size`` to ``bits`` dimensions; fewer bits than ``size`` are raised."""
    bits = -(-max(size, bits) // 8) * 8
    return np.linalg.qr(np.random.default_rng([SEED, size]).standard_normal((bits, size)))[0]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled by powers of two, so that squares neither overflow nor vanish and no digit changes."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def _code(embedding: str, bits: int) -> Column:
    """Packed signs of the rotated vector, and the cosine between the signs and the vector itself."""

    @F.pandas_udf("code binary, alignment double")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        codes, alignment = np.empty(len(vectors), object), np.empty(len(vectors))
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            rows = _scaled(np.stack(vectors.iloc[at].to_list()))
            turned = rows / _lengths(rows)[:, None] @ rotation(int(size), bits).T
            codes[at] = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
            alignment[at] = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
        return pd.DataFrame({"code": codes, "alignment": alignment})

    return encode(embedding)


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class _Block:
    """A part of the index, ready to estimate its cosines with many queries at once."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["ids"].combine_chunks()
        self.first_id = self.ids.flatten().to_numpy()[np.asarray(self.ids.offsets)[:-1] - self.ids.offsets[0].as_py()]
        self.vectors = _scaled(_matrix(rows["embedding"]))
        self.lengths = _lengths(self.vectors)
        packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        alignment = rows["alignment"].to_numpy()
        self.bits = packed.shape[1] * 8
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        self.signs = signs / (alignment * np.sqrt(self.bits)).astype(np.float32)[:, None]
        spread = np.sqrt(np.maximum(1 - alignment**2, 0) / (self.bits - 1)) / alignment
        self.error = (BOUND * spread + 1e-5).astype(np.float32)[:, None]  # and what single precision rounds away

    def nearest(self, queries: pa.RecordBatch, wanted: int) -> pa.RecordBatch:
        """The ``wanted`` nearest vectors of the block for every query, fewer if the block has fewer."""
        vectors = _scaled(_matrix(queries["embedding"]))
        lengths, asked = _lengths(vectors), np.arange(len(vectors))

        def cosines(a: np.ndarray, q: np.ndarray) -> np.ndarray:
            parts = [slice(low, low + PAIRS_AT_ONCE) for low in range(0, len(a), PAIRS_AT_ONCE)]
            dots = [(self.vectors[a[p]] * vectors[q[p]]).sum(1) for p in parts]
            return np.concatenate(dots) / (self.lengths[a] * lengths[q])

        turned = vectors / lengths[:, None] @ rotation(vectors.shape[1], self.bits).T
        estimate = self.signs @ turned.astype(np.float32).T
        wanted = min(wanted, len(self.vectors))
        first = np.argpartition(estimate, len(estimate) - wanted, axis=0)[len(estimate) - wanted :]
        least = cosines(first.ravel(), np.tile(asked, wanted)).reshape(first.shape).min(0)
        estimate += self.error
        estimate[first, asked] = np.inf
        a, q = np.nonzero(estimate >= least)
        score = cosines(a, q)
        order = np.lexsort((self.first_id[a], -score, q))
        a, q, score = a[order], q[order], score[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < wanted
        a, q, score = a[kept], q[kept], score[kept]
        keys = [queries[k].take(pa.array(q)) for k in KEY]
        return pa.RecordBatch.from_arrays([*keys, pa.array(score), self.ids.take(pa.array(a))], [*KEY, "score", "ids"])
