"""Near-duplicate texts by SimHash: fingerprints, then a trie self-join within a Hamming distance.

A fingerprint has one bit for each of the 64 bits of the shingles' XXH64
hashes (seed 42): set if more than half of the hashes have it set. Two texts
are linked when their fingerprints differ in at most ``max_bits`` bits.

The join works on distinct fingerprints. The 64 bits are cut into
``max_bits + 3`` blocks; two fingerprints within the distance agree on at
least three of them, so each fingerprint is sent to one group for every
choice of three blocks. A group shares 27 or more bits, which keeps groups
small at billions of documents. Inside its groups a task walks the binary
trie of the fingerprints in pairs of nodes, adds up the differing bits, and
drops a pair as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.llm.batches import group_starts, whole_groups
from sessionworks.llm.rows import join_rows
from sessionworks.operators.components import checkpointed, connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Hashes counted at once, and node pairs held at once; they bound memory, not results.
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; zero if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    shingles = max(1, len(words) - shingle_words + 1)
    width = min(shingle_words, len(words))
    counts = np.zeros(64, np.int64)
    for low in range(0, shingles, HASHES_AT_ONCE):
        high = min(shingles, low + HASHES_AT_ONCE)
        spans = zip(starts[low:high], starts[low + width : high + width], strict=True)
        hashes = np.array([digest(line[a : b - 1], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > shingles).tobytes(), "big")


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """Fingerprints of a text column as signed longs (the same 64 bits)."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprint(text)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component, component_id)`` for every row of ``docs``.

    ``fingerprint`` is a signed long; ``component`` is the smallest one
    reachable over links and tells groups apart; ``component_id`` is the
    smallest ``doc_id`` of the group, which groups share if ids repeat. NULL and empty
    texts have fingerprint zero and are linked like any other. A repeated row
    keeps its own row in the result. A NULL ``doc_id`` never names a group
    unless no member has an id. Other columns of ``docs`` are not read.
    ``text_hash`` is Spark's xxhash64 of the text.
    """
    code = fingerprint_column(docs["text"], shingle_words)
    rows = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), code.alias("fingerprint")))
    known = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(known.select("fingerprint"), max_bits))
    member = known.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = member.join(named, "component").select("fingerprint", "component", "component_id")
    return rows.join(names, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: one with the group's smallest ``doc_id``.

    All columns are kept. If several rows of the group have that id, the text
    with the smallest hash stays, and one of the rows that repeat both. Groups
    whose documents have the same ids, or none, each keep their own row.
    """
    found = checkpointed(near_duplicates(docs, shingle_words, max_bits))
    rows = found.groupBy("doc_id", "text_hash", "component", "component_id").agg(F.count("*").alias("n"))
    named = rows.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = named.groupBy("component").agg(F.min("text_hash").alias("first_hash"))
    rows = rows.join(first, "component")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))
    repeated = join_rows(docs, rows.where(kept & (F.col("n") > 1)), "left_semi").dropDuplicates(["doc_id", "text"])
    return join_rows(docs, rows.where(~kept | (F.col("n") > 1)), "left_anti").union(repeated)


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one column of distinct signed longs. Every pair
    within the distance is linked directly or through others of the result.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits)])
    code = fingerprints.columns[0]
    keyed = fingerprints.select(F.col(code).alias("code"), F.explode(masks).alias("mask"))
    keyed = keyed.withColumn("block", F.col("code").bitwiseAND(F.col("mask")))
    keyed = keyed.repartition("mask", "block").sortWithinPartitions("mask", "block", "code")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["mask", "block"]):
            codes = np.asarray(table["code"]).view(np.uint64)
            a, b = trie_self_join(codes, group_starts(table, ["mask", "block"]), max_bits)
            found = codes.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[a]), pa.array(found[b])], ["a", "b"])

    return keyed.mapInArrow(join, "a long, b long").distinct()


def block_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of three of the ``max_bits + 3`` blocks."""
    blocks = [sum(1 << int(i) for i in part) for part in np.array_split(np.arange(64), max_bits + 3)]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def trie_self_join(codes: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that link the codes of each group within ``max_bits`` differing bits.

    ``codes`` are distinct unsigned longs, sorted within the groups that begin
    at ``starts``. A trie node is a run of codes with the same upper bits; its
    children are the runs with the next bit clear and set. A pair of nodes
    carries the number of upper bits in which they differ. Once so few bits
    remain that every code of a pair must be within the distance, the pair
    gives links from its first code alone.
    """
    ends = np.append(starts[1:], len(codes))
    several = ends - starts > 1
    low, high = starts[several], ends[several]
    stack = [(63, low, high, low, high, np.zeros(len(low), np.int8))]
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while stack:
        bit, a0, a1, b0, b1, errors = stack.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            stack += [(bit, *(x[:half] for x in (a0, a1, b0, b1, errors))), (bit, *(x[half:] for x in (a0, a1, b0, b1, errors)))]
            continue
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        a, b = a0[leaves], b0[leaves]
        near = (a != b) & (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits)
        found_a.append(a[near])
        found_b.append(b[near])
        linked = ~leaves & (errors + bit + 1 <= max_bits)
        for first, lows, highs in ((a0, a0, a1), (a0, b0, b1)):
            size = (highs - lows)[linked]
            each = np.repeat(lows[linked], size) + np.arange(size.sum()) - np.repeat(size.cumsum() - size, size)
            found_a.append(np.repeat(first[linked], size))
            found_b.append(each)
        go = ~leaves & ~linked
        a0, a1, b0, b1, errors = (x[go] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        am, bm = _first_set(codes, a0, a1, bit), _first_set(codes, b0, b1, bit)
        same = a0 == b0
        children = [
            (a0, am, b0, bm, errors),
            (am, a1, bm, b1, errors),
            (a0, am, bm, b1, errors + 1),
            *([] if same.all() else [tuple(x[~same] for x in (am, a1, b0, bm, errors + 1))]),
        ]
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*children, strict=True))
        keep = (a1 > a0) & (b1 > b0) & (errors <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((bit - 1, *(x[keep] for x in (a0, a1, b0, b1, errors))))
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return a[a != b], b[a != b]


def _first_set(codes: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """In each run ``low:high``, the position of the first code with ``bit`` set (``high`` if none), by bisection."""
    low, high, bit = low.copy(), high.copy(), np.uint64(bit)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        is_set = (codes[np.minimum(middle, len(codes) - 1)] >> bit & np.uint64(1)).astype(bool)
        high = np.where(open_ & is_set, middle, high)
        low = np.where(open_ & ~is_set, middle + 1, low)
    return low
