"""Drawing documents so that the draw resembles a target collection.

Runs of one to three words are hashed into buckets. How much more often a
bucket occurs in the target than in the documents is its gain, and a document's
weight is the sum of the gains of all its runs. A random number with a Gumbel
distribution is added to each weight; the highest sums then are a draw without
replacement in which a document's chance grows with the exponential of its
weight.

A task hashes many texts together. The words of all texts are laid out in one
byte array, in which every run of words is a range. Different runs of the same
length in bytes form a matrix, and the CRC-32 of all its rows is worked out
column by column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionworks.llm.rows import join_rows
from sessionworks.operators.components import checkpointed

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
#: Bytes of text hashed together; a longer text is hashed alone.
BYTES_AT_ONCE = 4 << 20
#: Longer runs of words are hashed one at a time.
LONGEST_ROW = 256
SPACE = 32


def _plain_bytes() -> np.ndarray:
    """What each byte of a text becomes: letters lower case, all that is no letter, digit or non-ASCII byte a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalnum()]] = SPACE
    return table


def _crc_steps() -> np.ndarray:
    """The reversed CRC-32 polynomial applied to each byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


PLAIN, CRC_STEPS = _plain_bytes(), _crc_steps()


def range_crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of the ranges of ``data`` that begin at ``starts`` and have ``sizes`` bytes, one matrix per size."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order], prepend=-1))
    for low, high in zip(cuts, [*cuts[1:], len(order)], strict=True):
        at, size = order[low:high], int(sizes[order[low]])
        if size > LONGEST_ROW:
            out[at] = [zlib.crc32(data[s : s + size]) for s in starts[at]]
            continue
        crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
        for column in data[np.arange(size)[:, None] + starts[at]]:
            crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[at] = ~crc
    return out


def text_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts, each followed by one space: their bytes, where each begins and ends, and its text's number."""
    texts = pc.binary_join_element_wise(texts.fill_null(""), "", " ")  # so that every word is followed by something
    borders = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data = PLAIN[np.frombuffer(texts.buffers()[2], np.uint8)[borders[0] : borders[-1]]]
    in_word = data != SPACE
    after = np.zeros(len(data), bool)
    after[1:] = in_word[:-1] & ~in_word[1:]
    text = np.searchsorted(borders[1:] - borders[0], np.flatnonzero(after), side="right")
    data = data[in_word | after]
    ends = np.flatnonzero(data == SPACE)
    return data, np.concatenate([[0], ends[:-1] + 1])[: len(ends)], ends, text


def run_buckets(texts: pa.StringArray, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words: the text and the bucket of every run of so many words, repeats included."""
    data, starts, ends, text = text_words(texts)
    if not len(ends):
        return
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    run = np.zeros(len(word), np.int64)
    for more in range(LONGEST_RUN):
        n = len(word) - more
        same_text = np.flatnonzero(text[:n] == text[more:]) if n > 0 else np.arange(0)
        if not len(same_text):
            return
        known = pa.array(run[:n] * len(words.dictionary) + word[more:]).dictionary_encode().indices.to_numpy()
        run = known.astype(np.int64)
        first = np.empty(int(known.max()) + 1, np.int64)
        first[known[same_text[::-1]]] = same_text[::-1]
        used = np.zeros(len(first), bool)
        used[known[same_text]] = True
        at = first[used]
        bucket = np.zeros(len(first), np.int64)
        bucket[used] = range_crcs(data, starts[at], ends[at + more] - starts[at]) % buckets
        yield text[same_text], bucket[known[same_text]]


def _parts(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """Texts in order, so many at once as have :data:`BYTES_AT_ONCE` together."""
    total = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    low = 0
    while low < len(texts):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + BYTES_AT_ONCE, side="right")))
        yield texts.slice(low, high - low)
        low = high


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words each bucket holds, over the column ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _parts(batch["text"]):
                for _, bucket in run_buckets(part, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():  # a row per bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more likely in the target, each bucket counted once more than seen."""
    raw, target = raw.astype(float), target.astype(float)
    ratio = (target + 1) * (raw.sum() + len(raw)) / ((raw + 1) * (target.sum() + len(raw)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` (runs of words) and ``weight`` (the sum of their gains) of a text; zeros for NULL and empty texts."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for part in _parts(texts):
            sums = np.zeros((3, len(part)), np.int64)
            for more, (owner, bucket) in enumerate(run_buckets(part, len(gains))):
                runs = np.bincount(owner, minlength=len(part))
                sums[0] += 0 if more else runs
                sums[1] += runs
                sums[2] += np.bincount(owner, gains[bucket], len(part)).astype(np.int64)
            rows.append(sums)
        names = ["n_words", "n_features", "weight"]
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(rows or [np.zeros((3, 0), np.int64)], axis=1)], names)

    return weigh(text)


def drawn_ranks(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """``(doc_id, text_hash, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with ``min_words`` words or more, so many ``percent`` are
    drawn, rounded down: those with the highest scores, ranked from 1. Equal
    scores go by ``doc_id``, NULL first, then by ``text_hash``, Spark's
    xxhash64 of the text. All others have no rank. ``docs`` and ``target`` have
    texts; NULL and empty ones have no words. Repeated rows are drawn as rows
    of their own. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    gumbel = F.floor(-1000 * F.ln(-F.ln(draw)))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text_weight(F.col("text"), gains).alias("of"))
    rows = rows.select("doc_id", "text_hash", "of.*", (F.col("of.weight") + gumbel).alias("score"))
    order = [F.desc("score"), F.asc("doc_id"), F.asc("text_hash")]
    rows = checkpointed(rows.withColumn("long_enough", F.col("n_words") >= min_words))  # ranges are found by reading twice
    # Ranges of the order are ranked by separate tasks; short documents come last.
    placed = checkpointed(rows.repartitionByRange(F.desc("long_enough"), *order).withColumn("part", F.spark_partition_id()))
    sizes = placed.where("long_enough").groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    sizes = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = placed.where("long_enough").count()
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("long_enough"), *order))
    ranked = placed.withColumn("within", within).join(F.broadcast(sizes), "part", "left")
    rank = (F.col("within") + F.col("before")).cast("long")
    drawn = F.col("long_enough") & (rank <= percent * total // 100)
    return ranked.select("doc_id", "text_hash", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """The rows of ``docs`` that :func:`drawn_ranks` draws, with all columns; rows that repeat id and text stay together."""
    drawn = drawn_ranks(docs, target, percent, min_words, seed).where("rank is not null")
    return join_rows(docs, drawn, "left_semi")
