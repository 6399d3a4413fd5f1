"""Fill-in-the-middle training texts, put together from seekable compressed frames.

A text is stored as zstandard frames that can each be read alone, with the
number of characters up to the end of each. To move its middle to the end, only
the frames in which a cut falls are decompressed and cut; all others are moved
as they are. The result is again a list of frames, whose texts in order are the
training text, with every marker in a frame of its own. Checksums and the way
back to the original read one frame at a time.

A text that holds a marker itself is left as it is, so a marker always means a
border.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Order of the parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FRAME_CHARS = 1 << 16
LEVEL = 1
SEED = 1
PLAIN_PERCENT = 10
SPM_PERCENT = 20


def stored_text(text: Column, frame_chars: int = FRAME_CHARS) -> Column:
    """A text as ``frames`` and ``ends``, the number of its characters up to the end of each; NULL and empty texts have none."""

    @F.pandas_udf("frames array<binary>, ends array<long>")
    def store(texts: pd.Series) -> pd.DataFrame:
        pack = zstandard.ZstdCompressor(level=LEVEL).compress
        rows = []
        for text in texts:
            starts = range(0, len(text or ""), frame_chars)
            frames = [pack(text[s : s + frame_chars].encode()) for s in starts]
            rows.append((frames, [min(s + frame_chars, len(text)) for s in starts]))
        return pd.DataFrame(rows, columns=["frames", "ends"])

    return store(text)


def infilled(
    docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, training)`` for every row of ``docs``.

    ``n`` are the text's characters. Two cuts are drawn from a hash of seed and
    ``doc_id``, each place with the same chance, borders included, so parts can
    be empty. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle; so many per cent of those cut) or ``plain`` for texts left
    as they are: a share of all, and any that is NULL, empty or holds a marker.
    These have no part lengths. ``training`` is the training text: its form and
    its frames, see :func:`joined`. Rows that repeat an id are drawn alike, rows without one as
    if it was empty. Other columns are not read.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    cut_a, cut_b, plain, spm = (F.conv(F.substring(draws, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    rows = docs.select("doc_id", "text", stored_text(F.col("text")).alias("stored"))
    rows = rows.withColumn("n", F.coalesce(F.try_element_at("stored.ends", F.lit(-1)), F.lit(0)))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    left_alone = (F.col("n") == 0) | marked | (plain % 100 >= 100 - plain_percent)
    form = F.when(left_alone, "plain").when(spm % 100 < spm_percent, "spm").otherwise("psm")
    cuts = [cut % (F.col("n") + 1) for cut in (cut_a, cut_b)]
    rows = rows.select("doc_id", "n", "stored", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        _reordered("stored", "form", "first", "second").alias("training"),
    )


def _reordered(stored: str, form: str, first: str, second: str) -> Column:
    @F.pandas_udf("form string, frames array<binary>")
    def reorder(stored: pd.DataFrame, forms: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        rows = zip(stored["frames"], stored["ends"], forms, first, second, strict=True)
        return pd.DataFrame({"form": forms, "frames": [reordered_frames(*row) for row in rows]})

    return reorder(stored, form, first, second)


def reordered_frames(frames: list[bytes], ends: list[int], form: str, first: int, second: int) -> list[bytes]:
    """Frames of a stored text in the order of a form, cut after ``first`` and after ``second`` characters."""
    if form not in FORMS:
        return list(frames)
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, ends[-1])}
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    return [f for mark in FORMS[form] for f in (pack(mark.encode()), *_between(frames, ends, *parts[mark]))]


def _between(frames: list[bytes], ends: list[int], start: int, stop: int) -> Iterator[bytes]:
    """Frames with the characters from ``start`` up to ``stop``; only those cut are opened."""
    while start < stop:
        at = bisect_right(ends, start)
        low, end = int(ends[at - 1]) if at else 0, int(ends[at])
        if start == low and end <= stop:
            yield frames[at]
        else:
            text = zstandard.decompress(frames[at]).decode()[start - low : stop - low]
            yield zstandard.ZstdCompressor(level=LEVEL).compress(text.encode())
        start = end


def original_order(frames: Iterable[bytes], form: str) -> list[bytes]:
    """Frames of the original text, taken from those of a training text and its form."""
    if form not in FORMS:
        return list(frames)
    parts, marks = {}, {mark.encode() for mark in FORMS[form]}
    for frame in frames:
        text = zstandard.decompress(frame) if len(frame) < 32 else b""  # a marker's frame is short
        if text in marks:
            part = parts[text.decode()] = []
        else:
            part.append(frame)
    return [*parts[PREFIX], *parts[MIDDLE], *parts[SUFFIX]]


def checksum(frames: Iterable[bytes]) -> str:
    """SHA-256 of the text in ``frames``, read one after another."""
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(zstandard.decompress(frame))
    return digest.hexdigest()


def joined(training: Column) -> Column:
    """The text of a column of training texts."""

    @F.pandas_udf("string")
    def join(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([b"".join(map(zstandard.decompress, frames)).decode() for frames in rows["frames"]], dtype=object)

    return join(training)


def checksums(training: Column) -> Column:
    """``output_sha256`` of a training text, and ``restored_sha256`` of the original text put together from it."""

    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def both(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(checksum(r), checksum(original_order(r, f))) for r, f in zip(rows["frames"], rows["form"], strict=True)]
        return pd.DataFrame(found, columns=["output_sha256", "restored_sha256"])

    return both(training)
