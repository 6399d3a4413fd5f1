"""Finding benchmark items in documents, also with other numbers, names or units.

Words are turned into a template: numbers, capitalised names and units of
measurement become typed placeholders, everything else its lower-case form.
A single letter is a unit only directly after a number, and names that stand
side by side are one name.
Documents and items are joined on the hashes of windows of template words. A
match must then pass a slot check: along one alignment of item and document, a
value of the item always stands for the same value in the document, as it does
in a question with new parameters and does not in unrelated text of the same
shape. For names and units it also holds the other way round; two numbers may
well become the same one.

The same join runs on windows of plain lower-case words, where there is
nothing to check, so a copy in another case is found too.

A filter of fixed size, made from the items' window hashes, drops nearly all
document windows before the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionworks.llm.rows import join_rows
from sessionworks.operators.broadcast import broadcast_bounded
from sessionworks.operators.components import checkpointed

WINDOW_WORDS = 8
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.3
#: Words of a template window that must be plain words, so that lists of numbers or names match nothing.
MIN_PLAIN = 4
FILTER_BITS = 1 << 22
WORDS = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+")
UNITS = frozenset(
    """mm cm dm m km inch inches foot feet yard yards mile miles mg g kg t ton tons tonne tonnes ounce ounces lb lbs
    pound pounds ml cl l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours
    day days week weeks month months year years kmh mph c f k celsius fahrenheit kelvin w kw kwh v a j kj n pa bar
    percent euro euros dollar dollars cent cents usd eur gbp""".split()
)
#: What a word is; all but plain ones are slots, a letter that may be a unit only after a number.
PLAIN, SLOT, LETTER_UNIT, NUMBER, NAME = range(5)
NUMBER_HASH, NAME_HASH, UNIT_HASH = (xxhash.xxh64_intdigest(kind) for kind in ("#number", "#name", "#unit"))
FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(64)], np.uint64)
WORDS_REMEMBERED = 250_000
WINDOW = (
    T.StructType()
    .add("words", T.IntegerType())
    .add("windows", T.IntegerType())
    .add("open_windows", T.IntegerType())
    .add("start", T.IntegerType())
    .add("open", T.BooleanType())
    .add("kind", T.IntegerType())
    .add("hash", T.LongType())
    .add("slots", T.ArrayType(T.StringType()))
)
WINDOW_ARROW = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.int64(), pa.list_(pa.string())]


class _Codes(dict):
    """Word to its row in a table of ``(plain hash, template hash, what it is)``."""

    def __init__(self):
        super().__init__()
        self.new: list[tuple[int, int, int]] = []
        self.table = np.empty((1 << 16, 3), np.uint64)

    def __missing__(self, word: str) -> int:
        low = word.lower()
        if word[0].isdigit():
            template, role = NUMBER_HASH, NUMBER
        elif low in UNITS:
            template, role = (UNIT_HASH, SLOT) if len(low) > 1 else (None, LETTER_UNIT)
        elif low != word and len(word) > 1 and word[0].isupper() and word[1:].islower():
            template, role = NAME_HASH, NAME
        else:
            template, role = None, PLAIN
        plain = xxhash.xxh64_intdigest(low)
        self.new.append((plain, plain if template is None else template, role))
        self[word] = row = len(self)
        return row

    def rows(self, words: list[str]) -> np.ndarray:
        """The table's rows for the words of a text."""
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        known = len(self)
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            if len(self) > len(self.table):
                self.table = np.concatenate([self.table, np.empty((len(self), 3), np.uint64)])
            self.table[known : len(self)] = self.new
            self.new = []
        return self.table[at]


_CODES = _Codes()


def word_codes(words: list[str]) -> np.ndarray:
    """A row ``(plain hash, template hash, what it is)`` for each word of a text."""
    codes = _CODES.rows(words)
    role = codes[:, 2]
    units = np.flatnonzero((role[1:] == LETTER_UNIT) & (role[:-1] == NUMBER)) + 1
    codes[units, 1] = UNIT_HASH
    role[role == LETTER_UNIT] = PLAIN
    role[units] = SLOT
    return codes


def window_hashes(hashes: np.ndarray, size: int = WINDOW_WORDS) -> np.ndarray:
    """Hashes of all windows of ``size`` words."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += hashes[i : i + count] * FACTORS[i]
    return total


def text_windows(text: str | None, size: int, shorter: Sequence[int] = (), keep: np.ndarray | None = None) -> list[tuple]:
    """``(words, windows, open_windows, start, open, kind, hash, slots)`` of a text's windows of ``size`` words.

    A text with fewer words is one window. Windows of the ``shorter`` sizes
    come in addition; ``words`` is a window's size. Kind 0 is plain, kind 1 a
    template with slots, in which neighbouring names are one slot. A window is
    open if a template with enough plain words to be found with other values
    begins there; ``windows`` and ``open_windows`` are the text's numbers of
    them at that size. ``keep`` is a table of bits by the lowest bits of the
    hash; windows whose bit is clear are left out.
    """
    words = WORDS.findall(text or "")
    if not words:
        return []
    codes = word_codes(words)
    role = codes[:, 2]
    begins = np.ones(len(words) + 1, bool)
    begins[1:-1] = (role[1:] != NAME) | (role[:-1] != NAME)
    begins = np.flatnonzero(begins)  # where the template's words begin, and the end of the last
    template = codes[begins[:-1], 1]
    slots_before = np.concatenate([[0], np.cumsum(role[begins[:-1]] != PLAIN)])
    longest = min(size, len(words))

    def passed(hashes: np.ndarray) -> np.ndarray:
        return np.ones(len(hashes), bool) if keep is None else keep[(hashes & np.uint64(len(keep) - 1)).astype(np.int64)]

    found = []
    for size in [longest, *(n for n in shorter if n < longest)]:
        plain, shapes = window_hashes(codes[:, 0], size), window_hashes(template, size)
        slots = slots_before[size:][: len(shapes)] - slots_before[: len(shapes)]
        can_change = size - slots >= min(MIN_PLAIN, size)
        is_open = np.zeros(len(plain), bool)
        is_open[begins[: len(shapes)][can_change]] = True
        counts = size, len(plain), int(can_change.sum())
        found += [(*counts, i, bool(is_open[i]), 0, int(plain[i].view(np.int64)), None) for i in np.flatnonzero(passed(plain)).tolist()]
        for i in np.flatnonzero(passed(shapes) & (slots > 0) & can_change).tolist():
            filled = [k for k in range(i, i + size) if slots_before[k] < slots_before[k + 1]]
            values = [" ".join(words[begins[k] : begins[k + 1]]).lower() for k in filled]
            found.append((*counts, int(begins[i]), True, 1, int(shapes[i].view(np.int64)), values))
    return found


def windows_of(texts: DataFrame, size: int, shorter: Sequence[int] = (), filter_bits: bytes | None = None) -> DataFrame:
    """The rows of :func:`text_windows` beside every other column of ``texts``, for its column ``text``."""
    others = [c for c in texts.columns if c != "text"]
    schema = T.StructType([texts.schema[c] for c in others] + WINDOW.fields)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = None if filter_bits is None else np.unpackbits(np.frombuffer(filter_bits, np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            found = [(i, *w) for i, text in enumerate(batch["text"].to_pylist()) for w in text_windows(text, size, shorter, keep)]
            if found:
                row, *columns = zip(*found, strict=True)
                kept = batch.select(others).take(pa.array(row))
                made = [pa.array(c, t) for c, t in zip(columns, WINDOW_ARROW, strict=True)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *made], schema.names)

    return texts.mapInArrow(emit, schema)


def _filter(items: DataFrame) -> bytes:
    """A table of bits in which those of the items' window hashes are set, put together in Spark 64 at a time."""
    low = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    parts = items.groupBy(F.shiftright(low, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).collect()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[[r.place for r in parts]] = [r.bits for r in parts]
    return table.tobytes()


def contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, min_share: float = MIN_SHARE
) -> DataFrame:
    """``(doc_id, text_hash, item_id, share, reworded)``: the benchmark items each document holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are not read. ``share`` is the part of the item's
    windows found in the document, at least ``min_share``: of all, or of those
    that can be found with other values, whichever is more. ``reworded`` is
    true if it was only reached with changed numbers, names or units. NULL and
    empty texts hold nothing and are found nowhere; an item with fewer words
    than a window is found wherever all its words stand together. ``text_hash``
    is Spark's xxhash64 of the text and tells rows with a repeated ``doc_id``
    apart; repeated rows give one result.
    """
    items = benchmark.select("item_id", "text", F.xxhash64("text").alias("item_hash")).distinct()
    items = windows_of(items, window_words).withColumnsRenamed({"start": "item_start", "slots": "item_slots"})
    items = checkpointed(items)
    keep = _filter(items)
    shorter = [r[0] for r in items.where(F.col("words") < window_words).select("words").distinct().collect()]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = windows_of(texts, window_words, shorter, keep).drop("words", "windows", "open_windows", "open")
    pair = ["doc_id", "text_hash", "item_id", "item_hash", "windows", "open_windows"]
    matches = found.join(broadcast_bounded(items), ["kind", "hash"]).groupBy(
        *pair, "kind", (F.col("start") - F.col("item_start")).alias("shift")
    )
    slots = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    matches = matches.agg(
        F.collect_set(F.struct("item_start", "open")).alias("starts"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("values")
    )
    values = F.size("values")
    others = F.filter("values", lambda v: ~v["item"].rlike(r"^\p{N}"))
    consistent = (F.size(F.array_distinct("values.item")) == values) & (F.size(F.array_distinct(others["doc"])) == F.size(others))
    matches = matches.where((F.col("kind") == 0) | consistent).select(*pair, "kind", F.inline("starts"))

    def share(counted: Column) -> Column:
        among_all = F.size(F.collect_set(F.when(counted, F.col("item_start")))) / F.col("windows")
        among_open = F.size(F.collect_set(F.when(counted & F.col("open"), F.col("item_start"))))
        return F.greatest(among_all, F.try_divide(among_open, F.col("open_windows")))

    reworded = share(F.col("kind") == 0) < min_share
    result = matches.groupBy(*pair).agg(share(F.lit(True)).alias("share"), reworded.alias("reworded"))
    return result.where(F.col("share") >= min_share).select("doc_id", "text_hash", "item_id", "share", "reworded")


def without_items(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item; see :func:`contaminated`."""
    return join_rows(docs, contaminated(docs, benchmark, window_words, min_share), "left_anti")
