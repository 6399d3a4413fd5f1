"""Toxicity of a text from a learned, weighted lexicon, matched by Aho-Corasick.

Texts are folded first: upper case, accents, letters of other alphabets that
look Latin, and digits or signs used in place of letters all become the plain
letter, and whatever is not a letter becomes a space. Lexicon terms are
beginnings of words whose share among toxic texts is many times their share
among others; the weight is the logarithm of that ratio. Exception phrases
are words or word pairs that hold a term but occur in harmless texts; they
take the term's weight back. The weight found in a text is normalised by its
length and turned into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.llm.labelled import labelled_texts

#: Letters that look like a Latin letter, and digits and signs written in its place.
LOOKS_LIKE = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "0": "o", "1": "i", "3": "e",
    "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "€": "e",
}
#: Bound of the learned sample: texts per class, each of them whole.
TEXTS_PER_CLASS = 2_000
#: Lengths of the beginnings; shorter words are terms only as a whole.
PREFIX_LETTERS = range(4, 13)
#: A term occurs in at least this many and this share of the sampled toxic texts, and is so many times likelier there.
MIN_TEXTS = 4
MIN_SHARE = 0.01
MIN_RATIO = 20.0
#: Words over which the weight found is spread; a text is never taken as shorter.
LENGTH_UNIT = 50.0


class _Folding(dict):
    """Character code to its folded letters, several for a ligature, worked out once for each."""

    def __missing__(self, code: int) -> str:
        parts = [c for c in unicodedata.normalize("NFKD", chr(code).lower()) if not unicodedata.combining(c)]
        parts = [LOOKS_LIKE.get(c, c) for c in parts]
        self[code] = letters = "".join(c if c.isalpha() else " " for c in parts)
        return letters


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """The text's folded words, each with one space before it and one after the last."""
    return f" {' '.join((text or '').translate(_FOLDING).split())} "


class Lexicon:
    """Term weights and exception phrases; each worker builds the automaton once."""

    def __init__(self, terms: dict[str, float], exceptions: Iterable[str] = (), cut: float = 1.0):
        self.terms, self.exceptions, self.cut = dict(terms), sorted(exceptions, key=lambda x: (len(x), x)), cut
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def _build(self) -> None:
        weights = dict(self.terms)
        self._automaton = _automaton(weights)
        for phrase in self.exceptions:  # from short to long: each takes back what is still counted inside it
            weights[phrase] = weights.get(phrase, 0.0) - self._found(phrase)
            self._automaton = _automaton(weights)

    def _found(self, text: str) -> float:
        return sum(w for _, w in self._automaton.iter(text)) if len(self._automaton) else 0.0

    def weight(self, text: str | None) -> float:
        """Weight of the terms in a text, normalised by its length."""
        if self._automaton is None:
            self._build()
        clean = folded(text)
        found = self._found(clean)
        return found / math.sqrt(max(1.0, clean.count(" ") / LENGTH_UNIT)) if found > 0 else 0.0

    def score(self, text: str | None) -> float:
        """0 to 1; 0.5 where the normalised weight reaches the learned cut."""
        weight = self.weight(text)
        return weight / (weight + self.cut)


def _automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in weights.items():
        automaton.add_word(term, weight)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def copy_key(text: str) -> int:
    """The smallest checksum of the text's runs of three words, which most near copies share."""
    words = folded(text).split()
    return min(zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2)))


def word_beginnings(text: str | None) -> set[str]:
    """Distinct beginnings of the folded words, marked with a leading space, and whole short words between spaces."""
    words = set(folded(text).split())
    short = {f" {w} " for w in words if len(w) < PREFIX_LETTERS.start}
    return short | {f" {w[:n]}" for w in words for n in PREFIX_LETTERS if n <= len(w)}


def choose_terms(counts: Iterable[tuple[str, int, int]], toxic: int, others: int) -> dict[str, float]:
    """Weights of the terms worth keeping from ``(term, toxic texts, other texts)``.

    Of a family of beginnings, the longest one that covers nearly all of a
    shorter one's toxic texts stands for it, and no term is kept beside its
    own beginning.
    """
    found = {term: (a, math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (others + 1))) for term, a, b in counts}
    longer: dict[str, int] = {}
    for term, (a, _) in found.items():
        longer[term[:-1]] = max(longer.get(term[:-1], 0), a)
    kept: dict[str, float] = {}
    for term in sorted(found, key=lambda x: (len(x), x)):
        a, weight = found[term]
        if a < max(MIN_TEXTS, MIN_SHARE * toxic) or weight < math.log(MIN_RATIO) or longer.get(term, 0) >= 0.95 * a:
            continue
        if not any(term[:n] in kept for n in range(2, len(term))):
            kept[term] = weight
    return kept


def phrases_around(text: str | None, lexicon: Lexicon) -> set[str]:
    """Words that begin with a term, alone and with the word before or after."""
    words = folded(text).split()
    starts = re.compile("|".join(re.escape(t[1:]) for t in lexicon.terms) or r"(?!)")
    found = set()
    for i, word in enumerate(words):
        if starts.match(f"{word} "):
            found.add(f" {word} ")
            found.update(f" {' '.join(words[j : j + 2])} " for j in (i - 1, i) if 0 <= j <= len(words) - 2)
    return found


def _texts_with(sample: DataFrame, items) -> DataFrame:
    """``(item, toxic, others)``: in how many sampled texts of either class each item of ``items(text)`` occurs."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = sorted(items(text))
                columns = [pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["item", "toxic"])

    found = sample.select("text", "toxic").mapInArrow(emit, "item string, toxic int")
    return found.groupBy("item").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("others"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> Lexicon:
    """A lexicon from documents ``(doc_id, text)`` and labels ``(doc_id, toxic)``, ``toxic`` being 1 or 0.

    Learns from at most ``texts_per_class`` whole labelled documents of each
    class, chosen by a hash of the id. Near copies among them count once, else the words of an often copied
    text would pass for signs of its class. Rows with a NULL teach nothing.
    Without toxic texts the lexicon is empty and every score 0.
    """
    rows = labelled_texts(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), texts_per_class)
    rows = rows.select("text", F.col("label").alias("toxic")).dropna()
    key = F.pandas_udf(lambda texts: texts.map(copy_key), "long")
    sample = rows.withColumn("key", key("text"))
    sample = sample.dropDuplicates(["toxic", "key"]).persist()
    try:
        sizes = dict(sample.groupBy("toxic").count().collect())
        toxic, others = sizes.get(1, 0), sizes.get(0, 0)
        counts = _texts_with(sample, word_beginnings).where(F.col("toxic") >= MIN_TEXTS)
        ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("others") + 0.5) / (others + 1))
        terms = choose_terms(map(tuple, counts.where(ratio >= MIN_RATIO).collect()), toxic, others)
        bare = Lexicon(terms)
        near = _texts_with(sample, lambda text: phrases_around(text, bare))
        harmless = near.where((F.col("others") >= 2) & (F.col("others") * (toxic + 1) > F.col("toxic") * (others + 1)))
        lexicon = Lexicon(terms, [r.item for r in harmless.collect()])
        weight = F.pandas_udf(lambda texts: texts.map(lexicon.weight), "double")
        weights = sample.select("toxic", weight("text").alias("w")).collect()
    finally:
        sample.unpersist()
    lexicon.cut = best_cut([r.w for r in weights if r.toxic], [r.w for r in weights if not r.toxic])
    return lexicon


def best_cut(toxic: list[float], others: list[float]) -> float:
    """The weight that best tells the two lists apart, half-way between neighbours and above zero."""
    values = sorted({0.0, *toxic, *others})
    toxic, others = sorted(toxic), sorted(others)
    best, cut, a, b = -1.0, 1.0, 0, 0
    for low, high in zip(values, [*values[1:], 2 * values[-1] + 1.0], strict=True):
        while a < len(toxic) and toxic[a] <= low:
            a += 1
        while b < len(others) and others[b] <= low:
            b += 1
        right = (len(toxic) - a) / max(1, len(toxic)) + b / max(1, len(others))
        if right > best:
            best, cut = right, (low + high) / 2
    return cut


def toxicity_score(text, lexicon: Lexicon):
    """A double column: the score of a text column, 0 for NULL and empty texts."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.score, na_action=None).astype("float64")

    return score(text)
