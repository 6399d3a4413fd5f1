"""Language of a text by cross-parsing: how few known phrases is it made of?

For each language a suffix automaton holds the words of labelled texts. A text
is parsed against it greedily: a phrase is the longest match from where the
last one ended. Text in the language falls into few long phrases, other text
into many short ones. Costs are normalised to bits: a phrase costs the
logarithm of the number of letters learned, so languages with more learned
text have no advantage. The language with the lowest cost wins.

Phrases end at the borders of words, so the phrases of a word are counted once
per task and remembered.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.llm.labelled import bounded_sample

UNDETERMINED = "und"
#: A letter with what follows of letters and the marks that belong to them.
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
#: Bound of the learned sample: texts read per language, each of them whole.
TEXTS_PER_LANGUAGE = 400
#: A learned word must occur in this many of the texts, which leaves out quotations; if none does, all words count.
MIN_TEXTS = 2
WORDS_REMEMBERED = 300_000
LONGEST_REMEMBERED = 64


class SuffixAutomaton:
    """The smallest automaton that accepts every substring of the given words."""

    def __init__(self, words: Sequence[str]):
        self.steps: list[dict[str, int]] = [{}]
        self._link, self._length = [-1], [0]
        for word in words:
            last = 0
            for char in word:
                last = self._extend(last, char)

    def _extend(self, last: int, char: str) -> int:
        steps, link, length = self.steps, self._link, self._length
        known = steps[last].get(char)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            state = self._state({}, length[last] + 1)
            at = last
            while at >= 0 and char not in steps[at]:
                steps[at][char] = state
                at = link[at]
            if at < 0:
                link[state] = 0
                return state
        else:
            state, at = None, last
        target = steps[at][char]
        if length[target] != length[at] + 1:
            copy = self._state(dict(steps[target]), length[at] + 1)
            link[copy], link[target] = link[target], copy
            while at >= 0 and steps[at].get(char) == target:
                steps[at][char] = copy
                at = link[at]
            target = copy
        if state is None:
            return target
        link[state] = target
        return state

    def _state(self, steps: dict[str, int], length: int) -> int:
        self.steps.append(steps)
        self._link.append(0)
        self._length.append(length)
        return len(self.steps) - 1

    def phrases(self, word: str) -> int:
        """Phrases of a greedy parse by longest matches; an unknown character is a phrase."""
        steps = self.steps
        count, state = 1, 0
        for char in word:
            after = steps[state].get(char)
            if after is None:
                count += state > 0
                after = steps[0].get(char)
                if after is None:
                    count += 1
                    after = 0
            state = after
        return count - (state == 0)


class PhraseCounts(dict):
    """Word to its phrase counts in all languages, packed into one integer so that counts add up at once."""

    BITS = 48

    def __init__(self, automata: Sequence[SuffixAutomaton]):
        super().__init__()
        self._automata = automata

    def __missing__(self, word: str) -> int:
        marked = f" {word} "
        packed = sum(a.phrases(marked) << i * self.BITS for i, a in enumerate(self._automata))
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = packed
        return packed

    def totals(self, words: Sequence[str]) -> list[int]:
        packed = sum(map(self.__getitem__, words))
        return [packed >> i * self.BITS & (1 << self.BITS) - 1 for i in range(len(self._automata))]


class LanguageModel:
    """Word lists of the learned languages; each worker builds their automata once, when it first needs them."""

    def __init__(self, words: dict[str, list[str]]):
        self.words = {k: words[k] for k in sorted(words)}
        self._counts: PhraseCounts | None = None

    def __getstate__(self) -> dict:
        return {"words": self.words, "_counts": None}

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the likelihood; ``und`` and 0 for a text without letters."""
        words = WORDS.findall(text.lower()) if text else []
        if not words or not self.words:
            return UNDETERMINED, 0.0
        if self._counts is None:
            self._counts = PhraseCounts([SuffixAutomaton(x) for x in self.words.values()])
            self._bits = [math.log2(2 + sum(map(len, x))) for x in self.words.values()]
        costs = [n * bits for n, bits in zip(self._counts.totals(words), self._bits, strict=True)]
        least = min(costs)
        share = 1 / sum(2 ** max(least - c, -1000.0) for c in costs)
        return list(self.words)[costs.index(least)], share


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model of ``(text, lang)`` rows.

    Learns from at most ``texts_per_language`` whole texts of each language,
    chosen by a hash of the text. Rows with NULL in either column teach nothing; without any other
    row the model answers ``und`` to every text.
    """
    rows = labelled.select("lang", F.xxhash64("text").alias("text_hash"), "text").dropna()
    chosen = bounded_sample(rows.select("lang", "text_hash"), texts_per_language)
    sample = rows.join(chosen, ["lang", "text_hash"]).dropDuplicates(["lang", "text_hash"])
    seen: dict[str, Counter[str]] = {}
    for row in sample.select("lang", "text").toLocalIterator():
        seen.setdefault(row.lang, Counter()).update(set(WORDS.findall(row.text.lower())))
    words = {}
    for lang, counts in seen.items():
        shared = [w for w, n in counts.items() if n >= MIN_TEXTS]
        words[lang] = sorted(f" {w} " for w in shared or counts)
    return LanguageModel({lang: found for lang, found in words.items() if found})


def predicted_language(text, model: LanguageModel):
    """A struct column ``(lang_pred, score)`` for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
