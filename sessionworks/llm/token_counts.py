"""Counting the tokens of a unigram tokenizer without producing them.

A unigram tokenizer cuts each word into the vocabulary pieces with the highest
sum of scores. To count them it is enough to carry, for every position of the
word, the best sum and the number of pieces behind it. An Aho-Corasick
automaton lists the pieces that end at each position. Ties go to the longest
last piece, and an unknown character costs ten less than the lowest score, as
in the tokenizers themselves. Words are counted once per task and remembered.
(The tokenizers add up whole texts in single precision. Where two ways to cut a
word differ by less than its rounding, they may take the other one.)
"""

from __future__ import annotations

import math
import os
import re

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import functions as F

SPACE = "▁"
#: A word with all spaces before it, as some pieces are runs of spaces.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN_PENALTY = 10.0
WORDS_REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64


class UnigramCounter(dict):
    """Word to its number of pieces, worked out when a word is first met.

    ``pieces`` maps vocabulary pieces to scores. An unknown character counts
    once for each of its UTF-8 bytes with ``byte_fallback``; without it, a run
    of unknown characters counts once. ``model`` is the tokenizer's own model
    file, opened; texts are normalised as it says.
    """

    def __init__(
        self, pieces: dict[str, float], byte_fallback: bool = True, model: sentencepiece.SentencePieceProcessor | None = None
    ):
        super().__init__()
        self.pieces, self.byte_fallback, self.model = pieces, byte_fallback, model
        self._automaton = None

    def __reduce__(self):
        return UnigramCounter, (self.pieces, self.byte_fallback, self.model)

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for piece, score in self.pieces.items():
                self._automaton.add_word(piece, (len(piece), score, 1))
            self._automaton.make_automaton()
            self._characters = {p for p in self.pieces if len(p) == 1}
            self._unknown = min(self.pieces.values()) - UNKNOWN_PENALTY
        found = self._automaton.iter(word)  # by end, the longest piece first
        if not self._characters.issuperset(word):
            found = self._with_unknown(word, list(found))
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        unknown = set()  # ends of best paths whose last character is unknown and belongs to a run
        for end, (length, score, pieces) in found:
            start = end + 1 - length
            score += best[start]
            if score > best[end + 1]:
                best[end + 1] = score
                count[end + 1] = count[start] + pieces
                if not pieces:
                    count[end + 1] += start not in unknown
                    unknown.add(end + 1)
                elif unknown:
                    unknown.discard(end + 1)
        return count[-1]

    def _with_unknown(self, word: str, found: list) -> list:
        """The matches, and one for each character that is no piece itself."""
        for end, char in enumerate(word):
            if char not in self._characters:
                size = len(char.encode("utf-8", "surrogatepass")) if self.byte_fallback else 0
                found.append((end, (1, self._unknown, size)))
        return sorted(found, key=lambda match: (match[0], -match[1][0]))

    def count(self, text: str | None) -> int:
        """Tokens of a text; each space begins a new word and belongs to it, and the first word gets one if it has none."""
        if not text:
            return 0
        if self.model is not None:
            return sum(map(self.__getitem__, WORDS.findall(self.model.normalize(text))))
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        return sum(map(self.__getitem__, [SPACE + w for w in words]))


def load_unigram(path: str) -> UnigramCounter:
    """The vocabulary of a SentencePiece model file, read where this is called.

    Texts are normalised as the file says. A BPE model lists its pieces by rank instead of probability. They are then
    scored by Zipf's law, minus the logarithm of the rank, which gives the
    unigram tokenizer with the same pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s <= 0 and s.is_integer() for s in scores):
        scores = [-math.log(2 - s) for s in scores]
    fallback = any(model.is_byte(i) for i in range(model.get_piece_size()))
    return UnigramCounter({model.id_to_piece(i): s for i, s in zip(ids, scores, strict=True)}, fallback, model)


def token_count(text, counter: UnigramCounter):
    """A long column: tokens of a text column, 0 for NULL and empty texts."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
