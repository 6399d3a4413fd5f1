"""Draws towards a target against the same draw worked out run by run in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sessionworks.llm import resample
from sessionworks.llm.queries import document_draw

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOC = "doc_id long, text string, rank string, weight string, part int"


def buckets_of(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def draw_by_hand(docs, target, percent=5):
    """``(doc_id, n_features, weight, score, rank)`` of every document."""
    found = [(i, t, *buckets_of(t)) for i, t in docs]
    raw, wanted = Counter(b for *_, bs in found for b in bs), Counter(b for t in target for b in buckets_of(t)[1])
    s_all, t_all = sum(raw.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((raw[b] + 1) * (t_all + 10_000)))) for b in raw}
    rows = []
    for i, _, n_words, bs in found:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bs)
        rows.append((n_words, i, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], -1 if r[1] is None else r[1]))
    drawn = able[: percent * len(able) // 100]
    rest = Counter(rows) - Counter(drawn)
    return [(*r[1:], rank) for rank, r in enumerate(drawn, 1)] + [(*r[1:], None) for r in rest.elements()]


@pytest.fixture(scope="module")
def odd_docs():
    """Texts of few and many words, odd characters, NULLs, repeated rows, and one very long text and word."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeXYZ019äß한", k=rng.randint(1, 8))) for _ in range(80)]
    texts = ["".join(w + rng.choice([" ", "\n", ", ", "--", "\t`"]) for w in rng.choices(words, k=rng.randint(1, 90))) for _ in range(200)]
    texts += [None, "", " ,. ", "one", "x" * 3000 + " y " + "z" * 255, " ".join(rng.choices(words, k=60_000))]
    return [*enumerate(texts), (5, texts[5]), (5, texts[5]), (None, texts[6])]


@pytest.mark.parametrize("at_once", [resample.BYTES_AT_ONCE, 1000])
def test_buckets_match_plain_python(odd_docs, monkeypatch, at_once):
    monkeypatch.setattr(resample, "BYTES_AT_ONCE", at_once)
    texts, got, low = pa.array([t for _, t in odd_docs], pa.string()).slice(1), [], 0
    for part in resample._parts(texts):
        found = [[] for _ in range(len(part))]
        for owner, bucket in resample.run_buckets(part):
            for o, b in zip(owner.tolist(), bucket.tolist(), strict=True):
                found[o].append(b)
        got += found
    assert got == [buckets_of(t)[1] for _, t in odd_docs[1:]]


@pytest.mark.parametrize("percent", [5, 40])
def test_draw_matches_plain_python(spark, odd_docs, percent):
    docs = spark.createDataFrame([(i, t, "r", "w", 1) for i, t in odd_docs], DOC)
    target = [t for _, t in odd_docs[10:30]] + [None, "new words here"]
    ranks = resample.drawn_ranks(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    got = sorted((tuple(r) for r in ranks.drop("text_hash").collect()), key=repr)
    assert got == sorted(draw_by_hand(odd_docs, target, percent), key=repr)


def test_drawn_rows_keep_their_columns(spark, odd_docs):
    docs = spark.createDataFrame([(i, t, "r", "w", 1) for i, t in odd_docs[:200]], DOC)
    kept = resample.resampled(docs, docs.limit(5), percent=50)
    assert kept.columns == docs.columns
    want = [r for r in draw_by_hand(odd_docs[:200], [r.text for r in docs.limit(5).collect()], 50) if r[4]]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample.drawn_ranks(none, none).collect() == []
    assert resample.bucket_counts(none).sum() == 0


def test_gains_of_huge_counts_stay_finite():
    assert np.abs(resample.bucket_gains(np.full(10, 10**17), np.full(10, 10**12))).max() < 10**6


def test_query_matches_plain_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = document_draw(spark, d)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    docs = [tuple(r) for r in spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{d}/benchmark.parquet").select("text").collect()]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(draw_by_hand(docs, target), key=repr)
