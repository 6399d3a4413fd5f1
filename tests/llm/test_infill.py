"""Fill-in-the-middle texts against the same texts cut with plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sessionworks.llm import infill
from sessionworks.llm.queries import document_infills


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def infilled_by_hand(doc_id, text):
    """``(n, form, prefix_chars, middle_chars, training text)`` of a document."""
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def odd_docs():
    """Texts with characters of every UTF-8 length, pieces of markers, markers, very long ones, repeats and NULLs."""
    rng = random.Random(8)
    texts = ["".join(rng.choices("abc \n<PSM>äß한글𝄞é", k=rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", "a", "<", "a <P> b", "<M>", "x<S", "word " * 50_000, "𝄞" * 131_072]
    return [*enumerate(texts), (3, texts[3]), (None, "no id"), (None, None)]


def test_texts_match_plain_python(spark, odd_docs):
    docs = spark.createDataFrame([(i, t, "n", "f") for i, t in odd_docs], "doc_id long, text string, n string, form string")
    rows = infill.infilled(docs)
    training = F.col("training")
    rows = rows.select("*", infill.joined(training).alias("text"), infill.checksums(training).alias("sums"))
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text, r.sums.output_sha256, r.sums.restored_sha256) for r in rows.collect()]
    want = []
    for i, t in odd_docs:
        made = infilled_by_hand(i, t)
        want.append((i, *made, sha(made[-1]), sha(t or "")))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_frames_away_from_the_cuts_are_moved_unopened():
    text = "".join(chr(97 + i % 26) for i in range(100))
    pack = infill.zstandard.ZstdCompressor().compress
    frames, ends = [pack(text[i : i + 10].encode()) for i in range(0, 100, 10)], list(range(10, 101, 10))
    moved = infill.reordered_frames(frames, ends, "psm", 25, 60)
    assert sum(f in moved for f in frames) == 9
    assert infill.checksum(moved) == sha(f"<P>{text[:25]}<S>{text[60:]}<M>{text[25:60]}")
    assert infill.checksum(infill.original_order(moved, "psm")) == sha(text)


def test_query_restores_every_document(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = document_infills(spark, d)
    assert out.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in out.collect()}
    for doc_id, text in texts:
        *shape, made = infilled_by_hand(doc_id, text)
        assert got[doc_id] == (*shape, sha(made), sha(text or ""))
