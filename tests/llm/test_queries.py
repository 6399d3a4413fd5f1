"""The queries over whole tables: their columns, and results worked out again in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
import xxhash

from sessionworks.llm import queries


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def in_fold(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_languages(spark, tables, texts):
    out = queries.document_languages(spark, tables)
    assert out.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = out.collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: in_fold(i, 3, 1) for i in texts}
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity(spark, tables, texts):
    out = queries.document_toxicity(spark, tables)
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = out.collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: in_fold(i, 5, 0) for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def fingerprint_by_hand(text):
    """Bits set in more than half of the hashes of all runs of four words."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, tables, texts):
    out = queries.document_near_duplicates(spark, tables)
    assert out.columns == ["doc_id", "fingerprint", "component_id"]
    codes = {i: fingerprint_by_hand(t) for i, t in texts.items()}
    group = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if group[b] < group[a] and (codes[a] ^ codes[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    assert {tuple(r) for r in out.collect()} == {(i, f"{codes[i]:016x}", group[i]) for i in codes}


def test_archive_records(spark, tables):
    out = queries.page_archive_records(spark, tables)
    assert out.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    pages = sorted((r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{tables}/pages.parquet").collect())
    first, want = {}, set()
    for page, payload in pages:
        digest = hashlib.sha256(payload).hexdigest()
        known = first.setdefault(digest, page) if len(payload) >= 100 else page
        want.add((page, len(payload), digest, "response" if known == page else "revisit", None if known == page else known))
    assert {tuple(r) for r in out.collect()} == want


def test_shards(spark, tables, texts):
    out = queries.document_shards(spark, tables)
    assert out.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = out.collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()
    }
    sizes = [sum(r.shard == s for r in rows) for s in range(40)]
    assert {r.law for r in rows} == {"rows"} and max(sizes) - min(sizes) <= 1
