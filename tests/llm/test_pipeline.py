"""Every stage of the pipeline on the documents of its own: what goes, what stays, and odd rows."""

from __future__ import annotations

import corpus_pipeline
import pytest

DOC = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, tables):
    """The documents with rows that have no text, no id, or stand there twice."""
    real = spark.read.parquet(f"{tables}/documents.parquet")
    text = real.where("doc_id = 1").first().text
    odd = [(9001, None, None, None, None), (9002, "", "en", "x", 0), (None, text, "en", "x", 1), (9003, "12 34", "en", "x", 5), (9003, "12 34", "en", "x", 5)]
    return real.select("doc_id", "text", "lang", "source", real.n_chars.cast("long").alias("n_chars")).union(spark.createDataFrame(odd, DOC)).persist()


def ids(df):
    return [r.doc_id for r in df.collect()]


def test_language_stage(spark, tables, docs):
    kept = corpus_pipeline.known_language(spark, docs, tables)
    assert kept.columns == docs.columns
    left = set(ids(docs)) - set(ids(kept))
    assert {9001, 9002, 9003} <= left and None in ids(kept)


def test_near_duplicate_stage(spark, tables, docs):
    kept = corpus_pipeline.one_of_each_group(spark, docs, tables)
    found = ids(kept)
    assert kept.columns == docs.columns and len(found) == len(set(found)) and None not in found
    again = ids(corpus_pipeline.one_of_each_group(spark, kept, tables))
    assert sorted(again) == sorted(found)


def test_benchmark_stage(spark, tables, docs):
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("text is not null").first().text
    planted = docs.union(spark.createDataFrame([(9010, f"before {item} after", "en", "x", 1)], DOC))
    found = ids(corpus_pipeline.without_benchmark(spark, planted, tables))
    assert 9010 not in found and {9001, 9002, 9003, None} <= set(found) and found.count(9003) == 2


def test_mixing_stage_repeats_nothing(spark, tables, docs):
    kept = corpus_pipeline.mixed_to_targets(spark, docs, tables)
    found = ids(kept)
    once = [i for i in found if i != 9003]
    assert kept.columns == docs.columns and len(once) == len(set(once)) and found.count(9003) in (0, 2)
    toxic = {r.doc_id for r in spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").collect()}
    assert len(toxic & set(found)) <= 0.5 * len(toxic & set(ids(docs)))
    assert len(found) >= 0.5 * docs.count()


def test_shard_stage(spark, tables, docs):
    placed = corpus_pipeline.sharded(spark, docs, tables)
    assert sorted(map(str, ids(placed))) == sorted(map(str, ids(docs)))
