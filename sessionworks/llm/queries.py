"""The operators applied to whole tables, with the parameters used in production.

Each function takes a session and the folder with the tables ``documents``,
``benchmark``, ``labels``, ``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworks.llm import (
    decontaminate,
    embedding_dedup,
    infill,
    language_id,
    mixing,
    resample,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
    warc,
)
from sessionworks.session import run_folder
from sessionworks.sources.tables import table_path

SHARDS = 40
#: Share of the mix's tokens that each kind of document should make up.
MIX = {"good": 0.88, "poor": 0.10, "toxic": 0.02}
#: Verdict, host and beginning of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int):
    """The part of the documents, by a checksum of the id, that a row belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document: ``doc_id``, ``n_tokens``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counter = token_counts.load_unigram(os.path.join(folder, VOCABULARY))
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_counts.token_count(docs["text"], counter).alias("n_tokens"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``share``, ``reworded``."""
    found = decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.drop("text_hash")


def document_kinds(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` of labelled documents: toxic, else good or poor by their quality."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", kind.alias("domain"))


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the mix has the wanted shares: ``doc_id``, ``tokens``, a probability per kind, ``rate``."""
    labels = document_kinds(_table(spark, tables_dir, "labels"))
    rates = mixing.mixing_rates(_table(spark, tables_dir, "documents"), labels, MIX)
    shares = [F.get("probabilities", F.lit(i)).alias(f"p_{kind}") for i, kind in enumerate(MIX)]
    return rates.select("doc_id", "tokens", *shares, "rate")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.learn_languages(docs.where(_fold(3) != 1))
    found = language_id.predicted_language(docs["text"], model)
    return docs.select("doc_id", _fold(3).eqNullSafe(1).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then find each through the index and read it back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.
    """
    folder = run_folder(spark, "archives")
    captures = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    index = warc.write_index(captures, folder)
    pages = _table(spark, tables_dir, "pages").select(warc.reversed_host_key(F.col("url")).alias("surt"), "page_id")
    return warc.read_captures(warc.find_captures(pages, index, folder), folder)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document: ``doc_id``, ``fingerprint`` (hexadecimal), ``component_id``."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' row counts differ by one at most."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = _table(spark, tables_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    scored = docs.select(
        "doc_id", _fold(5).eqNullSafe(0).alias("held_out"), toxicity.toxicity_score(docs["text"], lexicon).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth: ``query_id``, ``rank``, ``vec_id``, ``score`` (their cosine)."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with checksums of the training text and of the original restored from it.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256``, ``restored_sha256``.
    """
    rows = infill.infilled(_table(spark, tables_dir, "documents"))
    return rows.withColumn("sums", infill.checksums(F.col("training"))).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "sums.*")


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw of documents that resemble the benchmark: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` (of those drawn)."""
    ranks = resample.drawn_ranks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return ranks.drop("text_hash")
