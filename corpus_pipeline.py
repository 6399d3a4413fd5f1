"""From raw documents to training shards, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``: it works on all the
documents that the one before kept and returns those it keeps, with the same
columns; the last returns their places in the shards. ``tables_dir`` holds the
tables that a stage needs besides the documents. ``run`` applies the stages to
the table ``documents``, writing each one's result before the next reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworks.llm import decontaminate, language_id, mixing, sharding, simhash
from sessionworks.llm.queries import MIX, SHARDS, document_kinds
from sessionworks.session import run_folder
from sessionworks.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages learned; NULL texts and texts without a letter go."""
    model = language_id.learn_languages(docs)
    found = language_id.predicted_language(docs["text"], model)["lang_pred"]
    return docs.where(found != language_id.UNDETERMINED)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontaminate.without_items(docs, benchmark)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that each kind has its share of the tokens; none is used twice, and toxic ones rarely at all."""
    labels = document_kinds(spark.read.parquet(table_path(tables_dir, "labels")))
    return mixing.mixed(docs, mixing.mixing_rates(docs, labels, MIX, max_rate=1.0))


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.assign_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixing", mixed_to_targets),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document that passes all stages; each stage's result stays below the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
