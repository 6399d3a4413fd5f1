"""Helpers for tests that write tables: a fresh namespace per test."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from sessionworks.session import shared_root


def fresh_namespace(spark: SparkSession, prefix: str = "t") -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{shared_root(spark)}/{name}.db'")
    return name


def multiset(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)
