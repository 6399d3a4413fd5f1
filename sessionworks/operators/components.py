"""Connected components of a link table, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworks.session import shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    Later jobs read the copy, so a lost executor costs no recomputation and
    every reader sees the same rows.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, the component named by its smallest node.

    ``links`` has two columns of comparable, non-null node ids; direction,
    repeats and self-links do not matter, and a node without a link to
    another is not in the result. Every round rewires each node to the
    smallest neighbour known on either side of its links (alternating "large"
    and "small" stars), so the number of rounds grows with the logarithm of
    the longest chain. A round only takes minima per node, which combine
    before the shuffle, and never gathers a node's neighbours in one place.
    """
    a, b = links.columns[:2]
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    pairs = checkpointed(pairs.where("node <> low").distinct())
    seen = _state(pairs)
    while True:
        both = pairs.union(pairs.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("m"))
        least = least.select(F.col("node").alias("low"), F.least("node", "m").alias("m"))
        pairs = pairs.join(least, "low").select("node", F.col("m").alias("low")).distinct()
        least = pairs.groupBy("node").agg(F.min("low").alias("m"))
        rewired = pairs.join(least, "node").select(F.col("low").alias("node"), F.col("m").alias("low"))
        pairs = checkpointed(rewired.where("node <> low").union(least).distinct())
        before, seen = seen, _state(pairs)
        if before == seen:
            return pairs.union(pairs.select("low", "low").distinct()).toDF("node", "component")


def _state(pairs: DataFrame) -> tuple:
    """Row count and two order-free hashes, equal only if the set of pairs is the same."""
    return tuple(
        pairs.agg(
            F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.bit_xor(F.xxhash64("low", "node", F.lit(1)))
        ).first()
    )
