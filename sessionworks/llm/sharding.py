"""Assigning documents to shards on a consistent-hash ring with bounded loads.

The ring is a circle of cells. Every shard owns many cells (its virtual
nodes); a document starts at the cell its id hashes to and belongs to the next
virtual node clockwise whose shard is not full. The capacities add up to the
number of documents, so shard sizes differ by one row at most, while most
documents stay where the ring alone would put them.

Which documents overflow is decided on counts: documents per cell are counted
in Spark, the ring is filled from that table, whose size is fixed by the
number of cells, and every document then finds its shard from its rank in its
cell. No document is placed one at a time.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionworks.operators.components import checkpointed

VIRTUAL_NODES = 128
CELLS = 1 << 15
#: Parts of a cell that are ranked by separate tasks, so that one often repeated id is no bottleneck.
PARTS = 64


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[tuple[int, int]]:
    """Sorted ``(cell, shard)`` of all virtual nodes; a shard's places do not depend on the number of shards."""
    return sorted((zlib.crc32(f"shard {s} node {v}".encode()) % cells, s) for s in range(shards) for v in range(virtual_nodes))


def fill_ring(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first, last, shard, slot)``: ranks ``first`` to ``last`` of a cell go to a shard, from a slot on.

    ``counts`` has the documents of each cell. A full shard passes what is
    left of a cell on to the next virtual node, so a cell is cut only where a
    shard fills up.
    """
    nodes = ring_nodes(shards, virtual_nodes, cells)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    placed = []
    waiting = [(bisect.bisect_left(nodes, (cell, 0)) % len(nodes), cell, 0, n) for cell, n in sorted(counts.items()) if n]
    while waiting:  # each pass moves what found a full shard to the next node
        passed_on = []
        for node, cell, first, end in waiting:
            shard = nodes[node][1]
            taken = min(end - first, room[shard] - used[shard])
            if taken:
                placed.append((cell, first, first + taken - 1, shard, used[shard]))
                used[shard] += taken
            if first + taken < end:
                passed_on.append(((node + 1) % len(nodes), cell, first + taken, end))
        waiting = passed_on
    return placed


def assign_shards(docs: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16 for its framing, NULL texts
    having none, and ``text_crc32`` the checksum of those bytes. Slots count
    the rows of a shard from 0 without gaps. Shards differ by one row at most,
    so with fewer rows than shards some stay empty. Repeated rows are placed
    as rows of their own, rows without an id by the hash of NULL. Other
    columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(PARTS)).cast("int").alias("part"),
    )
    rows = checkpointed(rows)
    parts = rows.groupBy("cell", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("cell", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    counts = parts.groupBy("cell").agg(F.sum("n").alias("n"))
    plan = fill_ring({r.cell: r.n for r in counts.collect()}, shards, virtual_nodes)
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "cell int, first long, last long, shard int, slot long")
    within = Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("in_part", F.row_number().over(within) - 1)
    ranked = ranked.join(offsets, ["cell", "part"]).withColumn("rank", F.col("in_part") + F.col("offset"))
    found = ranked.join(F.broadcast(plan), "cell").where(F.col("rank").between(F.col("first"), F.col("last")))
    return found.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")
    )
