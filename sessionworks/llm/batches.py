"""Sorted Arrow batches cut at group borders, for operators that work through many small groups per task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches cut anew so that no group of equal ``keys`` is spread over two tables."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = group_starts(batch, keys)
        same = waiting and all(waiting[-1][k][-1].equals(batch[k][0]) for k in keys)
        if same and len(starts) == 1:
            waiting.append(batch)
            continue
        cut = int(starts[-1])
        done = [*waiting, batch.slice(0, cut)] if cut else waiting
        if done:
            yield pa.Table.from_batches(done)
        waiting = [batch.slice(cut)]
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_starts(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Positions at which a new group of equal, non-null integer ``keys`` begins."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = np.asarray(table[key])
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
