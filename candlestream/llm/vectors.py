"""Which rows of a vector table take part in vector operations, and streams of whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """Rows of ``table`` whose ``embedding`` can be compared, and the vectors' length.

    Vectors that are null, zero, or hold null or non-finite components take no part; nor do
    those whose length differs from the table's commonest length. Without any, the length is 0.
    """
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = table.filter(v.isNotNull() & F.coalesce(sound, F.lit(False)))
    common = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0
    return rows.filter(F.size(v) == length), length


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole groups of equal ``key``, with the groups' edges.

    The batches must be sorted by the integer column ``key``. Group ``i`` of a table is
    its rows ``edges[i]`` to ``edges[i + 1]``.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if held and (cut or keys[0] != held[-1].column(key)[0].as_py()):
            yield _edges(pa.Table.from_batches([*held, batch.slice(0, cut)]), key)
            held = []
        elif cut:
            yield _edges(pa.Table.from_batches([batch.slice(0, cut)]), key)
        held.append(batch.slice(cut))
    if held:
        yield _edges(pa.Table.from_batches(held), key)


def _edges(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
