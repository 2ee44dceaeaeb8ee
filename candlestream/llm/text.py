"""Texts as bytes: vectorised views of Arrow batches used by the tasks of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 1024


def byte_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES,
                chunk_rows: int = CHUNK_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole rows with about ``chunk_bytes`` bytes each.

    Yields ``(first, last, data, starts)``: rows ``first..last-1`` have their UTF-8
    bytes joined in ``data``; row ``first + j`` is ``data[starts[j]:starts[j + 1]]``.
    A null text is empty; a text longer than a chunk is a chunk of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, values = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(at, at[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + chunk_rows, n)
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    upper = (data >= 65) & (data <= 90)
    return data + (upper * np.uint8(32)).astype(np.uint8)


def gram_buckets(data: np.ndarray, starts: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A hash bucket in ``1 .. 2**bits - 1`` for the ``size`` bytes from each position.

    Bucket 0 marks the positions where the text ends before a full gram.
    """
    n = len(data)
    out = np.zeros(n, np.uint32)
    if n < size:
        return out
    mixed = np.full(n - size + 1, size, np.uint32)
    for i in range(size):
        mixed *= np.uint32(0x01000193)
        mixed ^= data[i:n - size + 1 + i]
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    mixed >>= np.uint32(32 - bits)
    out[:n - size + 1] = np.maximum(mixed, 1)
    tail = (starts[1:, None] - np.arange(1, size)[None, :])
    out[tail[tail >= starts[:-1, None]]] = 0
    return out
