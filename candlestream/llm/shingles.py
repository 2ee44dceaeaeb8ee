"""Sets of word shingles, as 64-bit hashes computed over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from candlestream.llm.text import byte_chunks, fold_case

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, 0xD6E8FEB86659FD93, np.uint64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run of bytes other than space and 9-13), and the edges of each row's words.

    Row ``j`` of ``starts`` has the words ``edges[j]`` to ``edges[j + 1]``.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    opens[heads] = inside[heads]
    begins = np.flatnonzero(opens)
    edges = np.searchsorted(begins, starts)
    if not len(begins):
        return np.zeros(0, np.uint64), edges
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], begins]), np.diff(np.concatenate([[0], begins, [len(data)]])))
    terms = (data.astype(np.uint64) + np.uint64(1)) * _POWERS[place % len(_POWERS)] * (place // len(_POWERS) + 1).astype(np.uint64)
    terms[~inside] = 0
    return mixed(np.add.reduceat(terms, begins)), edges


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``words`` words, A-Z in lower case.

    A text with fewer words has its whole sequence as one shingle; without words, none.
    """
    for first, last, data, starts in byte_chunks(column):
        hashes, edges = word_hashes(fold_case(data), starts)
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for i in range(words):
            runs = runs * _FACTOR + hashes[i:i + len(runs)]
        runs = mixed(runs)
        for at, end in zip(edges[:-1], edges[1:], strict=True):
            if end - at >= words:
                yield np.unique(runs[at:end - words + 1])
            elif end > at:
                short = np.array([end - at], np.uint64)
                for i in range(at, end):
                    short = short * _FACTOR + hashes[i:i + 1]
                yield mixed(short)
            else:
                yield np.zeros(0, np.uint64)
