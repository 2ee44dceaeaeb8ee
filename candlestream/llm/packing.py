"""Packing tokenised documents into fixed-length training sequences by local search.

Documents become pieces of at most one sequence; the pieces are dealt to groups of
bounded size, and every group is packed on its own: best fit first, then swaps between
underfull bins. A swap must raise the sum of squared fills, which drives the free space
into few bins until these run empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
GROUP_PIECES = 20_000
KNOWN_WORDS = 400_000


class WordTokenizer(dict):
    """Token ids of texts, for a lower-casing tokenizer that splits at white space and punctuation.

    A text's ids are those of its space-separated words in turn. This maps the words met
    last to their ids, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if word.isascii() and word.isalpha():  # one unit of the tokenizer, which needs no normalising
            ids = [token.id for token in self.model.tokenize(word.lower())]
        elif stem != word and stem.isalpha():
            return self[stem] + self[word[len(stem):]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """All ids of ``text``, without special tokens."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that tasks share the known words."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the pieces of every document.

    ``docs`` has ``doc_id, text``. A document is its ids followed by id 0; only those
    longer than ``capacity`` are cut, and only the last piece may be shorter. A null or
    empty text is the id 0 alone. ``tokenizer_file`` must be readable on every worker.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = tokenizer.encode(text.as_py() or "") + bytes(4)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row.append(i), piece.append(k), start.append(at // 4), length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has exactly r places left
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(item)
        else:
            room, b = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins


def shrink(placed: np.ndarray, lengths: np.ndarray, capacity: int, patience: int = 40) -> np.ndarray:
    """Local search on a packing: ``placed[i]`` is the bin of item ``i``; returns the new bins.

    The emptiest bin gives one or two of its items to another underfull bin, for nothing
    (a move) or for one smaller item (one-for-one, two-for-one), always by the exchange that
    fills the other bin most. That raises the sum of squared fills, until the bin is empty
    or no exchange is left. The search ends at the smallest possible number of bins, or
    when ``patience`` bins in a row could not be emptied.
    """
    n_bins = int(placed.max()) + 1 if len(placed) else 0
    fill = np.bincount(placed, lengths, n_bins).astype(np.int64)
    loose = np.flatnonzero(fill[placed] < capacity)
    where, size = placed[loose], lengths[loose]
    room = capacity - fill
    live, fewest = n_bins, -(-int(lengths.sum()) // capacity)
    open_bins, stuck = room > 0, 0
    while live > fewest and stuck < patience and open_bins.any():
        giver = int(np.argmax(np.where(open_bins, room, -1)))
        open_bins[giver] = False
        own_room, room[giver] = room[giver], 0
        mine = np.flatnonzero(where == giver).tolist()
        while mine:
            mine.sort(key=lambda i: -size[i])
            largest = mine[:8]
            offers = [(i,) for i in largest] + [(i, j) for k, i in enumerate(largest) for j in largest[k + 1:]]
            best = (0, (), -1, -1)
            free = room[where]
            widest = int(room.max())
            for offer in offers:
                given = int(size[list(offer)].sum())
                if given <= widest and given > best[0]:
                    best = (given, offer, -1, int(np.argmin(np.where(room >= given, room, capacity + 1))))
                gain = given - size
                gain = np.where((gain <= free) & (where != giver), gain, 0)
                at = int(gain.argmax())
                if gain[at] > best[0]:
                    best = (int(gain[at]), offer, at, int(where[at]))
            gained, offer, back, taker = best
            if not gained:
                break
            where[list(offer)] = taker
            mine = [i for i in mine if i not in offer]
            if back >= 0:
                where[back] = giver
                mine.append(back)
            room[taker] -= gained
            own_room += gained
        room[giver] = own_room if mine else 0
        live, stuck = (live, stuck + 1) if mine else (live - 1, 0)
    placed = placed.copy()
    placed[loose] = where
    return placed


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any rows with ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces are dealt evenly to groups of about ``group_pieces``, so no task depends on the
    size of a source or document; each group ends with about one bin that is not full.
    """
    pieces = pieces.checkpoint()  # fixes the row numbers by which pieces are dealt out
    groups = -(-pieces.count() // group_pieces) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        placed = np.empty(len(rows), np.int64)
        for b, items in enumerate(best_fit(lengths, capacity)):
            placed[items] = b
        placed = shrink(placed, lengths, capacity)
        order = np.argsort(placed, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[True], np.diff(placed[order]) > 0])
        begins = ends - lengths[order]
        offset = np.empty(len(rows), np.int64)
        offset[order] = begins - np.maximum.accumulate(np.where(first, begins, 0))
        return rows.assign(sequence_id=(rows.pop("packing_group").to_numpy(np.int64) << 32) + placed, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("packing_group", F.monotonically_increasing_id() % groups)
            .groupBy("packing_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long"))
