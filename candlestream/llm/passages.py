"""Removing passages that occur more than once in a corpus, by sorting suffixes.

A passage of fixed length has an anchor, the run of ``GRAM`` bytes in it with the least
hash, so equal passages have equal anchors at equal places. Strips of text around equal
anchors are dealt out by ranges of the anchors' hashes, with splitters sampled from the
data, so equal passages never lie on two sides of a border, and each bucket sorts the suffixes that start passages, token by token, going on
with ties only: what stays tied over the whole length occurs more than once. Strips that are
equal as a whole are settled by counting, before any text moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestream.llm.shingles import mixed
from candlestream.llm.text import byte_chunks
from candlestream.llm.vectors import whole_groups

GRAM = 24
TOKEN = 40
BLOCK = 4_000
_FACTOR = 0xD6E8FEB86659FD93
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTES = np.random.default_rng(41).integers(1, 1 << 63, 256, np.uint64)


class RunHashes:
    """Hashes of any runs of bytes in ``data``, each from two sums."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        powers = np.cumprod(np.full(n, _FACTOR, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers)])
        self.back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _INVERSE, np.uint64)]))

    def of(self, begin, end) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.back[begin])


def _strips(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """``(row, anchor's hash, strip's hash, first passage, passages)`` of all strips, as five arrays."""
    n = len(data) - length + 1
    if n < 1:
        return
    hashes = RunHashes(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(slice(0, len(places)), slice(GRAM, len(data) + 1))
    # The least gram hash of every passage, leftmost first, by windows of doubling width.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64) if len(data) < 1 << 32 else None
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(starts, np.arange(n), side="right") - 1
    inside = np.flatnonzero(np.arange(n) + length <= starts[row + 1])
    if not len(inside):
        return
    anchor, row = anchor[inside], row[inside]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(row) != 0)]))
    count = np.diff(np.concatenate([new, [len(inside)]]))
    begin, anchor, row = inside[new], anchor[new], row[new]
    strip = mixed(hashes.of(begin, begin + count + length - 1) + (anchor - begin).astype(np.uint64) * np.uint64(_FACTOR))
    yield row, grams[anchor], strip, begin - starts[row], count


def _buckets(hashes: RunHashes, anchor_at: int, passages: int, kinds: int, length: int) -> np.ndarray:
    """The bucket of each passage of a strip whose anchor ``kinds`` different strips share.

    Passages are parted by their distance from the anchor and, where even single distances
    hold too many, by a hash of their bytes. Equal passages agree in both.
    """
    distances = length - GRAM + 1
    cuts = min(-(-kinds // BLOCK), distances)
    place = np.arange(passages)
    far = (anchor_at - place) * cuts // distances
    splits = -(-kinds // (BLOCK * distances))
    if splits == 1:
        return far
    return far * splits + (hashes.of(place, place + length) % np.uint64(splits)).astype(np.int64)


def _repeated(table: pa.Table, length: int) -> pa.RecordBatch | None:
    """Runs of passages in the strips of ``table`` that occur in two strips or more."""
    column = table.column("strip_text").combine_chunks().cast(pa.large_binary())
    _, offsets, values = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data, at = np.frombuffer(values, np.uint8)[at[0]:at[-1]], at[:-1] - at[0]
    low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
    strip = np.repeat(np.arange(len(at)), high - low)
    passage = np.arange(len(strip)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    hashes = RunHashes(data)
    place = at[strip] + passage
    before_anchor = table.column("anchor_at").to_numpy()[strip] - passage - low[strip]
    tied = mixed(table.column("anchor").to_numpy().view(np.uint64)[strip] + before_anchor.astype(np.uint64) * np.uint64(_FACTOR))
    left = np.arange(len(strip))
    for token in range(0, length, TOKEN):
        begin = place[left] + token
        tied = mixed(tied * np.uint64(_FACTOR) + hashes.of(begin, begin + min(TOKEN, length - token)))
        order = np.argsort(tied)
        same = tied[order][1:] == tied[order][:-1]
        keep = np.sort(order[np.concatenate([same, [False]]) | np.concatenate([[False], same])])
        left, tied = left[keep], tied[keep]
        if not len(left):
            return None
    new = np.concatenate([[True], (np.diff(left) != 1) | (np.diff(strip[left]) != 0)])
    first = left[new]
    last = left[np.concatenate([new[1:], [True]])]
    owner = strip[first]
    return pa.RecordBatch.from_pydict({
        "anchor": table.column("anchor").combine_chunks().take(pa.array(owner)), "strip": table.column("strip").combine_chunks().take(pa.array(owner)),
        "first": pa.array(passage[first] + low[owner], pa.int64()), "last": pa.array(passage[last] + low[owner] + 1, pa.int64())})


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs`` (``doc_id, text``).

    Every byte covered by a ``length``-byte string that also starts elsewhere, in the same
    document or another, is removed; ``kept`` has the remaining bytes. Strings are judged on
    the input, may overlap, and never cross documents; a null text is empty. Rows that are
    equal in id and text are separate documents that repeat each other.

    An anchor that very many different strips share is cut by the passages' distance from it
    and then by their bytes, so its strips spread over as many buckets as they need.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in byte_chunks(batch.column("text")):
                doc = batch.column("doc").to_numpy()[first:last]
                for row, anchor, strip, begin, count in _strips(data, starts, length):
                    yield pa.RecordBatch.from_pydict({
                        "doc": doc[row], "anchor": anchor.view(np.int64), "strip": strip.view(np.int64),
                        "begin": pa.array(begin, pa.int32()), "passages": pa.array(count, pa.int32())})

    strips = docs.filter(F.octet_length("text") >= length).select("doc", "text").mapInArrow(
        cut, "doc long, anchor long, strip long, begin int, passages int")
    classes = strips.groupBy("anchor", "strip").agg(
        F.count("*").alias("copies"), F.first("doc").alias("doc"), F.first("begin").alias("begin"),
        F.first("passages").alias("passages"))
    shared = classes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n")).filter("n > 1")
    classes = classes.join(shared.drop("n"), "anchor").checkpoint()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("anchor", "strip", "bucket", "low", "high", "anchor_at", "strip_text")}
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                data = text.as_py().encode()
                for w in wanted:
                    own = np.frombuffer(data[w["begin"]:w["begin"] + w["passages"] + length - 1], np.uint8)
                    hashes = RunHashes(own)
                    grams = hashes.of(slice(0, len(own) - GRAM + 1), slice(GRAM, len(own) + 1)).view(np.int64)
                    anchor_at = int(np.flatnonzero(grams == w["anchor"])[0])
                    far = _buckets(hashes, anchor_at, w["passages"], w["kinds"], length)
                    edges = np.flatnonzero(np.concatenate([[True], np.diff(far) != 0, [True]])).tolist()
                    for low, high in zip(edges[:-1], edges[1:], strict=True):
                        for name, value in (("anchor", w["anchor"]), ("strip", w["strip"]), ("bucket", int(far[low])),
                                            ("low", low), ("high", high), ("anchor_at", anchor_at),
                                            ("strip_text", own[low:high + length - 1].tobytes())):
                            out[name].append(value)
            yield pa.RecordBatch.from_pydict(out)

    wanted = (classes.filter("kinds > 1").groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "strip", "begin", "passages", "kinds")).alias("wanted")))
    texts = docs.select("doc", "text").join(wanted, "doc").dropDuplicates(["doc"])
    buckets = (texts.select("text", "wanted").mapInArrow(
        read, "anchor long, strip long, bucket long, low long, high long, anchor_at long, strip_text binary")
        .withColumn("bucket", F.xxhash64("anchor", "bucket")).repartitionByRange("bucket").sortWithinPartitions("bucket"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "bucket"):
            if found := _repeated(table, length):
                yield found

    partial = buckets.mapInArrow(sort, "anchor long, strip long, first long, last long")
    whole = classes.filter("copies > 1").select("anchor", "strip", F.lit(0).cast("long").alias("first"),
                                                F.col("passages").cast("long").alias("last"))
    single = classes.filter("copies = 1").select("anchor", "strip")
    runs = whole.unionByName(partial.join(single, ["anchor", "strip"], "left_semi")).checkpoint()
    spans = (strips.select("doc", "anchor", "strip", "begin").join(runs, ["anchor", "strip"])
             .select("doc", (F.col("begin") + F.col("first")).alias("from"), (F.col("begin") + F.col("last") + length - 1).alias("to"))
             .groupBy("doc").agg(F.collect_set(F.struct("from", "to")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
            for text, spans_of in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data, kept, done, n_spans = text.as_py().encode(), [], 0, 0
                end = -1
                for span in sorted(spans_of or [], key=lambda s: s["from"]):
                    if span["from"] > end:
                        n_spans += 1
                        kept.append(data[done:span["from"]])
                    done = end = max(end, span["to"])
                kept = b"".join([*kept, data[done:]])
                for name, value in zip(out, (len(data), len(data) - len(kept), n_spans,
                                             hashlib.sha256(kept).hexdigest(), kept), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
