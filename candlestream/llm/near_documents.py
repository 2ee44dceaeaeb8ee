"""Near-duplicate documents by SetSketch registers over word shingles.

A document's shingles are hashed to exponential variables; each register keeps the
exponent of their minimum on a fine logarithmic scale. Equal registers are likelier the more
two sets overlap, so runs of registers serve as keys under which similar documents meet.
There, the likelihood of all registers, given the sets' sizes, decides whether a pair may
reach the wanted similarity; groups joined by such pairs are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestream.llm.components import connected_components
from candlestream.llm.shingles import mixed, shingle_sets
from candlestream.llm.vectors import whole_groups

BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
BASE, RATE, LEVELS = 1.001, 20.0, (1 << 16) - 2
BLOCK = 1_000
BLOCK_SHINGLES = 1_000_000
_TURN = np.random.default_rng(29).integers(0, 1 << 32, (2, REGISTERS), np.uint64).astype(np.uint32) | np.uint32(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a non-empty set of 64-bit hashes."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        low = np.minimum(low, ((short[at:at + 4096, None] ^ _TURN[0]) * _TURN[1]).min(axis=0))
    # The smallest uniform value gives the smallest exponential one; its truncated exponent is the register.
    least = -np.log1p(-(low + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, LEVELS + 1).astype("<u2")


def may_reach(sketches: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of sets have their most likely Jaccard similarity at ``similarity`` or above.

    With sizes known, each register is larger in one set, larger in the other or equal with
    probabilities that depend on the similarity alone; the likelihood has one peak, so the
    sign of its slope tells on which side the peak lies.
    """
    n = len(sketches)
    above = np.zeros((n, n), np.int16)
    for column in sketches.T:
        above += column[:, None] > column[None, :]
    u = sizes[:, None] / (sizes[:, None] + sizes[None, :])
    v, step = 1 - u, (BASE - 1) / BASE
    x, y = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    p, q = (-np.log1p(-z * step) / np.log(BASE) for z in (x, y))
    dp, dq = (step / np.log(BASE) / (1 - z * step) for z in (x, y))
    equal = REGISTERS - above - above.T
    slope = equal * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-9) - above * v * dp / p - above.T * u * dq / q
    return slope >= 0


def _local_components(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable from each id by the links of a small group."""
    component = ids.copy()
    while True:
        lowest = np.minimum(component, np.where(near, component[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lowest == component).all():
            return component
        component = lowest


def _reaches(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have ``100 * intersection >= percent * union``, exactly."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts > 1  # a shingle of one set only is in no intersection
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[part], column[part] - at] = 1
        both += held @ held.T
    both = both.astype(np.int64)
    near = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(near, False)
    return near


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, same, sketch``; ``same`` is equal for equal sets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, same, found = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                n.append(len(s))
                same.append(np.array([s.sum(), mixed(s).sum()], np.uint64).tobytes() if len(s) else None)
                found.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(n, pa.int64()),
                                              "same": pa.array(same, pa.binary()), "sketch": pa.array(found, pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, same binary, sketch binary")


def _possible_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Sparse links ``a, b`` that join all classes with a shared key and a likely similarity."""
    # Only ids travel by key; sketches join the few rows whose key another document has.
    keyed = classes.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("sketch", i * 2 * ROWS + 1, 2 * ROWS))))
    keyed = keyed.select("doc_id", F.xxhash64("pos", "col").alias("key")).repartition("key")
    shared = (keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).filter("n > 1")
              .select("key", "least", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    met = (keyed.join(shared, "key").withColumn("part", F.xxhash64("key", F.pmod(F.xxhash64("doc_id"), "parts")))
           .join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id")
           .repartition(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part").sortWithinPartitions("part"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, "part"):
            ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), "<u2").reshape(-1, REGISTERS)
            least, parts = table.column("least").to_numpy(), table.column("parts").to_numpy()
            a, b = [], []
            for at, end in zip(edges[:-1], edges[1:], strict=True):
                own = slice(at, end)
                if end - at > 1:
                    a.append(ids[own])
                    b.append(_local_components(may_reach(sketches[own], sizes[own], similarity), ids[own]))
                if parts[at] > 1:  # parts of one large group stay joined; the full comparison sorts them out
                    a.append(ids[own])
                    b.append(least[own])
            if a:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    return met.mapInArrow(likely, "a long, b long")


def _compare(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links within blocks: ``members`` has ``block, doc_id, text``; gives sparse links ``a, b``."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, "block"):
            for at, end in zip(edges[:-1], edges[1:], strict=True):
                ids = table.column("doc_id").slice(at, end - at).to_numpy()
                ids, first = np.unique(ids, return_index=True)
                if len(ids) > 1:
                    texts = table.column("text").slice(at, end - at).combine_chunks()
                    sets = list(shingle_sets(texts.take(pa.array(first)), words))
                    yield pa.RecordBatch.from_pydict({"a": ids, "b": _local_components(_reaches(sets, percent), ids)})

    return (members.select("block", "doc_id", "text").repartition("block").sortWithinPartitions("block")
            .mapInArrow(exact, "a long, b long").filter("a != b"))


def near_duplicate_documents(docs: DataFrame, words: int = 5, percent: int = 80, margin: float = 0.2) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if ``100 * intersection >= percent * union`` for their sets of distinct
    ``words``-word shingles; a shorter text is one shingle, and a text without words (or null)
    links with nothing. ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept``
    marks it. Ids are whole numbers; rows that repeat an id count as one document, by the first
    text met. ``margin`` is how far below the threshold the estimated similarity may lie.

    Equal sets are compared once. A group of possible duplicates is compared in blocks of bounded
    size: each block holds a common first part and one other part, which joins nearly all members
    of a true group; only what stays apart from the group's main component then meets every part.
    """
    sketches = _sketch(docs, words).checkpoint()
    classes = (sketches.filter("n_shingles > 0").groupBy("n_shingles", "same")
               .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")))
    possible = connected_components(_possible_links(classes, percent / 100 - margin))
    clusters = possible.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    parts = clusters.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    members = (clusters.join(parts, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "parts",
        F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")).dropDuplicates(["doc_id"]).checkpoint())
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    everywhere = F.explode(F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part")))
    first = (members.withColumn("at", everywhere).join(texts, "doc_id")
             .withColumn("block", F.xxhash64("cluster", "at")))
    links = _compare(first, words, percent).checkpoint()
    large = members.filter("parts > 1")
    if not large.isEmpty():
        joined = (large.join(connected_components(links), F.col("doc_id") == F.col("node"), "left")
                  .withColumn("component", F.coalesce("component", "doc_id")))
        main = (joined.groupBy("cluster", "component").count()
                .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
        apart = (joined.join(main, "cluster").filter("component != main")
                 .select("doc_id", "cluster", "parts").checkpoint())
        sides = apart.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("sides"))
        left = (apart.join(sides, "cluster").withColumn("side", F.pmod(F.xxhash64("doc_id", F.lit(1)), "sides").cast("int"))
                .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("doc_id", "cluster", "side", "at"))
        right = (large.join(sides, "cluster").withColumn("side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
                 .select("doc_id", "cluster", "side", F.col("part").alias("at")))
        second = left.unionByName(right).join(texts, "doc_id").withColumn("block", F.xxhash64("cluster", "side", "at"))
        links = links.unionByName(_compare(second, words, percent))
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    whole = classes.join(found, "doc_id", "left").select(
        "n_shingles", "same", F.coalesce("component", "doc_id").alias("component_id"))
    return (sketches.join(whole, ["n_shingles", "same"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
