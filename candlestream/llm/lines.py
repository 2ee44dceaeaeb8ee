"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Distinct lines are sets of character shingles (runs of bytes). Each line's MinHash minima
form keys of five. Lines that share a key meet: bitmaps of their shingles rule out most pairs
that cannot be similar, the others' Jaccard similarity is computed exactly, and distributed
union-find joins the similar ones. Of every component, the first line in the order of
documents and lines stays. Work on every byte of a line is done on Arrow batches; the rest
are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestream.llm.components import connected_components
from candlestream.llm.shingles import mixed
from candlestream.llm.text import byte_chunks

SHINGLE = 5
MINIMA = 16
# Any two of these sets share two minima at most, so the keys fail nearly independently: of pairs with a similarity
# of 0.8, over 99 % share a key, and of those with 0.4, 15 %.
KEYS = [tuple((i + step) % MINIMA for step in (0, 1, 3, 7, 12)) for i in range(15)]
MARKS = 1 << 26
WORDS, FINE_WORDS = 8, 32
SMALL, LEADERS, BLOCK = 2, 2, 200


_TURN = np.random.default_rng(31).integers(0, 1 << 32, (2, MINIMA), np.uint64).astype(np.uint32) | np.uint32(1)
# A shingle's bytes make a number of 40 bits; three more tell the length of a line shorter than a shingle.
SHINGLE_BITS = np.uint64(8 * SHINGLE + 3)
CHUNK_BYTES = 1 << 19


def _shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingle at every place of joined lines, as a number, and where each line's shingles begin."""
    lengths = np.diff(starts)
    counts = np.maximum(lengths - SHINGLE + 1, 1)
    begins = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) + np.repeat(starts[:-1] - begins, counts)
    padded = np.concatenate([data, np.zeros(SHINGLE, np.uint8)]).astype(np.uint64)
    numbers = np.zeros(len(data) + 1, np.uint64)
    for i in range(SHINGLE):
        numbers |= padded[i:i + len(numbers)] << np.uint64(8 * i)
    numbers = numbers[place]
    short = np.flatnonzero(lengths < SHINGLE)
    size = lengths[short].astype(np.uint64)
    own = (np.uint64(1) << (size * np.uint64(8))) - np.uint64(1)
    numbers[begins[short]] = (numbers[begins[short]] & own) | ((size + np.uint64(1)) << np.uint64(8 * SHINGLE))
    return numbers, begins


def _sets(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The distinct shingles of every line, sorted, with the line's number in the upper bits."""
    numbers, begins = _shingles(data, starts)
    row = np.repeat(np.arange(len(begins), dtype=np.uint64), np.diff(np.append(begins, len(numbers))))
    numbers = np.sort((row << SHINGLE_BITS) | numbers)
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])]


def _minima(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The MinHash minima of every line, two 32-bit values to a number."""
    numbers, begins = _shingles(data, starts)
    short = (mixed(numbers) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((short ^ a) * b, begins) for a, b in _TURN.T], axis=1).view(np.int64)


def _jaccard(x: pa.Array, y: pa.Array) -> np.ndarray:
    """Exact Jaccard similarity of the lines of two columns, pair by pair."""
    x, y = (_sets(*next(byte_chunks(side, 1 << 60, len(side)))[2:]) for side in (x, y))
    both = np.sort(np.concatenate([x, y]))
    shared, n = both[1:][both[1:] == both[:-1]], int(both[-1] >> SHINGLE_BITS) + 1
    sizes, common = (np.bincount((part >> SHINGLE_BITS).astype(np.int64), minlength=n) for part in (both, shared))
    return common / (sizes - common)


def _marked(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``lines`` whose ``key`` may be in ``wanted``, so that few others have to be shuffled.

    Each wanted key sets one of ``MARKS`` bits; the bitmaps are 8 MB at any size of the tables.
    """
    mark = F.pmod("key", F.lit(MARKS))
    maps = (wanted.groupBy(F.bitmap_bucket_number(mark).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")))
    at = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (lines.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(maps), "bucket")
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).drop("bucket", "bits"))


def _may_reach(words: int, similarity: float) -> Column:
    """False only for pairs ``x, y`` that cannot have the ``similarity``.

    A bit that differs stands for at least one shingle of one line alone, and similar lines
    have few of those for their sizes, which ``places`` gives.
    """
    apart = sum(F.bit_count(F.col(f"x.w{i}").bitwiseXOR(F.col(f"y.w{i}"))) for i in range(words))
    return apart <= (F.col("x.places") + F.col("y.places")) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, line`` once for each ``key`` in ``wanted``."""
    wanted = wanted.select("key").distinct()
    return _marked(lines, wanted).groupBy("key").agg(F.first("line").alias("line")).join(wanted, "key")


def _bitmaps(lines: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``key, places, w0, w1, ...`` once for each ``key`` in ``wanted``: the number of distinct shingles, and a bit
    for each of ``64 * words`` hash values that an odd number of them has."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in byte_chunks(batch.column("line"), CHUNK_BYTES):
                found = _sets(data, starts)
                row = (found >> SHINGLE_BITS).astype(np.int64)
                value = (mixed(found & ((np.uint64(1) << SHINGLE_BITS) - np.uint64(1))) % np.uint64(64 * words)).astype(np.int64)
                odd = np.bincount(row * 64 * words + value, minlength=(last - first) * 64 * words) & 1
                bits = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, words)
                yield pa.RecordBatch.from_pydict({"key": batch.column("key").slice(first, last - first),
                                                  "places": pa.array(np.bincount(row, minlength=last - first)),
                                                  **{f"w{i}": pa.array(bits[:, i]) for i in range(words)}})

    marked = _marked(lines.select("key", "line"), wanted.select("key").distinct()).select("key", "line")
    return marked.mapInArrow(mark, "key long, places long, " + ", ".join(f"w{i} long" for i in range(words))).dropDuplicates(["key"])


def _links(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a, b``) of keys whose lines have the ``similarity``."""
    pairs = pairs.distinct().checkpoint()
    texts = _texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("key"))).checkpoint()
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("x")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("line").alias("y")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            ends = np.cumsum(np.add(pc.binary_length(x), pc.binary_length(y), dtype=np.int64))
            at = 0
            while at < len(ends):
                room = CHUNK_BYTES + (ends[at - 1] if at else 0)
                n = max(int(np.searchsorted(ends, room, side="right")) - at, 1)
                alike = _jaccard(x.slice(at, n), y.slice(at, n)) >= similarity
                yield batch.slice(at, n).select(["a", "b"]).filter(pa.array(alike))
                at += n

    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").checkpoint()


def similar_lines(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``node, component`` for the distinct lines that resemble another line.

    ``lines`` has ``key`` (a 64-bit hash of the line) and ``line``. Every two lines with a common
    key are compared, unless they are connected already. Pairs are compared at
    once; in a large one, a few leaders first meet all members, which connects most copies.
    Then members of different components meet in blocks of bounded size, each pair once a group.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in byte_chunks(batch.column("line"), CHUNK_BYTES):
                yield pa.RecordBatch.from_pydict({"key": batch.column("key").slice(first, last - first), **{
                    f"m{i}": pa.array(pair) for i, pair in enumerate(_minima(data, starts).T)}})

    # Minima are shorter than lines, so equal lines are dropped after signing.
    signed = (lines.select("key", "line").mapInArrow(sign, "key long, " + ", ".join(f"m{i} long" for i in range(MINIMA // 2)))
              .dropDuplicates(["key"]))
    minimum = [F.shiftrightunsigned(f"m{i // 2}", 32 * (i % 2)).bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(MINIMA)]
    bands = F.array(*[F.xxhash64(F.lit(k), *[minimum[i] for i in places]) for k, places in enumerate(KEYS)])
    keyed = signed.select("key", F.explode(bands).alias("band")).repartition("band")
    firsts = [F.min(F.when(F.pmod("key", F.lit(LEADERS)) == i, F.col("key"))) for i in range(LEADERS)]
    shared = keyed.groupBy("band").agg(F.count("*").alias("n"), F.array(*firsts).alias("leaders")).filter("n > 1")
    met = (keyed.join(shared, "band")
           .select("band", "key", "n", F.expr(f"n <= {SMALL} or coalesce(array_contains(leaders, key), false)").alias("leads")).checkpoint())
    met = met.join(_bitmaps(lines, met, WORDS), "key").checkpoint()
    first = (met.alias("x").join(met.filter("leads").alias("y"), (F.col("x.band") == F.col("y.band"))
                                 & F.expr("x.key > y.key or (x.key < y.key and not x.leads)") & _may_reach(WORDS, similarity))
             .select(F.greatest("x.key", "y.key").alias("a"), F.least("x.key", "y.key").alias("b")))
    joined = connected_components(_links(first, lines, similarity))

    inside = (met.filter(F.col("n") > SMALL).select("band", "key").join(joined, F.col("key") == F.col("node"), "left").drop("node")
              .withColumn("component", F.coalesce("component", "key")))
    still_open = (inside.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
                  .filter("low != high").select("band", "parts"))
    rest = inside.join(still_open, "band").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")).checkpoint()
    rest = rest.join(_bitmaps(lines, rest, FINE_WORDS), "key").checkpoint()
    # The blocks are small but costly, so they are dealt to a fixed number of tasks.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    x = rest.withColumn("p", F.col("part")).withColumn("q", other).repartition(tasks, "band", "p", "q").alias("x")
    y = rest.withColumn("q", F.col("part")).withColumn("p", other).repartition(tasks, "band", "p", "q").alias("y")
    second = (x.join(y, F.expr("x.band = y.band and x.p = y.p and x.q = y.q and x.key > y.key and x.component != y.component")
                     & _may_reach(FINE_WORDS, similarity))
              .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")))
    new = _links(second, lines, similarity)
    if new.isEmpty():
        return joined
    return connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(new))


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that stay, and ``n_lines, n_removed``.

    ``docs`` has ``doc_id, text`` and any other columns, which are kept; columns named
    ``n_lines`` or ``n_removed`` are replaced. Lines end at line feeds. A line of white space
    only always stays; any other line stays if it is the first of its component by
    ``doc_id`` and line number. A null text stays null with no lines. Rows that repeat a
    ``doc_id`` count as one document: what is removed from one is removed from all.

    Lines are told apart by a 64-bit hash. Only hashes and places are shuffled for all lines;
    line texts travel for those with possible partners, and document texts once at the end.
    """
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .filter(F.col("line").rlike(r"\S")).withColumn("key", F.xxhash64("line")))
    places = lines.select("doc_id", "place", "key").checkpoint()
    similar = similar_lines(lines.select("key", "line"), similarity)
    grouped = (places.join(similar, places["key"] == similar["node"], "left")
               .select("doc_id", "place", F.coalesce("component", "key").alias("component")))
    spot = F.struct("doc_id", "place")
    repeated = (grouped.groupBy("component").agg(F.min(spot).alias("first"), F.count("*").alias("n"))
                .filter("n > 1").select("component", "first"))
    removed = (grouped.join(repeated, "component").filter(spot != F.col("first"))
               .groupBy("doc_id").agg(F.collect_set("place").alias("removed")))
    removed, text = removed.alias("r"), F.col("d.text")
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("r.removed", i))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    return (docs.alias("d").join(removed, F.col("d.doc_id") == F.col("r.doc_id"), "left")
            .select(*[F.col(f"d.`{c}`") for c in others],
                    F.when(F.col("r.removed").isNotNull(), F.array_join(kept, "\n")).otherwise(text).alias("text"),
                    F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("r.removed"), F.lit(0)).alias("n_removed")))
