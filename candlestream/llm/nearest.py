"""Approximate nearest neighbours by multi-index hashing.

Vectors are turned by a learned rotation and cut to one bit a dimension. Codes are split
into substrings and every substring is indexed. Codes that differ in at most ``radius`` bits
must come close in one substring at least, so looking up all near values of each substring
finds every code within the radius; their vectors are then ranked by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.llm.vectors import usable_vectors

SHARD_ROWS = 20_000
BLOCK_QUERIES = 4_096


@dataclass(frozen=True)
class BinaryCode:
    """``bits = (vector - centre) @ turn > 0``, and the Hamming radius searched."""

    centre: np.ndarray
    turn: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One byte per substring of eight bits."""
        return np.packbits((vectors - self.centre) @ self.turn > 0, axis=1)


def fit_code(sample: np.ndarray, k: int, coverage: float = 0.98, rounds: int = 30, seed: int = 3) -> BinaryCode:
    """Learn the rotation that loses least when it cuts to bits, and a radius that holds
    ``coverage`` of the true ``k`` nearest neighbours within the sample. Neighbours in a
    larger table are nearer, so they are held at least as well.
    """
    centre = sample.mean(axis=0)
    moved = sample - centre
    _, _, axes = np.linalg.svd(moved, full_matrices=False) if len(sample) >= sample.shape[1] else (0, 0, np.eye(sample.shape[1]))
    projected = moved @ axes.T
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(axes), len(axes))))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    code = BinaryCode(centre, axes.T @ turn, 0)
    codes = code.codes(sample)
    some = np.arange(min(len(sample), 500))
    far = (sample ** 2).sum(axis=1)[None, :] - 2 * sample[some] @ sample.T
    far[some, some] = np.inf
    near = np.argsort(far, axis=1)[:, :min(k, len(sample) - 1)]
    apart = np.bitwise_count(codes[some][:, None, :] ^ codes[near]).sum(axis=2)
    return BinaryCode(centre, code.turn, int(np.quantile(apart, coverage, method="higher")) if apart.size else 8 * codes.shape[1])


class SubstringIndex:
    """The rows of a shard by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.begins = [np.concatenate([[0], np.cumsum(np.bincount(column, minlength=256))]) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        n = len(code)
        seen = np.zeros(len(self.codes), bool)
        values = np.arange(256, dtype=np.uint8)
        for s in range(n):
            # If every substring s differed in more than (radius - s) // n bits, the sum would exceed the radius.
            for value in np.flatnonzero(np.bitwise_count(values ^ code[s]) <= (radius - s) // n):
                seen[self.order[s][self.begins[s][value]:self.begins[s][value + 1]]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, sample_rows: int = 5_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for every query.

    ``vectors`` has ``vec_id, embedding``; the rows for which ``is_query`` holds are queries,
    all others with another ``vec_id`` are candidates. ``score`` is the Euclidean distance in
    double precision; ties fall to the smaller ``vec_id``. Rows that cannot be compared (see
    ``usable_vectors``; null ids) take no part. Rows that repeat a ``vec_id`` are one vector, that of
    the largest embedding, and a query if one of them is. Where fewer than ``k`` rows lie within the radius, it grows.

    The code is learned from ``sample_rows`` rows; every row is indexed, in shards of about
    ``SHARD_ROWS`` that each answer blocks of ``BLOCK_QUERIES`` queries with their ``k`` best.
    """
    rows, length = usable_vectors(vectors.filter("vec_id is not null").groupBy("vec_id").agg(
        F.max("embedding").alias("embedding"), F.max(F.coalesce(is_query, F.lit(False))).alias("asks")))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asks")).first()
    shards, blocks = -(-size["rows"] // SHARD_ROWS) or 1, -(-size["asks"] // BLOCK_QUERIES) or 1
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(sample_rows).select("embedding").toPandas()
    code = fit_code(np.stack(sample["embedding"]).astype(float), k) if len(sample) else None
    sent = vectors.sparkSession.sparkContext.broadcast(code)
    place = F.xxhash64("vec_id", F.lit(2))
    queries = (rows.filter("asks").withColumn("block", F.pmod(place, F.lit(blocks)))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    indexed = (rows.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, points = held["vec_id"].to_numpy(), np.stack(held["embedding"]).astype(np.float64)
        index, most = SubstringIndex(sent.value.codes(points)), 8 * (-(-length // 8))
        wanted = np.stack(asked["embedding"]).astype(np.float64)
        found = []
        for query_id, point, bits in zip(asked["vec_id"], wanted, sent.value.codes(wanted), strict=True):
            radius = sent.value.radius
            while True:
                near = index.within(bits, radius)
                near = near[ids[near] != query_id]
                if len(near) >= k or radius >= most:
                    break
                radius = min(2 * radius + 1, most)
            score = np.sqrt(((points[near] - point) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found)

    kind = rows.schema["vec_id"].dataType.simpleString()
    best = (queries.groupBy("block", "shard").cogroup(indexed.groupBy("block", "shard"))
            .applyInPandas(search, f"query_id {kind}, vec_id {kind}, score double"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
