"""k-means of integer vectors, with exact nearest centroids by Walsh-Hadamard coefficients.

The transform keeps squared distances, times the number of components, and gathers most of a
difference in few coefficients. So a vector is compared with all centroids by the coarse
coefficients first, and the finer ones are only worked out for centroids that may still be
nearest. All numbers are integers: results don't depend on the order of any sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 64
SCALE = 1024
# Squared distances between components up to this bound, summed over all coefficients, fit in 64 bits.
BOUND = 1 << 14
# Coefficients are taken in these steps: the first few, then ever more of the finer ones.
STEPS = [(0, 4), (4, 16), (16, SIZE)]
ROWS = 4096


def _walsh() -> np.ndarray:
    """The Walsh functions as rows of 1 and -1, those with few changes of sign first. The matrix is symmetric."""
    rows = np.ones((1, 1))
    while len(rows) < SIZE:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(axis=1))]


WALSH = _walsh()


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of each row, coarse ones first; exact, as no sum of doubles here exceeds 2**53."""
    return (vectors.astype(np.float64).reshape(-1, SIZE) @ WALSH).astype(np.int64)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one of ties) and the squared distance, times ``SIZE``.

    Both arguments hold Walsh-Hadamard coefficients. After the coarse ones, the most promising centroid
    is measured in full; a centroid is out once its sum so far is larger than that.
    """
    everyone = np.arange(len(vectors))
    (first, last), finer = STEPS[0], STEPS[1:]
    sums = ((vectors[:, None, first:last] - centroids[None, :, first:last]) ** 2).sum(axis=2)
    guess = sums.argmin(axis=1)
    bound = sums[everyone, guess] + ((vectors[:, last:] - centroids[guess, last:]) ** 2).sum(axis=1)
    for first, last in finer:
        for k, centroid in enumerate(centroids):
            open_rows = np.flatnonzero(sums[:, k] <= bound)
            sums[open_rows, k] += ((vectors[open_rows, first:last] - centroid[first:last]) ** 2).sum(axis=1)
    # Sums of centroids that are out stay above the bound, so the least sum is a full distance.
    return sums.argmin(axis=1), sums.min(axis=1)


def _coefficients(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their matrices of coefficients."""
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, SIZE)


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, vectors in _coefficients(batch):
            flat = pa.array(hadamard(vectors).astype(np.int32).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, SIZE), pa.int32()), flat)
            yield pa.record_batch([part.column("vec_id"), lists], names=["vec_id", "vector"])


def _cluster_sums(table: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For each cluster that has vectors, their number and the sum of each coefficient. Tasks add up their own rows first."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), SIZE), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, vectors in _coefficients(batch):
                cluster, _ = nearest_centroids(vectors, centroids)
                np.add.at(sums, cluster, vectors)
                counts += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.divmod(np.arange(sums.size), SIZE)
        yield pa.record_batch([cluster, place, counts[cluster], sums.ravel()], names=["cluster", "place", "n", "total"])

    exact = "decimal(38,0)"
    rows = (table.mapInArrow(add_up, "cluster long, place long, n long, total long").groupBy("cluster", "place")
            .agg(F.sum(F.col("n").cast(exact)).alias("n"), F.sum(F.col("total").cast(exact)).alias("total"))
            .filter("n > 0").orderBy("cluster", "place").collect())
    return {int(r["cluster"]): (int(r["n"]), [int(x["total"]) for x in rows[i:i + SIZE]]) for i, r in enumerate(rows) if r["place"] == 0}


def _means(sums: dict[int, tuple[int, list[int]]], centroids: np.ndarray) -> np.ndarray:
    """The centroids as vectors, each moved to the rounded-down mean of its cluster."""
    moved = centroids.copy()
    for cluster, (n, totals) in sums.items():
        # A second transform undoes the first; Python's integers hold sums over any number of vectors.
        vector_sums = [sum(int(sign) * total for sign, total in zip(signs, totals, strict=True)) // SIZE for signs in WALSH]
        moved[cluster] = [s // n for s in vector_sums]
    return moved


def cluster_vectors(table: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector that takes part.

    ``table`` has ``vec_id`` and ``embedding``; other columns play no part. Vectors take part that have 64
    components, none null or non-finite, and none of 16,384 or more in size, whose squared distances
    64 bits might not hold. A component ``x`` becomes ``floor(1024 * x)``. The first centroids are the
    vectors with the smallest SHA-256 of ``seed:vec_id``. Each round assigns all vectors to their nearest
    centroids, the smaller number winning ties, and moves every centroid that has vectors to their mean,
    rounded down. Repeated rows count each time. With fewer vectors than ``clusters`` there are as many
    centroids as vectors, and without any there are no rows.

    ``distance`` is the squared distance to the final centroid, ``cluster_inertia`` and ``inertia`` its sums
    over the cluster and over all, and ``centroid_sha256`` that of the centroid's components joined by commas.
    """
    v = F.col("embedding")
    sound = (F.size(v) == SIZE) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < BOUND))
    whole = table.filter(F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = whole.orderBy(draw.asc_nulls_last(), "vec_id", "vector").limit(clusters)
    centroids = np.array([r["vector"] for r in starts.collect()], np.int64).reshape(-1, SIZE)
    vectors = whole.mapInArrow(_transform, "vec_id long, vector array<int>").checkpoint()
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(_cluster_sums(vectors, hadamard(centroids)), centroids)
    final = hadamard(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, coefficients in _coefficients(batch):
                cluster, distance = nearest_centroids(coefficients, final)
                yield pa.record_batch([part.column("vec_id"), pa.array(cluster, pa.int32()), distance // SIZE],
                                      names=["vec_id", "cluster", "distance"])

    assigned = vectors.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = table.sparkSession.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), d) for k, d in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
