"""Text quality by a vote of the nearest labelled documents in a latent-semantic space.

A document is a TF-IDF vector over hashed byte trigrams and over repeats: a pair of words
met again after 1, 2-3, 4-7 ... words is a term of its own. A truncated singular value
decomposition of labelled documents gives the latent space. The labelled vectors go to
every task, which takes exact cosine products with them, block by block, and lets the
most similar ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestream.llm.labelled import training_rows
from candlestream.llm.text import byte_chunks, gram_buckets

BITS = 12
REPEATS = 16
TERMS = (1 << BITS) + REPEATS
_BYTE_HASH = np.random.default_rng(11).integers(1, 1 << 40, 256)


@dataclass(frozen=True)
class QualityModel:
    """``terms``: IDF-scaled projection, bucket by latent dimension; ``known``: unit vectors with labels ``y``."""

    terms: np.ndarray
    known: np.ndarray
    y: np.ndarray


def _repeats(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and distance class of every word pair that the same text held before."""
    word = data > 32
    begins = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]) | word & np.isin(np.arange(len(data)), starts))
    if len(begins) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], begins]), np.diff(np.concatenate([[0], begins, [len(data)]])))
    words = np.add.reduceat(np.where(word, _BYTE_HASH[data] * (2 * place + 1), 0), begins)
    row = np.searchsorted(starts, begins, side="right") - 1
    pairs = (words[:-1] * 3 + words[1:]) * 1_000_003 + row[:-1]
    order = np.argsort(pairs, kind="stable")
    again = (pairs[order][1:] == pairs[order][:-1]) & (row[order][1:] == row[order][:-1])
    lag = (order[1:] - order[:-1])[again]
    return row[order[1:][again]], np.minimum(np.log2(lag).astype(np.int64), REPEATS - 1)


def _term_weights(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """For runs of rows: log term frequencies, row by term."""
    for first, last, data, starts in byte_chunks(column):
        n = last - first
        grams = gram_buckets(data, starts, 3, BITS).astype(np.int64)
        grams += np.repeat(np.arange(n) * TERMS, np.diff(starts))
        row, lag = _repeats(data, starts)
        counts = np.bincount(grams, minlength=n * TERMS)
        counts += np.bincount(row * TERMS + (1 << BITS) + lag, minlength=n * TERMS)
        counts = counts.astype(np.float32).reshape(n, TERMS)
        counts[:, 0] = 0
        yield first, last, np.log1p(counts, out=counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_quality(docs: DataFrame, labels: DataFrame, usable, max_rows: int = 4_000,
                dimensions: int = 64, seed: int = 7) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents (``labels.quality``) for which ``usable`` holds.

    The sample's vectors (``max_rows`` times about 4100 half-precision numbers) are the only
    data that the driver sees.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, terms in _term_weights(batch.column("text")):
                yield pa.RecordBatch.from_pydict({
                    "y": batch.column("y").slice(first, last - first),
                    "terms": pa.array([r.tobytes() for r in terms.astype(np.float16)], pa.binary())})

    sample = (training_rows(docs, labels, "quality", usable, max_rows)
              .mapInArrow(vectors, "y int, terms binary").toArrow())
    y = sample.column("y").to_numpy().astype(np.float32)
    if not len(y):
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), y)
    tf = np.zeros((len(y), TERMS), np.float32)
    for i, terms in enumerate(sample.column("terms")):
        tf[i] = np.frombuffer(terms.as_buffer(), np.float16)
    idf = np.log((1 + len(y)) / (1 + np.count_nonzero(tf, axis=0))).astype(np.float32) + np.float32(0.1)
    tf *= idf
    tf /= np.maximum(np.linalg.norm(tf, axis=1, keepdims=True), 1e-12)
    width = min(dimensions + 16, len(y))
    probe = np.random.default_rng(seed).standard_normal((TERMS, width)).astype(np.float32)
    for _ in range(4):
        probe, _ = np.linalg.qr(tf.T @ (tf @ probe))
    _, _, turn = np.linalg.svd(tf @ probe, full_matrices=False)
    axes = probe @ turn[:dimensions].T
    return QualityModel(idf[:, None] * axes, _unit(tf @ axes), y)


def score_quality(docs: DataFrame, model: QualityModel, neighbours: int = 15, sharpness: float = 16.0,
                  threshold: float = 0.3) -> DataFrame:
    """``docs`` (with ``doc_id, text``) as ``doc_id, score, predicted``, one row per input row.

    The score is the similarity-weighted share of label 1 among the ``neighbours`` most
    similar labelled documents. A null, empty or very short text has no terms and gets the
    share of label 1 in the sample (a half without a sample). The model travels by
    broadcast; its size is bounded by the fit's parameters.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        base = float(m.y.mean()) if len(m.y) else 0.5
        k = min(neighbours, len(m.y))
        for batch in batches:
            score = np.full(batch.num_rows, base)
            for first, last, terms in _term_weights(batch.column("text")) if k else ():
                latent = terms @ m.terms
                there = np.flatnonzero(np.linalg.norm(latent, axis=1) > 1e-9)
                near = _unit(latent[there]) @ m.known.T
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-3).astype(float) ** sharpness
                score[first + there] = (weight * m.y[best]).sum(axis=1) / weight.sum(axis=1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": np.clip(score, 0, 1)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
