"""Toxicity scores from a linear model over character n-grams.

Every n-gram (a run of bytes of the case-folded text) is hashed to a bucket. Over
labelled documents, the log ratio of a bucket's smoothed document counts in toxic and
clean texts (its naive Bayes evidence) scales the bucket's presence feature, and a
logistic regression on the scaled features gives the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestream.llm.labelled import training_rows
from candlestream.llm.text import byte_chunks, fold_case, gram_buckets

SIZES = (4, 6)
BITS = 20
# Every byte of text takes about 100 bytes of memory while its n-grams are sorted.
CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """``score = sigmoid(bias + sum of weights of the buckets present)``."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _present(column: pa.Array, wanted: np.ndarray | None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: the distinct (row, bucket) pairs, as two arrays sorted by row."""
    for first, last, data, starts in byte_chunks(column, CHUNK_BYTES):
        data = fold_case(data)
        pairs = []
        for k, size in enumerate(SIZES):
            grams = gram_buckets(data, starts, size, BITS)
            at = np.flatnonzero(grams if wanted is None else wanted[k][grams])
            row = np.searchsorted(starts, at, side="right") - 1
            pairs.append((row << (BITS + 1)) | (k << BITS) | grams[at])
        both = np.sort(np.concatenate(pairs))
        both = both[np.flatnonzero(np.diff(both, prepend=-1))]
        yield first, last, both >> (BITS + 1), both & ((1 << (BITS + 1)) - 1)


def _wanted(buckets: np.ndarray) -> np.ndarray:
    table = np.zeros(len(SIZES) << BITS, bool)
    table[buckets] = True
    return table.reshape(len(SIZES), -1)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, len(SIZES) << BITS), np.int32)
    for batch in batches:
        y = batch.column("y").to_numpy(zero_copy_only=False).astype(bool)
        for first, _, row, bucket in _present(batch.column("text"), None):
            toxic = y[first + row]
            np.add.at(counts[1], bucket[toxic], 1)
            np.add.at(counts[0], bucket[~toxic], 1)
    seen = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(seen, len(seen) // 100_000 + 1):
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(part, pa.int32()),
                                          "clean": pa.array(counts[0][part], pa.int32()),
                                          "toxic": pa.array(counts[1][part], pa.int32())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable, max_rows: int = 20_000,
                 max_features: int = 4_000, min_documents: int = 5, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents (``labels.toxic``) for which ``usable`` holds.

    The ``max_features`` buckets with the strongest evidence, by the likelihood ratio of
    their counts, become features. Without labelled rows, or with one class only, the
    model gives every text the share of toxic labels (a half without any).
    """
    rows = training_rows(docs, labels, "toxic", usable, max_rows).checkpoint()
    n = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    n_clean, n_toxic = n.get(0, 0), n.get(1, 0)
    base = (n_toxic + 1) / (n_clean + n_toxic + 2)
    constant = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(base / (1 - base))))
    if not n_clean or not n_toxic:
        return constant
    p, q = (F.col("toxic") + 1) / (n_toxic + 2), (F.col("clean") + 1) / (n_clean + 2)
    overall = (F.col("toxic") + F.col("clean") + 1) / (n_toxic + n_clean + 2)
    gain = lambda share, total: total * (share * F.log(share / overall)
                                         + (1 - share) * F.log((1 - share) / (1 - overall)))
    chosen = (rows.mapInArrow(_document_counts, "bucket int, clean int, toxic int")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .filter(F.col("clean") + F.col("toxic") >= min_documents)
              .select("bucket", F.log(p / q).alias("ratio"), (gain(p, n_toxic) + gain(q, n_clean)).alias("gain"))
              .orderBy(F.desc("gain"), "bucket").limit(max_features).collect())
    if not chosen:
        return constant
    chosen.sort(key=lambda r: r["bucket"])
    buckets = np.array([r["bucket"] for r in chosen])
    ratio = np.array([r["ratio"] for r in chosen])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _wanted(buckets)
        for batch in batches:
            for first, last, row, bucket in _present(batch.column("text"), wanted):
                edges = np.searchsorted(row, np.arange(last - first + 1))
                found = pa.array(np.searchsorted(buckets, bucket).astype(np.int16))
                yield pa.RecordBatch.from_pydict({
                    "y": batch.column("y").slice(first, last - first),
                    "found": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), found)})

    sample = rows.mapInArrow(features, "y int, found array<smallint>").toArrow()
    found = sample.column("found").combine_chunks()
    lengths = np.diff(found.offsets.to_numpy())
    weights, bias = _logistic(found.flatten().to_numpy().astype(np.int64), lengths,
                              sample.column("y").to_numpy().astype(float), ratio, penalty)
    return ToxicityModel(buckets, weights * ratio, bias)


def _logistic(column: np.ndarray, lengths: np.ndarray, y: np.ndarray, scale: np.ndarray,
              penalty: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows (``lengths[i]`` columns each) by accelerated gradient steps."""
    row = np.repeat(np.arange(len(y)), lengths)
    value = scale[column]
    norm = np.bincount(row, value * value, len(y)).mean() + 1
    rate, w, b = 4 / norm, np.zeros(len(scale)), float(np.log(y.mean() / (1 - y.mean())))
    ahead_w, ahead_b = w, b
    for step in range(steps):
        z = np.bincount(row, value * ahead_w[column], len(y)) + ahead_b
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        new_w = ahead_w - rate * (np.bincount(column, value * error[row], len(scale)) / len(y) + penalty * ahead_w)
        new_b = ahead_b - rate * error.mean()
        momentum = step / (step + 3)
        ahead_w, ahead_b = new_w + momentum * (new_w - w), new_b + momentum * (new_b - b)
        w, b = new_w, new_b
    return w, b


def _scores(column: pa.Array, model: ToxicityModel, wanted: np.ndarray) -> np.ndarray:
    z = np.full(len(column), model.bias)
    for first, last, row, bucket in _present(column, wanted):
        z[first:last] += np.bincount(row, model.weights[np.searchsorted(model.buckets, bucket)], last - first)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` (with ``doc_id, text``) as ``doc_id, score, predicted``, one row per input row.

    The whole text is read. A null or empty text has no n-gram and gets the model's base
    score; repeated rows get equal scores; other columns are ignored.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _wanted(model.buckets)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "score": _scores(batch.column("text"), model, wanted)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all columns, whose ``text`` scores below ``threshold``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _wanted(model.buckets)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), model, wanted) < threshold))

    return docs.mapInArrow(clean, docs.schema)
