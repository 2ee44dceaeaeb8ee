"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                  limit: int) -> DataFrame:
    """``text, y`` of at most ``limit`` labelled documents, drawn evenly by a hash of the id.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; ``usable`` is a condition on
    ``doc_id``. Rows with a null label take no part, and an id labelled twice counts once,
    as 1 if any of its labels is 1. The sample's ids are at most ``limit`` narrow rows, so
    broadcasting them is safe at any corpus size.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("y"))
              .filter(usable & F.col("y").isNotNull())
              .groupBy("doc_id").agg(F.max("y").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")
