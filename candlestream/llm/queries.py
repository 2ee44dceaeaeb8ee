"""The operations of this package applied to whole stored tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.llm import (clusters, exact_copies, filter_audit, labelled, licenses, lines, mixing, near_documents, near_vectors,
                              nearest, packing, passages, quality, toxicity)
from candlestream.session import checkpoint_root, configure, data_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    checkpoint_root(spark)
    return spark.read.parquet(data_path(data_dir, name))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = labelled.fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).withColumn("held_out", held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = labelled.fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"), ~held_out)
    return quality.score_quality(docs, model).withColumn("held_out", held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources (weights 3, 1, 2 in turn, 150 % of all words) takes of every document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.tokenized_pieces(_table(spark, data_dir, "documents"), tokenizer))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    return nearest.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.93 or more."""
    return near_vectors.near_vector_links(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 % or more."""
    return near_documents.near_duplicate_documents(_table(spark, data_dir, "documents"), words=4)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return lines.dedup_lines(_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages of 200 bytes that occur more than once."""
    return passages.remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of the usual wording it has."""
    return licenses.scan_licences(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from the documents, in each order and language."""
    return filter_audit.audit_filter_orders(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the texts equal but for white space stays."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, after ten rounds from a fixed draw."""
    return clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))
