"""From raw documents to training sequences: five stages, each stored before the next begins.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``, works on every
row of ``docs`` and returns a DataFrame; all but the last return the columns of ``documents``.
``run`` applies them to the ``documents`` table of a data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.llm.lines import dedup_lines
from candlestream.llm.mixing import mix_sources
from candlestream.llm.near_documents import near_duplicate_documents
from candlestream.llm.packing import pack_pieces, tokenized_pieces
from candlestream.llm.toxicity import drop_toxic, fit_toxicity
from candlestream.session import checkpoint_root, configure, data_path, scratch_path


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't call toxic."""
    configure(spark)
    checkpoint_root(spark)
    labels = spark.read.parquet(data_path(data_dir, "labels"))
    return drop_toxic(docs, fit_toxicity(docs, labels, F.lit(True)))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each without the lines that repeat an earlier line of the corpus."""
    configure(spark)
    checkpoint_root(spark)
    fewer = dedup_lines(docs)
    return fewer.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all documents without any or without an id."""
    configure(spark)
    checkpoint_root(spark)
    kept = near_duplicate_documents(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.filter("doc_id is null"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    configure(spark)
    checkpoint_root(spark)
    times = mix_sources(docs).filter("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    return (docs.alias("d").join(times.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
            .select("d.*", F.explode(F.sequence(F.lit(1), F.col("t.copies"))).alias("number of the copy"))
            .drop("number of the copy"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    configure(spark)
    checkpoint_root(spark)
    return pack_pieces(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [("toxicity", clean), ("line_dedup", without_repeated_lines), ("near_dedup", without_near_duplicates),
          ("source_mix", mixed), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table; each stage is stored in the shared folder."""
    docs = spark.read.parquet(data_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
