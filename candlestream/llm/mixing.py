"""Mixing sources to target weights by Pareto order sampling.

A source whose target is above its size gives every document once or twice for certain;
the remaining words come from a sample without replacement. Each document draws a
uniform number; its odds divided by the odds of inclusion (those of the source, times an
optional weight of the document) rank the source's documents, and the lowest ranks are
taken until the source has its words. The sample size is therefore fixed, and the same
rows and seed give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (``source, size``).

    Sources in code point order, null last, take the ``weights`` in turn, repeating. They
    share ``share`` times all words by weight; no target exceeds ``most`` times its
    source's size, and what is cut off goes to the others by weight. The windows run over
    one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything, by_level = Window.partitionBy(), Window.orderBy("level", "place")
    ahead, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    # The level (words per unit of weight) is right where it leaves the next source below its limit.
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sources.withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * float(most))
            .withColumn("level", F.col("limit") / F.col("weight"))
            .withColumn("shared", F.when(level <= F.col("level"), level))
            .withColumn("shared", F.max("shared").over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), "limit")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                favour: Column | None = None, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    ``docs`` has ``doc_id, text, source``; other columns are ignored. ``size`` counts the
    words of the whole text (0 for null or empty). ``favour`` multiplies a document's
    inclusion odds (positive; default 1). Equal rows count as separate documents, ties in
    rank fall to the smaller ``doc_id``, and an empty table gives an empty result.

    A source may hold any share of the rows: ranks are cut into slices whose word counts
    are summed first, so only the slice in which a source reaches its target is ordered.
    """
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = drawn / (1 - drawn) / (F.lit(1.0) if favour is None else favour)
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                       odds.alias("odds")).checkpoint()
    rows = rows.withColumn("slice", F.floor(F.col("odds") / (1 + F.col("odds")) * SLICES).cast("int"))
    targets = (source_targets(rows, weights, share, most)
               .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-12), F.lit(0)).cast("int"))
               .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
               .withColumnRenamed("source", "of"))
    same = F.col("source").eqNullSafe(F.col("of"))
    # Dividing by the source's own inclusion odds keeps the order within the source, so the cut is the same.
    before = F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    border = (rows.groupBy("source", "slice").agg(F.sum("size").alias("words")).withColumn("before", before)
              .join(targets, same).filter(F.col("before") < F.col("rest"))
              .groupBy("of").agg(F.max("slice").alias("border"), F.max("before").alias("before")))
    cuts = (targets.join(border.withColumnRenamed("of", "b"), F.col("of").eqNullSafe(F.col("b")), "left").drop("b")
            .fillna({"border": -1, "before": 0}).checkpoint())
    cut = rows.join(cuts, same)
    ranked = Window.partitionBy("source").orderBy("odds", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    # The document that crosses the target stays if that brings the source nearer to it.
    middle = F.col("before") + F.sum("size").over(ranked) - F.col("size") / 2
    settled = cut.filter("slice != border").withColumn("copies", F.col("whole") + (F.col("slice") < F.col("border")).cast("int"))
    last = cut.filter("slice = border").withColumn("copies", F.col("whole") + (middle <= F.col("rest")).cast("int"))
    return settled.unionByName(last).select("doc_id", "size", "source_size", "target", "copies")
