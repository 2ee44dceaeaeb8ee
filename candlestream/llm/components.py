"""Connected components of a graph given by its links: distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(links: DataFrame, every: bool) -> DataFrame:
    """Hang nodes onto their smallest neighbour.

    ``links`` has rows ``(a, b)`` with ``a > b``. With ``every``, each node's larger
    neighbours go to its smallest neighbour (or itself); otherwise its smaller ones do.
    Either step keeps every component connected.
    """
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if every else links
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = sides.join(least, "a").filter(F.col("b") > F.col("a") if every else F.col("b") > F.col("least"))
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if every else moved.unionByName(least.select("a", F.col("least").alias("b")))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a, b``; any order, repeats allowed).

    ``component`` is the smallest node that can be reached. Nodes without a link to another
    node are left out. Alternating star steps converge in a logarithmic number of rounds;
    only aggregates and joins on single nodes are used, so the neighbours of a hot node
    never meet in one task's memory, and each round is stored in the checkpoint folder.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct().checkpoint())
    state = None
    while True:
        links = _hang(_hang(links, every=True), every=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
