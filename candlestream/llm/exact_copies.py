"""Documents that are equal but for white space, by recipes of content-defined chunks.

A text without its white space is cut where its content says so, at sentence marks, so equal
passages give equal chunks wherever they stand. Every different chunk gets an identifier, and
the distinct chunks are compared once to prove that no two share one. From then on the list
of its identifiers stands for a document: lists are grouped and joined, and long texts no
longer move. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At least 256 characters up to the next sentence mark; 4,096 where none comes.
CHUNK = r"(?s).{256,4096}?(?=[.!?;。！？]|\z)|(?s).{1,4096}"
# Groups that hold a larger share of all rows than one in HOT are dealt to several tasks.
HOT = 1000


def chunk_identifier(chunk: Column, attempt: int) -> Column:
    """128 bits that stand for a chunk; each attempt gives other ones."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), chunk).alias("high"), F.xxhash64(F.lit(2 * attempt + 1), chunk).alias("low"))


def _clash(chunks: DataFrame, identifier: Column) -> bool:
    """Whether two different chunks have one identifier. Each distinct chunk is moved once."""
    distinct = chunks.select(identifier.alias("id"), "chunk").distinct()
    return not distinct.groupBy("id").count().filter("count > 1").isEmpty()


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join ``rows`` to their ``groups`` on ``recipe``, with the rows of large groups spread over many tasks.

    Fewer than ``HOT`` groups can hold more than one in ``HOT`` rows, so their list, which is broadcast, is short.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    mark = F.xxhash64("recipe").alias("mark")
    hot = (groups.filter(F.col("group_size") * HOT > total).groupBy(mark)
           .agg(F.max(F.ceil(F.col("group_size") * HOT / total)).cast("int").alias("parts")))
    sides = [side.withColumn("mark", mark).join(F.broadcast(hot), "mark", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             for side in (rows, groups)]
    dealt = sides[0].withColumn("part", F.pmod("row", "parts").cast("int")).drop("mark", "parts")
    every = sides[1].withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("mark", "parts")
    return dealt.join(every, ["recipe", "part"]).drop("part")


def exact_copies(docs: DataFrame, identifier: Callable[[Column, int], Column] = chunk_identifier) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal if they are identical without the characters space and 9 to 13. Of equal texts,
    the one with the most characters stays, then the smallest ``doc_id``; a row without one comes
    last. A null text is empty, and all empty texts are equal. If rows repeat a ``doc_id`` with one
    text, exactly one row of the group is ``kept``. ``text_sha256`` is that of the text without white
    space. ``docs`` has ``doc_id, text``; other columns play no part. No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    bare = docs.select("doc_id", F.length(text).alias("length"), F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bare"))
    chunks = F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0))
    each = bare.select(F.explode(chunks).alias("chunk"))
    attempt = next(k for k in count() if not _clash(each, identifier(F.col("chunk"), k)))
    rows = bare.select(F.monotonically_increasing_id().alias("row"), "doc_id", "length", F.sha2("bare", 256).alias("text_sha256"),
                       F.transform(chunks, lambda c: identifier(c, attempt)).alias("recipe")).checkpoint()
    best = F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    groups = rows.groupBy("recipe").agg(F.count("*").alias("group_size"), F.min(best).alias("best")).checkpoint()
    return _with_groups(rows, groups).select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                                             (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that equal another one which stays; ``doc_id`` tells documents apart."""
    kept = exact_copies(docs).filter("kept").select(F.col("doc_id").alias("stays")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["stays"]), "left_semi")
