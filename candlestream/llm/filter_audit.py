"""How five text filters overlap, in every order in which they could run.

Each document gets one bit for each filter it fails. The number of documents of every
combination of bits is all that the audit needs, so the corpus is read once. A recursive
query then extends every sequence of filters by those not yet used and works out what each
added filter removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlestream.functions.evaluation import evaluate_once

FILTERS = "ABCDE"
COPY_BIT = 1 << FILTERS.index("E")
METRICS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _total(field: str, condition: str) -> str:
    """SQL for the sum of a field over a part's cells that meet the condition."""
    return f"aggregate(filter(c.cells, x -> {condition}), 0L, (total, x) -> total + x.{field})"


# Every sequence of 1 to 5 different filters, and what its last filter does in each part.
FILTER_SEQUENCES = f"""
with recursive filters as (
  select substr('{FILTERS}', place + 1, 1) as letter, shiftleft(1, place) as bit
  from (select explode(sequence(0, {len(FILTERS) - 1})) as place)
),
steps as (
  select part, '' as sequence, 0 as applied, 0 as step, {', '.join(f'0L as {m}' for m in METRICS)}
  from {{cells}}
  union all
  select s.part, s.sequence || f.letter, s.applied | f.bit, s.step + 1,
    {_total('n', 'x.fails & (s.applied | f.bit) = 0')},
    {_total('n', 'x.fails & f.bit != 0 and x.fails & s.applied = 0')},
    {_total('n', 'x.fails & f.bit != 0 and x.fails & s.applied != 0')},
    {_total('n', 'x.fails = f.bit')},
    {_total('good', 'x.fails & f.bit != 0 and x.fails & s.applied = 0')},
    {_total('toxic', 'x.fails & f.bit != 0 and x.fails & s.applied = 0')}
  from steps s join filters f on s.applied & f.bit = 0 join {{cells}} c on s.part = c.part
)
select * from steps where step > 0
"""


def _own_fails(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, fails``: the filters A to D, each judged on the document alone."""
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    rows = evaluate_once(rows, F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), "words")
    words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed: list[Column] = [words < 100, distinct * 100 < words * 80, capitals.cast("long") * 100 > F.length(text).cast("long") * 10,
                            text.rlike(r"[#$%&*|]")]
    bits = [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(failed)]
    return rows.select("doc_id", "part", F.sha2(text, 256).alias("digest"), sum(bits[1:], bits[0]).alias("fails"))


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, n, good, toxic``: documents by language and by the set of filters they fail.

    Texts are equal if their SHA-256 is. The smallest ``doc_id`` of equal texts passes E and all
    larger ones fail it; a row without ``doc_id`` comes after those with one.
    """
    rows = _own_fails(docs).checkpoint()
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # Joined on the row's own id as well as its text, so that a text with very many copies meets no single task.
    judged = (rows.alias("r").join(firsts.alias("f"), (F.col("r.digest") == F.col("f.digest"))
                                   & F.col("r.doc_id").eqNullSafe(F.col("f.first")), "left")
              .select("r.doc_id", "part", (F.col("fails") + F.when(F.col("f.digest").isNull(), F.lit(COPY_BIT))
                                           .otherwise(F.lit(0))).alias("fails")))
    return (judged.join(marks, F.col("doc_id") == F.col("labelled"), "left").groupBy("part", "fails")
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit_filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each of the 120 orders, for every language.

    A document fails A with fewer than 100 words; B if less than 80 % of its words are distinct;
    C if more than 10 % of its characters are capitals A to Z; D if it holds one of ``#$%&*|``;
    and E if a smaller ``doc_id`` has the same text. Words are runs of characters other than
    space and 9 to 13. ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality,
    toxic``; other columns play no part. A null text is empty, a null language the part ``''``.
    Several labels of a document count if one of them does. Without documents, there are no rows.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley``. ``redundant`` documents had already gone when the filter came to them,
    ``unique_fails`` fail no other filter, and ``shapley`` is what the filter removes over all orders.
    """
    spark = docs.sparkSession
    cells = (filter_cells(docs, labels).groupBy("part")
             .agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells")).checkpoint())
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # 326 rows for each language, however many there are
    try:
        steps = spark.sql(FILTER_SEQUENCES, cells=cells).checkpoint()
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)
    orders = (steps.filter(F.col("step") == len(FILTERS))
              .select("part", F.col("sequence").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
              .withColumn("sequence", F.expr("left(filter_order, step)")))
    same_filter = Window.partitionBy("part", F.expr("right(sequence, 1)"))
    return (orders.join(steps.drop("step", "applied"), ["part", "sequence"])
            .withColumn("shapley", F.sum("removed").over(same_filter))
            .select("part", "filter_order", "step", *METRICS, "shapley"))
