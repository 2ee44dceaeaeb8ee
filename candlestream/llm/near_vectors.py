"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it when it lies in the cap around that direction.
Directions are products of two random codes, one for each half of the rotated vector, so
all caps that hold a vector are listed from two short tables instead of testing every
direction. Near vectors share many caps and unrelated ones hardly any; vectors that meet
in a cap are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestream.llm.components import connected_components
from candlestream.llm.vectors import matrix, usable_vectors, whole_groups

BLOCK = 2_000
# Vectors whose products with all codes are held at a time.
SLICE = 256


@dataclass(frozen=True)
class CapFilters:
    """Rotation, the two halves' codes and the least inner product of a cap's members."""

    rotation: np.ndarray
    codes: tuple[np.ndarray, np.ndarray]
    height: float

    def passed(self, unit: np.ndarray) -> Iterator[np.ndarray]:
        """The sorted numbers of all filters that each unit vector passes."""
        turned = unit @ self.rotation
        half = self.codes[0].shape[1]
        left, right = turned[:, :half] @ self.codes[0].T, turned[:, half:] @ self.codes[1].T
        order = np.argsort(-right, axis=1)
        right = np.take_along_axis(right, order, axis=1)
        for a, b, o in zip(left, right, order, strict=True):
            counts = np.searchsorted(-b, a - self.height, side="right")  # b[:count] >= height - a
            i = np.repeat(np.arange(len(a)), counts)
            j = o[np.arange(len(i)) - np.repeat(np.cumsum(counts) - counts, counts)]
            yield np.sort(i.astype(np.int64) * len(b) + j)


def plan_filters(rows: int, length: int, min_cosine: float, shared: float = 48.0, seed: int = 5) -> CapFilters:
    """Filters for ``rows`` vectors: about one in ``2 * rows`` unrelated vectors passes a filter,
    and two vectors at ``min_cosine`` share ``shared`` filters on average.
    """
    normal = NormalDist()
    height = -normal.inv_cdf(0.5 / max(rows, 100))
    steps = height + (np.arange(4000) + 0.5) * 0.002
    density = np.exp(-steps ** 2 / 2) / math.sqrt(2 * math.pi) * 0.002
    spread = math.sqrt(1 - min_cosine ** 2)
    both = sum(d * normal.cdf((min_cosine * z - height) / spread) for z, d in zip(steps, density, strict=True))
    side = math.ceil(math.sqrt(shared / both))
    draw = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(draw.standard_normal((length, length)))
    half = length // 2
    return CapFilters(rotation, (draw.standard_normal((side, half)), draw.standard_normal((side, length - half))), height)


def _links_in(group: pa.Table, length: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """``(vec_id, linked vectors met first in this cap, local component)`` of one cap's vectors."""
    unit = matrix(group.column("embedding"), length)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= min_cosine
    np.fill_diagonal(near, False)
    part = group.column("part").to_numpy()
    if group.column("low")[0] != group.column("high")[0]:
        near &= part[:, None] != part[None, :]
    if not near.any():
        return None
    ids, copies = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
    this = group.column("filter")[0].as_py()
    listed = group.column("filters").combine_chunks()
    values = listed.flatten().to_numpy()
    row = np.repeat(np.arange(len(ids)), np.diff(listed.offsets.to_numpy()))
    earlier = values < this
    known, column = np.unique(values[earlier], return_inverse=True)
    passes = np.zeros((len(ids), len(known)), np.float32)
    passes[row[earlier], column] = 1
    first = near & ((passes @ passes.T) == 0)
    component = ids.copy()
    while True:
        lowest = np.minimum(component, np.where(near, component[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lowest == component).all():
            return ids, first @ copies, component
        component = lowest


def near_vector_links(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and not null and their cosine, in double
    precision, is at least ``min_cosine``. ``component_id`` is the smallest ``vec_id`` reachable
    by links and ``kept`` marks it. Rows that cannot be compared (see ``usable_vectors``; null
    labels or ids) link with nothing. Equal vectors are compared once and counted as often as they occur.
    Rows that repeat a ``vec_id`` are one vector, that of the largest label and embedding.

    Caps with many members are cut into parts of about ``BLOCK`` vectors that meet in pairs of
    parts, so no task holds more than two parts. Vectors are sent only to caps with company,
    which is found out from their ids alone.
    """
    vectors = vectors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows, length = usable_vectors(vectors.filter("label is not null and vec_id is not null"))
    classes = (rows.groupBy("label", "embedding")
               .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint())
    planned = plan_filters(classes.count(), length, min_cosine) if length else None
    sent = vectors.sparkSession.sparkContext.broadcast(planned)

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                unit = matrix(part.column("embedding"), length)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                filters = pa.array(list(sent.value.passed(unit)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("label"), part.column("first_id"), filters], ["label", "first_id", "filters"])

    listed = classes.mapInArrow(list_filters, f"label {classes.schema['label'].dataType.simpleString()}, first_id long, filters array<long>")
    members = listed.select("label", "first_id", F.explode("filters").alias("filter"))
    caps = (members.groupBy("label", "filter").count().filter("count > 1").withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    shared = (members.join(caps, ["label", "filter"]).groupBy("first_id")
              .agg(F.sort_array(F.collect_list(F.struct("filter", "parts"))).alias("caps")))
    met = (classes.join(shared, "first_id").withColumn("filters", F.col("caps.filter")).select("*", F.inline("caps"))
           .withColumn("part", F.pmod(F.xxhash64("first_id"), "parts").cast("int")).withColumn("other", other)
           .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
           .withColumn("cap", F.xxhash64("label", "filter", "low", "high"))
           .select("cap", "filter", "filters", "low", "high", "part", F.col("first_id").alias("vec_id"), "copies", "embedding")
           .repartition("cap").sortWithinPartitions("cap", "filter"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, "cap"):
            for at, end in zip(edges[:-1], edges[1:], strict=True):
                if end - at > 1 and (found := _links_in(table.slice(at, end - at), length, min_cosine)):
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["first_id", "links", "near"])

    links = met.mapInArrow(compare, "first_id long, links long, near long").checkpoint()
    counted = links.groupBy("first_id").agg(F.sum("links").alias("links"))
    joined = connected_components(links.select(F.col("first_id").alias("a"), F.col("near").alias("b")))
    found = (classes.join(counted, "first_id", "left").join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    compared = rows.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(compared, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
