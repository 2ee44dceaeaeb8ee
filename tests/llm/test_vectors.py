"""Vector operations and connected components against brute force, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlestream.llm.components import connected_components
from candlestream.llm.near_vectors import near_vector_links
from candlestream.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Made-up unit vectors: scattered ones, a group of near copies and some equal ones."""
    draw = np.random.default_rng(0)
    scattered, centre = draw.standard_normal((400, 32)), draw.standard_normal(32)
    group = centre + 0.25 * draw.standard_normal((100, 32))
    return np.concatenate([scattered, group, np.repeat(scattered[:1], 5, axis=0)]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, points):
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0] * 5]
    rows = [(k, p.tolist(), k % 2, 0.0) for k, p in enumerate(points)]
    rows += [(1000 + k, v, 0, 0.0) for k, v in enumerate(odd)] + [(1100, points[0].tolist(), None, 0.0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_links_equal_brute_force(table, points):
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    parity = np.arange(len(unit)) % 2
    near = (unit @ unit.T >= 0.93) & (parity[:, None] == parity[None, :])
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in near_vector_links(table).collect()}
    assert len(found) == len(points) + 8
    assert [found[k].n_links for k in range(len(points))] == near.sum(axis=1).tolist()
    component = np.arange(len(points))
    for _ in range(len(points)):
        component = np.minimum(component, np.where(near, component[None, :], len(points)).min(axis=1))
    assert [found[k].component_id for k in range(len(points))] == component.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in (*range(1000, 1007), 1100))
    assert near_vector_links(table.limit(0)).count() == 0


def test_nearest_recall(table, points):
    rows = nearest_vectors(table, F.col("vec_id") % 10 == 0).toPandas()
    assert set(rows["query_id"]) == {*range(0, len(points), 10), 1100}
    hits = 0
    for query, own in rows[rows["query_id"] < 1000].groupby("query_id"):
        far = np.linalg.norm(points.astype(float) - points[query], axis=1)
        far[query] = np.inf
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_increasing
        hits += (own["score"].to_numpy() <= np.sort(far)[9] + 1e-9).sum()
    assert hits >= 0.9 * 10 * len(range(0, len(points), 10))
    few = nearest_vectors(table.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2, 3}
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(k, k + 1) for k in range(50)] + [(200, 200 + k) for k in range(1, 40)] + [(300, 300), (52, 51), (51, 52)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(51), 0), 51: 51, 52: 51, **dict.fromkeys(range(200, 240), 200)}


def test_repeated_rows_are_one_vector(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (None, [1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_links(table).collect()}
    assert found == {1: (1, 1, True), 2: (1, 1, False), None: (0, None, True)}
    nearest = nearest_vectors(table, F.col("vec_id") == 2).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest] == [(2, 1, 1)]


def test_vectors_carry_only_caps_that_they_share(table, monkeypatch):
    sent, apply = [], type(table).mapInArrow
    monkeypatch.setattr(type(table), "mapInArrow", lambda rows, *args: sent.append(rows) or apply(rows, *args))
    near_vector_links(table)
    met = next(rows for rows in sent if "cap" in rows.columns)
    carried = met.select("vec_id", F.explode("filters").alias("filter")).distinct().groupBy("filter").count()
    assert carried.count() > 0 and carried.filter("count < 2").count() == 0
