"""The filter audit, exact copies and vector clusters against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlestream.llm.clusters import WALSH, cluster_vectors, hadamard, nearest_centroids
from candlestream.llm.exact_copies import chunk_identifier, drop_exact_copies, exact_copies
from candlestream.llm.filter_audit import audit_filter_orders

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: null, empty, long, shouting, repetitive and copied texts; some clashing column names."""
    many, few = " ".join(f"w{k}" for k in range(120)), "a b " * 60
    texts = [None, "", "\n \t", many, many, many + " $", many.upper(), few, few, few.upper() + "|", "Short text", "short\x0btext", "shorttext",
             "Short text ", many.replace(" ", "\n") + "  ", "x" * 50_000, "x" * 50_000, "y " * 9000, many + "é" * 300, "a b", "ab"]
    return [(k * 7 % 23, t, ["en", None, "", "de"][k % 4], k, 1, "p") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, fails int, part string").repartition(4)


def test_filter_audit_equals_replay_of_every_order(spark, docs, rows):
    marks = [(k, k % 2, int(k % 3 == 0), "x") for k in range(0, 30, 2)] + [(None, 1, 1, "x"), (4, None, None, "x"), (7, 1, None, "x")]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int, lang string")
    good, toxic = {m[0] for m in marks if m[1] == 1}, {m[0] for m in marks if m[2] == 1}
    fails, first = {}, {}
    for doc_id, text, *_ in sorted(rows):
        text = text or ""
        words = WORD.findall(text)
        tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), text in first]
        first.setdefault(text, doc_id)
        fails[doc_id] = {name for name, failed in zip("ABCDE", tests, strict=True) if failed}
    parts = defaultdict(list)
    for doc_id, _, lang, *_ in rows:
        parts[lang or ""].append(doc_id)
    expected, shapley = {}, Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                out = {d for d in left if name in fails[d]}
                gone = {d for d in ids if name in fails[d]} - left
                left -= out
                shapley[part, name] += len(out)
                expected[part, "".join(order), step] = (len(left), len(out), len(gone), sum(fails[d] == {name} for d in ids),
                                                        len(out & good), len(out & toxic))
    found = audit_filter_orders(docs, labels).collect()
    assert len(found) == len(expected) == 600 * len(parts)
    for r in found:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_filter_audit_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filter_orders(docs.limit(0), labels).count() == 0
    twice = spark.createDataFrame([(1, "t", "en"), (1, "t", "en"), (None, "t", "en"), (None, "u", "en")], "doc_id long, text string, lang string")
    copies = audit_filter_orders(twice, labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (copies.removed, copies.kept) == (1, 3)


def test_exact_copies_equal_plain_grouping(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id))
    expected = {doc_id: (min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
                for text, group in groups.items() for _, doc_id in group}
    found = exact_copies(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {d for d, e in expected.items() if e[2]}


def test_exact_copies_tell_chunks_with_one_identifier_apart(docs):
    def weak_at_first(chunk, attempt):
        return F.struct(F.length(chunk) % 3) if attempt < 2 else chunk_identifier(chunk, attempt)

    order = ["doc_id", "keep_id"]
    assert exact_copies(docs, weak_at_first).orderBy(order).collect() == exact_copies(docs).orderBy(order).collect()


def test_exact_copies_of_odd_rows(spark, docs):
    assert exact_copies(docs.limit(0)).count() == 0
    table = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, "c"), (6, "ab")] + [(k, "hot") for k in range(10, 3000)],
                                  "doc_id long, text string")
    found = exact_copies(table).collect()
    assert len(found) == 2995 and sum(r.kept for r in found) == 3
    assert {(r.keep_id, r.group_size) for r in found} == {(5, 4), (None, 1), (10, 2990)}


def plain_clusters(vectors: dict[int, list[float]]) -> dict[int, tuple]:
    """The same k-means, one vector and one component at a time."""
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items()}
    starts = sorted(whole, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:8]
    centroids = [whole[k] for k in starts]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(10):
        members = defaultdict(list)
        for v in whole.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k], strict=True)] if members[k] else c for k, c in enumerate(centroids)]
    found = {k: nearest(v) for k, v in whole.items()}
    inertia = Counter()
    for distance, cluster in found.values():
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {k: (c, d, inertia[c], inertia.total(), digests[c]) for k, (d, c) in found.items()}


def test_clusters_equal_plain_k_means(spark):
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.normal(0, 1, (150, 64)), draw.normal(0.3, 0.05, (80, 64)), np.ones((9, 64)), np.full((1, 64), -9000.5)])
    vectors = {k: p.astype(np.float32).tolist() for k, p in enumerate(points)}
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] + [1.0] * 63, [1.0] * 63 + [float("-inf")]]
    table = spark.createDataFrame([*[(k, v, 1, 2) for k, v in vectors.items()], *[(1000 + k, v, 1, 2) for k, v in enumerate(odd)]],
                                  "vec_id long, embedding array<float>, cluster int, vector int").repartition(3)
    assert {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table).collect()} == plain_clusters(vectors)
    assert cluster_vectors(table.filter("vec_id >= 1000")).count() == 0
    few = cluster_vectors(table.filter("vec_id < 3")).collect()
    assert len(few) == 3 and {r.distance for r in few} == {0}


def test_progressive_search_is_exact_and_ties_go_to_the_smaller_number():
    draw = np.random.default_rng(1)
    assert (WALSH == WALSH.T).all() and (WALSH @ WALSH == 64 * np.eye(64)).all()
    vectors, centroids = draw.integers(-900, 900, (500, 64)), draw.integers(-900, 900, (8, 64))
    centroids[5], vectors[:100] = centroids[2], centroids[2] + draw.integers(-9, 9, (100, 64))
    full = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = nearest_centroids(hadamard(vectors), hadamard(centroids))
    assert (cluster == full.argmin(axis=1)).all() and (distance == 64 * full.min(axis=1)).all()
