"""Document operations against plain versions of the same rules, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlestream.llm import lines as line_search
from candlestream.llm import passages as passage_search
from candlestream.llm import toxicity as toxicity_model
from candlestream.llm.licenses import WORDINGS, LicenceScanner, align, scan_licences
from candlestream.llm.lines import dedup_lines
from candlestream.llm.mixing import mix_sources
from candlestream.llm.near_documents import near_duplicate_documents
from candlestream.llm.packing import pack_pieces, tokenized_pieces
from candlestream.llm.passages import remove_repeated_passages
from candlestream.llm.quality import fit_quality, score_quality
from candlestream.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, removed int, score double"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghilmnoprstuvé", k=draw.randint(2, 9))) for _ in range(words))


def edited(text: str, seed: int, share: float) -> str:
    draw = random.Random(seed)
    return " ".join("changed" if draw.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, short, very long, equal and nearly equal ones."""
    base = prose(1, 300)
    near = [edited(base, k, 0.01) for k in range(12)]
    return [None, "", " \n\t ", "One", "one", "two words", base, base, *near, prose(2, 30_000),
            *[prose(k, 60) + "\n" + prose(3, 60) for k in range(10, 16)], "a " * 400, "a " * 500]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "s1", "s2"][k % 3], k, 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_documents_equal_brute_force(docs, nothing, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    component = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = {r.doc_id: r for r in near_duplicate_documents(docs).collect()}
    assert [found[k].component_id for k in range(len(texts))] == component
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicate_documents(nothing).count() == 0


def test_passages_equal_brute_force(docs, nothing, texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for k, d in enumerate(data):
        covered = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if counts[d[i:i + 200]] > 1:
                covered[i:i + 200] = True
        kept = bytes(b for b, c in zip(d, covered, strict=False) if not c)
        assert found[k].kept_sha256 == hashlib.sha256(kept).hexdigest() and bytes(found[k].kept) == kept
        assert found[k].n_removed == len(d) - len(kept)
        assert found[k].n_spans == (np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum()
    assert remove_repeated_passages(nothing).count() == 0


def test_lines_keep_the_first_of_each_component(spark, nothing):
    line, other = prose(5, 40), prose(6, 40)
    changed = line.replace(line.split(" ")[20], "other")
    rows = [(1, f"{line}\n\n{other}", None, 0, 0.0), (2, f"{changed}\n{prose(7, 40)}\n", None, 0, 0.0),
            (3, line, None, 0, 0.0), (4, None, None, 0, 0.0), (5, "", None, 0, 0.0)]
    found = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    assert found[2].text == f"{prose(7, 40)}\n" and found[2].n_lines == 3
    assert (found[3].text, found[3].n_removed) == ("", 1)
    assert (found[4].text, found[4].n_lines) == (None, 0) and found[5].text == ""
    assert dedup_lines(nothing).count() == 0


def test_similar_lines_meet_in_a_large_group_of_others(spark, monkeypatch):
    monkeypatch.setattr(line_search, "KEYS", [(0, 0, 0)])
    common = prose(40, 60)
    rows = [(k, f"{common} {prose(100 + k, 20)}") for k in range(300)]
    rows.append((300, rows[150][1] + "s"))
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("n_removed > 0").collect()
    assert [r.doc_id for r in found] == [300]


def test_a_short_line_with_one_changed_character_is_similar(spark):
    line = prose(41, 20)[:80]
    rows = [(1, line), (2, f"{line[:40]}#{line[41:]}"), (3, prose(42, 12))]
    found = {r.doc_id: r.n_removed for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 60 <= len(line) <= 100 and found == {1: 0, 2: 1, 3: 0}


def test_mix_meets_targets(docs, nothing, texts):
    mix = {r.doc_id: r for r in mix_sources(docs).collect()}
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert [mix[k].size for k in range(len(texts))] == words
    assert all(0 <= r.copies <= 2 for r in mix.values())
    for source in range(3):
        rows = [r for k, r in mix.items() if k % 3 == source]
        assert rows[0].source_size == sum(words[source::3])
        longest = max(r.size for r in rows)
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= longest / 2 + 1
    assert sum({r.source_size: r.target for r in mix.values()}.values()) == pytest.approx(1.5 * sum(words))
    assert {k: r.copies for k, r in mix.items()} == {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    assert mix_sources(nothing).count() == 0


def test_packing_round_trip(docs, nothing, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_pieces(tokenized_pieces(docs, path)).toPandas().sort_values(["doc_id", "piece"])
    for k, own in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 0], "<u4")
        assert own["length"].sum() == len(ids) and (own["start"] == np.arange(len(own)) * 2048).all()
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[s:s + 2048].tobytes()) for s in own["start"]]
    for _, bin_ in pieces.sort_values("offset").groupby("sequence_id"):
        assert bin_["offset"].tolist() == [0, *bin_["length"].cumsum()[:-1]] and bin_["length"].sum() <= 2048
    assert pieces["sequence_id"].nunique() <= pieces["length"].sum() // 2048 + 2
    assert pack_pieces(tokenized_pieces(nothing, path)).count() == 0


def test_classifiers_on_held_out_documents(data_root, spark, nothing):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    learned = F.col("doc_id") % 4 != 1
    toxic, good = fit_toxicity(docs, labels, learned), fit_quality(docs, labels, learned)
    for scored, label, least in ((score_toxicity(docs, toxic), "toxic", 0.9), (score_quality(docs, good), "quality", 0.9)):
        rows = scored.join(labels, "doc_id").filter(~learned).select("predicted", label).collect()
        assert len(rows) > 50 and sum(r[0] == r[1] for r in rows) / len(rows) >= least
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (3, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for s in (score_toxicity(odd, toxic), score_quality(odd, good)) for r in s.collect())
    assert drop_toxic(docs, toxic).columns == docs.columns
    none = labels.limit(0)
    assert {r.score for r in score_toxicity(odd, fit_toxicity(nothing, none, learned)).collect()} == {0.5}
    assert {r.score for r in score_quality(odd, fit_quality(nothing, none, learned)).collect()} == {0.5}


def test_alignment_and_licence_scan(spark, docs):
    assert align("a x b c".split(), "a b c d".split()) == [(0, 0), (2, 1), (3, 2)]
    assert align([], ["a"]) == []
    header = WORDINGS["Apache-2.0 header"].replace("obtain", "get").upper()
    text = f"{prose(8, 500)}\n{header}\nReleased under the MIT License. {prose(9, 20)} released under the MIT license"
    rows = scan_licences(spark.createDataFrame([(7, text), (8, None), (9, "License")], "doc_id long, text string")).collect()
    assert [r.licence for r in rows] == ["Apache-2.0 header", "MIT notice", "MIT notice"]
    assert all(r.doc_id == 7 and text[r["first"]:r["last"]] == r.notice for r in rows)
    assert scan_licences(docs).count() == 0


def test_licences_with_like_wordings_are_told_apart():
    scanner = LicenceScanner(WORDINGS, 0.8)
    for name, wording in WORDINGS.items():
        assert [m[0] for m in scanner.scan(f"{prose(50, 30)} {wording} {prose(51, 30)}")] == [name]
    assert [m[0] for m in scanner.scan("Released under the BSD License.")] == ["BSD notice"]
    assert [m[0] for m in scanner.scan("Licensed under CC BY 3.0.")] == ["CC-BY-3.0 notice"]
    assert scanner.scan("Released under the Zlib License. Licensed under CC BY 9.0.") == []


def test_passages_around_a_hot_anchor_spread_without_limit(spark, monkeypatch):
    monkeypatch.setattr(passage_search, "BLOCK", 1)
    common = prose(60, 30)[:60]
    rows = [(k, f"{prose(200 + k, 40)[:150]}{common}{prose(900 + k, 40)[:150]}") for k in range(400)]
    rows.append((400, f"#{rows[7][1][20:260]}#"))
    buckets = set()
    for _, text in rows[:400]:
        data = np.frombuffer(text.encode(), np.uint8)
        at = text.encode().index(common.encode())
        buckets |= set(passage_search._buckets(passage_search.RunHashes(data[at - 100:at + 200]), 100, 100, 1000, 200).tolist())
    assert len(buckets) > 200 - passage_search.GRAM + 1
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).filter("n_removed > 0").collect()
    assert {r.doc_id: r.n_removed for r in found} == dict.fromkeys((7, 400), len(rows[7][1][20:260].encode()))


def test_removed_lines_equal_brute_force(spark):
    base = [prose(300 + k, 15) for k in range(12)]
    lines = ["ab", "abc", "abcd", "é", *base, *[edited(base[k % 12], k, 0.06) for k in range(60)], "ab", base[3]]
    data = [line.encode() for line in lines]
    sets = [{d[i:i + 5] for i in range(max(len(d) - 4, 1))} for d in data]
    component = list(range(len(lines)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed == 0} == set(component)
    assert 16 < len(set(component)) < len(lines) - 20


def test_reading_n_grams_takes_little_memory_whatever_the_size_of_a_batch():
    texts = pa.array([prose(seed, 300) for seed in range(2000)])
    tracemalloc.start()
    try:
        rows = {first + int(r) for first, _, row, _ in toxicity_model._present(texts, None) for r in (row[0], row[-1])}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {0, 1999} <= rows and peak < 50e6
