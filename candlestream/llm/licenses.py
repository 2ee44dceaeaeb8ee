"""Finding licence notices in texts by patience alignment with known wordings.

Words that occur once in both a stretch of text and a wording anchor the alignment; the
longest run of anchors in the same order holds, and the gaps between them are aligned in
the same way. The share of the wording's words that are matched is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame


def _gnu_header(work: str, licence: str, version: str) -> str:
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {licence} as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


GNU = {"GPL-2.0": ("program", "GNU General Public License", "2"), "GPL-3.0": ("program", "GNU General Public License", "3"),
       "LGPL-2.1": ("library", "GNU Lesser General Public License", "2.1"),
       "LGPL-3.0": ("library", "GNU Lesser General Public License", "3"),
       "AGPL-3.0": ("program", "GNU Affero General Public License", "3")}
CREATIVE_COMMONS = [(kind, version) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
                    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]
BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
# Usual wordings of licence notices, by SPDX identifier and form.
WORDINGS = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'),
    "MIT notice": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    **{f"{name} notice": f"This work is licensed under the {licence}, version {version}."
       for name, (_, licence, version) in GNU.items()},
    **{f"{name} header": _gnu_header(*parts) for name, parts in GNU.items()},
    "MPL-2.0 notice": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "BSD notice": "Released under the BSD License.",
    "BSD-2-Clause text": BSD_TEXT,
    "BSD-3-Clause text": (
        f"{BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    **{f"CC-{kind}-{version} notice": f"Licensed under CC {kind} {version}." for kind, version in CREATIVE_COMMONS},
    "All rights reserved": "All rights reserved.",
}
# Phrases that tell a wording's licence from others; each must be there whole.
TELLING = {
    "Apache-2.0 notice": ["Apache License", "2.0"], "Apache-2.0 header": ["Apache License", "2.0"], "MIT notice": ["MIT"],
    **{f"{name} notice": [licence, f"version {version}"] for name, (_, licence, version) in GNU.items()},
    **{f"{name} header": [licence, f"version {version} of"] for name, (_, licence, version) in GNU.items()},
    "MPL-2.0 notice": ["Mozilla Public License", "2.0"], "MPL-2.0 header": ["Mozilla Public License", "2.0"],
    "BSD notice": ["BSD"], "BSD-3-Clause text": ["Neither the name"],
    **{f"CC-{kind}-{version} notice": [f"CC {kind} {version}"] for kind, version in CREATIVE_COMMONS},
}
WORD = re.compile(r"[^\W_]+")


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers rise."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [j], [k]
    run, k = [], piles[-1] if piles else -1
    while k >= 0:
        run.append(pairs[k])
        k = back[k]
    return run[::-1]


def align(text: list[str], wording: list[str]) -> list[tuple[int, int]]:
    """Matched positions ``(in text, in wording)``, both rising, by patience alignment."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(wording))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == wording[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == wording[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        ours, theirs = Counter(text[a:b]), Counter(wording[c:d])
        place = {w: j for j, w in enumerate(wording[c:d], c) if theirs[w] == 1 and ours[w] == 1}
        anchors = _in_order([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        found += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges[:-1], edges[1:], strict=True)
                     if k - i > 1 and m - j > 1]
    return sorted(found)


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


class LicenceScanner:
    """Looks for wordings with at least ``coverage`` of their words and all of their telling phrases in place."""

    def __init__(self, wordings: Mapping[str, str], coverage: float) -> None:
        self.coverage = coverage
        self.words = {name: _words(wording) for name, wording in wordings.items()}
        # Where the telling phrases stand in the usual wordings; a caller's own wordings have none.
        self.telling: dict[str, list[range]] = defaultdict(list)
        for name, words in self.words.items():
            for phrase in map(_words, TELLING.get(name, []) if wordings[name] == WORDINGS.get(name) else []):
                at = next(j for j in range(len(words)) if words[j:j + len(phrase)] == phrase)
                self.telling[name].append(range(at, at + len(phrase)))
        # A match lacks fewer words than these seeds, the wording's longest, so one of them is in it.
        self.seeds: dict[str, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            if self.telling[name]:  # each of these words is in every match
                j = max(self.telling[name][0], key=lambda j: len(words[j]))
                self.seeds[words[j]].append((name, j))
                continue
            lacking = int((1 - coverage) * len(words) + 1e-9)
            for j in sorted(range(len(words)), key=lambda j: (-len(words[j]), j))[:lacking + 1]:
                self.seeds[words[j]].append((name, j))

    def _tells(self, name: str, pairs: list[tuple[int, int]]) -> bool:
        """Whether the telling phrases are matched with nothing between their words."""
        place = {j: i for i, j in pairs}
        return all(j in place and place[j] - j == place.get(phrase[0], -1) - phrase[0] for phrase in self.telling[name] for j in phrase)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(wording's name, coverage, first, last character)`` of matches that no longer match overlaps."""
        words = [w.lower() for w in WORD.findall(text)]
        seen = [i for i, w in enumerate(words) if w in self.seeds]
        matches, done = [], defaultdict(lambda: -1)
        for i in seen:
            for name, j in self.seeds[words[i]]:
                if i <= done[name]:
                    continue
                wording = self.words[name]
                slack = len(wording) // 4 + 1
                start = max(i - j - slack, done[name] + 1, 0)
                pairs = align(words[start:i - j + len(wording) + slack], wording)
                if pairs and len(pairs) >= self.coverage * len(wording) and self._tells(name, pairs):
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    matches.append((len(pairs), first, last, name, len(pairs) / len(wording)))
                    done[name] = last
        if not matches:
            return []
        places = [m.span() for m in WORD.finditer(text)]
        free, kept = set(range(len(words))), []
        for _, first, last, name, share in sorted(matches, key=lambda m: (-m[0], -m[4], m[1], m[3])):
            if free.issuperset(range(first, last + 1)):
                free.difference_update(range(first, last + 1))
                kept.append((name, share, places[first][0], places[last][1]))
        return sorted(kept, key=lambda m: m[2])


def scan_licences(docs: DataFrame, wordings: Mapping[str, str] = WORDINGS, coverage: float = 0.8) -> DataFrame:
    """``doc_id, licence, coverage, first, last, notice``: every licence notice in ``docs`` (``doc_id, text``).

    Characters ``first`` to ``last`` of the text are ``notice``. Letters and digits form words; case
    and punctuation do not matter. Of overlapping matches the one with most words in place stays. A text that
    is null, empty or without a notice gives no row; repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(wordings, coverage)
        for batch in batches:
            rows = [(k, *found, text[found[2]:found[3]]) for k, text in enumerate(batch.column("text").to_pylist()) if text
                    for found in scanner.scan(text)]
            row, licence, share, first, last, notice = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "licence": pa.array(licence, pa.string()),
                "coverage": pa.array(share, pa.float64()), "first": pa.array(first, pa.int64()),
                "last": pa.array(last, pa.int64()), "notice": pa.array(notice, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, licence string, coverage double, first long, last long, notice string")
