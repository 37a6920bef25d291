"""License notices in documents, found by patience alignment.

Stretches of a document that hold enough words of a notice are aligned with it:
words that occur once in both are anchors, the longest run of anchors in the
same order stays, and the gaps between them are aligned in the same way. The
share of the notice's words that find a partner is its coverage. Small changes
of wording or punctuation therefore cost little. The words that tell a license
from others (its name, version and variant) have to be there unchanged; they
stand in double brackets.

A license has several templates: the sentences that name it, the headers that it
asks for in source files, and its full text, from ``license_texts``. Licenses
declared in a ``SPDX-License-Identifier`` line are read from it, whatever their
name.

Defined results: words are compared in lower case without punctuation. Null and
empty texts hold no notice. Each notice in a document gets a row, repeated ones
too; where notices overlap, the one with most matched words stands, then the
one with the higher coverage, then the first by name. An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import add_columns, read_documents

WORD = re.compile(r"\w+")
#: Words of a notice that have to stand in the text as they are.
NAMING = re.compile(r"\[\[(.+?)\]\]")
#: A declared license expression: names joined by AND, OR or WITH, perhaps in parentheses.
DECLARED = re.compile(r"\bSPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)")

#: The GNU licenses by name, words before "General" in it, and version.
GNU = [
    ("AGPL-3.0", "Affero ", "3"), ("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
]
GNU_HEADERS = [
    "licensed under the [[GNU {kind}General Public]] License, [[version {version}]]",
    "licensed under the [[GNU {kind}General Public]] License [[v{version}]]",
    "under the terms of the [[GNU {kind}General Public]] License as published by the Free Software Foundation, either [[version {version}]] of the License",
    "under the terms of the [[GNU {kind}General Public]] License [[version {version}]] as published by the Free Software Foundation",
    "is free software; you can redistribute it and/or modify it under the terms of the [[GNU {kind}General Public]] License as published by the Free Software Foundation; either [[version {version}]] of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details.",
    "is free software; you can redistribute it and/or modify it under the terms of the [[GNU {kind}General Public]] License [[version {version}]] as published by the Free Software Foundation. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details.",
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: The notices that common licenses ask to be placed in a work, or are usually named by.
NOTICES = {
    "Apache": ["Released under the [[Apache]] License"],
    "Apache-2.0": [
        "Licensed under the [[Apache]] License, Version [[2.0]]",
        'Licensed under the [[Apache]] License, Version [[2.0]] (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 '
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD": [
        "Released under the [[BSD]] License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSL-1.0": ["Distributed under the [[Boost]] Software License, Version [[1.0]]"],
    "EPL-1.0": ["made available under the terms of the [[Eclipse]] Public License [[v1.0]] which accompanies this distribution"],
    "EPL-2.0": ["made available under the terms of the [[Eclipse]] Public License [[2.0]] which is available at"],
    "MIT": ["Released under the [[MIT]] License"],
    "MIT-text": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-1.1": [
        'The contents of this file are subject to the [[Mozilla]] Public License Version [[1.1]] (the "License"); you may not use this file except in compliance with the License',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the [[Mozilla]] Public License, v. [[2.0]]",
        "This Source Code Form is subject to the terms of the [[Mozilla]] Public License, v. [[2.0]]. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    **{name: [header.format(kind=kind, version=version) for header in GNU_HEADERS] for name, kind, version in GNU},
    **{
        f"CC-{short}-4.0": [
            f"Licensed under [[CC {short} 4.0]]",
            f"licensed under a [[Creative Commons {long} 4.0]] International License",
        ]
        for short, long in CREATIVE_COMMONS.items()
    },
}


def templates() -> dict[str, list[str]]:
    """The notices and the full text of each license."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for file in files("shelfwise.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return found


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def declared(text: str) -> Iterator[tuple[str, int, int]]:
    """(license, first word, end) of each license that ``text`` declares; exceptions after WITH are none."""
    read = place = 0
    for line in DECLARED.finditer(text):
        before = ""
        for name in re.finditer(r"[\w.+-]+", line[1]):
            start = line.start(1) + name.start()
            if name[0] not in ("AND", "OR", "WITH") and before != "WITH" and (size := len(words_of(name[0]))):
                place += len(words_of(text[read:start]))
                yield re.sub(r"(-only|-or-later|\+)?[.-]*$", "", name[0], count=1), place, place + size
                read, place = start + len(name[0]), place + size
            before = name[0]


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that rises in both places; ``pairs`` rise in the first."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [place]
        last[pile : pile + 1] = [k]
    found, k = [], last[-1] if last else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


def align(notice: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in both lists, in rising order."""
    matched, gaps = [], [(0, len(notice), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and notice[a] == text[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and notice[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        left, right = Counter(notice[a:a_end]), Counter(text[b:b_end])
        places = {w: i for i, w in enumerate(text[b:b_end], b) if right[w] == 1}
        anchors = increasing([(i, places[w]) for i, w in enumerate(notice[a:a_end], a) if left[w] == 1 and w in places])
        matched += anchors
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(matched)


class Template:
    """The words of a notice, prepared for comparison."""

    def __init__(self, name: str, words: list[str], naming: list[list[str]], terms: dict[str, int], coverage: float):
        self.name, self.words = name, words
        #: Runs of words that have to stand in the text as they are.
        self.naming = [[terms[w] for w in run] for run in naming]
        self.naming_terms = {term for run in self.naming for term in run}
        self.least, self.room = int(np.ceil(coverage * len(words))), len(words) + len(words) // 4
        #: How often each term occurs; the last place is for words of no notice.
        self.counts = np.bincount([terms[w] for w in words], minlength=len(terms) + 1)
        self.places: dict[str, int] = {}
        for k, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << k

    def named(self, ids: np.ndarray) -> list[np.ndarray]:
        """The places of each naming run in a text, and one beyond its end."""
        found = []
        for run in self.naming:
            size = max(len(ids) - len(run) + 1, 0)
            equal = np.logical_and.reduce([ids[k : k + size] == term for k, term in enumerate(run)])
            found.append(np.append(np.flatnonzero(equal), len(ids) + self.room))
        return found

    def holds_names(self, named: list[np.ndarray], start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray | bool:
        """Whether every naming run stands between ``start`` and ``end``."""
        held = True
        for run, places in zip(self.naming, named):
            held = held & (places[np.searchsorted(places, start)] + len(run) <= end)
        return held

    def starts(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where stretches of ``room`` words begin that hold enough of the notice's words, each as often as it has them."""
        held = places[self.counts[ids[places]] > 0]
        first, last = held[: max(len(held) - self.least + 1, 0)], held[self.least - 1 :]
        starts = first[last - first < self.room]
        if not len(starts):
            return starts
        # A word counts in the stretches that reach it and begin after its n-th last occurrence, n being its count.
        order = np.argsort(ids[held], kind="stable")
        terms, sorted_places = ids[held][order], held[order]
        before = np.arange(len(held)) - self.counts[terms]
        same = (before >= 0) & (terms[before] == terms)
        begin = np.maximum(np.where(same, sorted_places[before], -1), sorted_places - self.room) + 1
        change = np.bincount(np.maximum(begin, 0), minlength=len(ids) + 1) - np.bincount(sorted_places + 1, minlength=len(ids) + 1)
        return starts[np.cumsum(change)[starts] >= self.least]

    def common(self, text: list[str]) -> int:
        """Most words of the notice that ``text`` can hold in order, a bit for each word."""
        full = rest = (1 << len(self.words)) - 1
        for word in text:
            if equal := self.places.get(word):
                hit = rest & equal
                rest = (rest + hit | rest - hit) & full
        return len(self.words) - rest.bit_count()

    def find(self, words: list[str], ids: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(matched words, first word, end) of each place of the notice; ``places`` are those of words of any notice."""
        free, named = 0, self.named(ids)
        if any(len(found) == 1 for found in named):
            return
        starts = self.starts(ids, places)
        for start in starts[self.holds_names(named, starts, starts + self.room)].tolist() if named else starts.tolist():
            if start < free:
                continue
            missing = self.least - self.common(words[start : start + self.room])
            if missing > 0:
                free = start + missing  # each further word adds one at most
                continue
            pairs = align(self.words, words[start : start + self.room])
            if len(pairs) >= self.least and pairs[0][1]:
                start += pairs[0][1]
                pairs = max([(i, j - pairs[0][1]) for i, j in pairs], align(self.words, words[start : start + self.room]), key=len)
            if len(pairs) >= self.least and self.holds_names(named, start + pairs[0][1], start + pairs[-1][1] + 1):
                start, free = start + pairs[0][1], start + pairs[-1][1] + 1
                yield len(pairs), start, free


class Scanner:
    """Finds notices in texts."""

    def __init__(self, notices: dict[str, list[str]], coverage: float):
        listed = [(name, words_of(text), [words_of(run) for run in NAMING.findall(text)]) for name, texts in sorted(notices.items()) for text in texts]
        self.terms = {w: i for i, w in enumerate(sorted({w for _, words, _ in listed for w in words}))}
        self.templates = [Template(name, words, naming, self.terms, coverage) for name, words, naming in listed]

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(notice, coverage, first word, end) of each notice in ``text``."""
        words = words_of(text)
        ids = np.fromiter(map(self.terms.get, words, repeat(len(self.terms))), np.int64, len(words))
        places = np.flatnonzero(ids < len(self.terms))
        found = [(end - start, 1.0, name, start, end) for name, start, end in declared(text or "")]
        present = set(ids[places].tolist())
        # Few texts have the naming words at all; that is cheaper to see than where they stand.
        for template in (t for t in self.templates if t.naming_terms <= present):
            for matched, start, end in template.find(words, ids, places):
                found.append((matched, matched / len(template.words), template.name, start, end))
        kept, taken = [], bytearray(len(words))
        for one in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if not any(taken[one[3] : one[4]]):
                taken[one[3] : one[4]] = b"\1" * (one[4] - one[3])
                kept.append(one)
        return [(name, share, start, end) for _, share, name, start, end in sorted(kept, key=lambda f: f[3])]


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """Replace ``text`` by an array column ``notices`` of what was found in it."""
    scanner = Scanner(notices or templates(), coverage)
    keys = ("license", "coverage", "start_word", "end_word")

    def scan(texts: list[str | None]) -> list[list]:
        return [[[dict(zip(keys, found)) for found in scanner.scan(t)] for t in texts]]

    kind = "array<struct<license:string,coverage:double,start_word:int,end_word:int>>"
    return add_columns(docs, ["text"], f"notices {kind}", scan, drop=["text"])


def document_licenses(spark, root: str) -> DataFrame:
    """Every license notice in every document, with its coverage and place."""
    return find_notices(read_documents(spark, root)).select("doc_id", F.inline("notices"))
