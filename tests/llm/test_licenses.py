import random
from itertools import combinations

from shelfwise.llm import licenses


def test_alignment_is_in_order_and_finds_the_longest_run_of_anchors():
    chance = random.Random(6)
    for _ in range(300):
        places = chance.sample(range(9), 7)
        pairs = list(enumerate(places))
        longest = max(n for n in range(8) for c in combinations(places, n) if list(c) == sorted(c))
        assert len(licenses.increasing(pairs)) == longest
        a, b = ([chance.choice("abcdefghij") for _ in range(12)] for _ in range(2))
        found = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))
    assert licenses.align(list("abcab"), list("abcab")) == [(i, i) for i in range(5)]


def test_finds_notices_in_whole_texts(spark, table):
    filler = "the work of a license and the version under which it is " * 3000
    texts = [
        f"{filler}. Released under the MIT license! {filler} Licensed under CC BY-NC 4.0.", "released under the terms of the mit license",
        None, "", filler, "Licensed under the Apache License, Version 2.0. " * 2,
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    found = licenses.find_notices(table(texts)).selectExpr("doc_id", "inline(notices)").collect()
    names = sorted((r.doc_id, r.license) for r in found)
    assert names == [(1, "CC-BY-NC-4.0"), (1, "MIT"), (6, "Apache-2.0"), (6, "Apache-2.0"), (7, "GPL-3.0")]
    assert licenses.find_notices(table(texts).where("false")).count() == 0


def test_finds_file_headers_and_full_texts():
    scanner = licenses.Scanner(licenses.templates(), 0.8)
    header = (
        "/* This file is part of a program. It is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "{} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version. */ int main"
    )
    cases = [("General Public License", "3", "GPL-3.0"), ("General Public License", "2", "GPL-2.0"), ("Lesser General Public License", "2.1", "LGPL-2.1")]
    for name, version, expected in cases:
        assert [found[0] for found in scanner.scan(header.format(name, version))] == [expected]
    code = "int x = the + of; " * 300
    for name, texts in licenses.templates().items():
        for text in texts:
            assert [found[0] for found in scanner.scan(f"{code} {text} {code}")] == [name]


def test_finds_every_planted_notice(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    held = spark.read.parquet(f"{root}/documents.parquet").where("text LIKE '%Released under the MIT License.%'")
    found = licenses.document_licenses(spark, root).where("license = 'MIT'")
    assert held.join(found, "doc_id", "left_anti").count() == 0


def test_names_the_license_that_the_text_names():
    scanner = licenses.Scanner(licenses.templates(), 0.8)
    cases = {
        "Released under the BSD License.": ["BSD"],
        "Released under the Apache License.": ["Apache"],
        "released under the license of the university": [],
        "This work is licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "This work is licensed under CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        "Licensed under the GNU General Public License, version 1": ["GPL-1.0"],
        "Licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "Licensed under the GNU Affero General Public License, version 2": [],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0) */": ["MIT", "GPL-2.0"],
        "SPDX-License-Identifier: EUPL-1.2.\nAND so on": ["EUPL-1.2"],
        "SPDX-License-Identifier: ": [],
    }
    assert {text: [found[0] for found in scanner.scan(text)] for text in cases} == cases


def test_agrees_with_a_search_of_every_stretch():
    """A notice is there when some stretch holds its naming words and enough of its words in order."""
    notices = {name: texts[:1] for name, texts in licenses.NOTICES.items() if len(licenses.words_of(texts[0])) < 12}
    scanners = {name: licenses.Scanner({name: texts}, 0.8) for name, texts in notices.items()}
    chance = random.Random(8)

    def in_order(notice, text):
        row = [0] * (len(text) + 1)
        for x in notice:
            above, row = row, [0]
            for j, y in enumerate(text):
                row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        return row[-1]

    for _ in range(1500):
        words = licenses.words_of(chance.choice(list(notices.values()))[0])
        for _ in range(chance.randint(0, 3)):
            k = chance.randrange(len(words))
            words[k : k + 1] = chance.choice([[], ["other"], [words[k], "new"], [chance.choice(["mit", "bsd", "apache", "3", "2", "lesser", "nc"])]])
            words = words or ["none"]
        text = ["before", *words, "after"]
        for name, scanner in scanners.items():
            notice, naming = licenses.words_of(notices[name][0]), [licenses.words_of(run) for run in licenses.NAMING.findall(notices[name][0])]
            room, expected = scanner.templates[0].room, False
            for start in range(len(text)):
                for end in range(start + 1, min(start + room, len(text)) + 1):
                    part = text[start:end]
                    named = all(any(part[k : k + len(run)] == run for k in range(len(part))) for run in naming)
                    expected |= named and part[0] in notice and part[-1] in notice and in_order(notice, part) >= scanner.templates[0].least
            assert bool(scanner.scan(" ".join(text))) == expected, (name, text)
