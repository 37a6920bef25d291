import random

import numpy as np
import xxhash

from shelfwise.llm import simhash
from shelfwise.llm.components import components


def classes(values, distance):
    """Smallest position in reach of each value, by comparing all pairs."""
    top = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance:
                    top[i] = top[j] = min(top[i], top[j])
    return top


def test_fingerprint_counts_bits_of_all_shingles():
    text = "A b\tC  d É"
    shingles = ["a b c", "b c d", "c d É"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text, 3) == expected
    assert simhash.fingerprint("Only", 3) == xxhash.xxh64_intdigest("only", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_trie_join_finds_the_classes_of_all_pairs():
    chance = random.Random(2)
    for _ in range(25):
        bases, values = [chance.getrandbits(64) for _ in range(4)], set()
        for _ in range(40):
            value = chance.choice(bases)
            for _ in range(chance.randint(0, 6)):
                value ^= 1 << chance.randrange(64)
            values.add(value)
        values = sorted(values)
        links = simhash.linked(np.array(values, np.uint64), 3)
        expected = classes(values, 3)
        assert all((values[i] ^ values[j]).bit_count() <= 3 for i, j in links)
        assert len(links) == len(values) - len(set(expected))


def test_components_of_chains_circles_and_loops(spark):
    links = [(i + 1, i) for i in range(30, 45)] + [(1, 2), (2, 3), (3, 1), (1, 2), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 30 for i in range(30, 46)} | {1: 1, 2: 1, 3: 1}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_match_brute_force_on_documents(spark, data_dir):
    found = simhash.document_groups(spark, f"{data_dir}/sf0.001").orderBy("doc_id").collect()
    expected = classes([int(r.fingerprint, 16) for r in found], 3)
    assert [r.component_id for r in found] == [found[i].doc_id for i in expected]


def test_stage_keeps_one_of_each_group(spark, table):
    text = " ".join(f"word{i}" for i in range(300))
    docs = table([text, text, "other words are here", None, "", text.upper(), "long " * 60000], "component_id")
    kept = simhash.keep_one_of_each(spark, docs.union(docs.where("doc_id = 1")), "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7]
    assert simhash.keep_one_of_each(spark, docs.where("false"), "").count() == 0
