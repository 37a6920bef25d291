import hashlib
import random
from collections import defaultdict

import pytest

from shelfwise.llm import prefixes


def expected(turns, ids=()):
    """Every prefix of every conversation, kept in a dictionary."""
    whole = {i: [] for i in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        whole.setdefault(conv_id, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, steps in whole.items():
        for depth in range(len(steps) + 1):
            members[tuple(steps[:depth])].append(conv_id)
    found = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(own) if len(whole[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def trie(spark, turns, ids=None):
    schema = "conv_id long, turn long, role string, text string, node string"
    rows = spark.createDataFrame([(*t, "extra") for t in turns], schema).repartition(3)
    given = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefixes.prefix_trie(rows, given).collect()), key=str)


@pytest.mark.parametrize("longest", [6, 23])
def test_equals_all_prefixes(spark, longest):
    chance = random.Random(longest)
    turns = []
    for conv_id in range(60):
        # Made-up turns with few different texts, so that many prefixes are shared.
        for turn in range(chance.randint(1, longest)):
            likely = chance.random() < 0.9
            turns.append((conv_id, turn, "user", "same words here" if likely else chance.choice(["a b", "", None, "é ü"])))
    turns += [(100, None, None, "x"), (100, None, "user", None), (100, 1, "user", "x"), (100, 1, "user", "x"), (101, 0, "us", "erx"), (102, 0, "user", "x")]
    ids = [*range(60), 100, 101, 102, 500, 501]
    assert trie(spark, turns, ids) == expected(turns, ids)


def test_no_turns(spark):
    assert trie(spark, []) == trie(spark, [], []) == []
    assert trie(spark, [], [3, 2]) == expected([], [2, 3])


def test_ends_of_a_node_with_many_members(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "RETURNED", 7)
    turns = [(i, 0, "user", "hello") for i in range(90, 200)]
    assert trie(spark, turns) == expected(turns)
