import random
import re
import string

import numpy as np
import pytest

from shelfwise.llm import jaccard


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def expected(docs):
    """Components over the links of all pairs."""
    sets = {i: shingles(t) for i, t in docs}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                top[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def groups(spark, docs):
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string")
    found = jaccard.near_duplicates(rows.repartition(4)).collect()
    assert len(found) == len(docs)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


def test_linked_sets_share_a_subset():
    """Sets of all sizes at the edge of the allowed difference."""
    chance = np.random.default_rng(1)
    costs = chance.integers(0, 9, jaccard.CELLS).astype(np.uint16)
    for size in [*range(1, 120), 500, 3000]:
        for _ in range(5):
            runs = np.unique(chance.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
            # Partners with runs taken out, added, or both, as many as allowed.
            for taken in {0, size // 9, size // 5}:
                added = next(n for n in range(size, -1, -1) if 5 * (size - taken) >= 4 * (size + n)) if 5 * (size - taken) >= 4 * size else 0
                other = np.unique(np.append(runs[taken:], chance.integers(0, 1 << 63, added).astype(np.uint64)))
                assert np.intersect1d(jaccard.subsets(runs, costs), jaccard.subsets(other, costs)).size


def test_sketches_never_differ_in_more_bits_than_sets_in_runs(spark):
    chance = np.random.default_rng(2)
    rows = []
    for size in (1, 2, 64, 65, 128, 130, 1025, 4000):
        runs = chance.integers(0, 1 << 63, size).astype(np.uint64)
        other = np.append(runs[size // 10 :], chance.integers(0, 1 << 63, size // 12).astype(np.uint64))
        far = chance.integers(0, 1 << 63, size).astype(np.uint64)
        rows += [(size // 10 + size // 12, *(jaccard.odd_cells(x).tolist() for x in pair)) for pair in ((runs, other), (other, runs), (runs, runs[size // 10 :]))]
        assert size < 60 or sum(int(x).bit_count() for x in (jaccard.odd_cells(runs) ^ jaccard.odd_cells(far)).view(np.uint64)) > size // 3
    found = spark.createDataFrame(rows, "apart long, a array<long>, b array<long>").select("apart", jaccard.differing_bits("a", "b").alias("bits")).collect()
    assert all(r.bits <= r.apart for r in found)


@pytest.mark.parametrize("words", [12, 60])
def test_equals_a_comparison_of_all_pairs(spark, words):
    chance = random.Random(words)
    word = lambda: f"W{chance.randrange(3000)}"
    passage, texts = [word() for _ in range(words // 2)], []
    for _ in range(40):
        base = [word() for _ in range(chance.randint(1, words))]
        base += passage if chance.random() < 0.5 else []
        for _ in range(chance.randint(1, 6)):
            copy = list(base)
            for _ in range(chance.randint(0, 2)):
                copy[chance.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: len(copy) - chance.randint(0, 2)]).swapcase())
    texts += [None, "", " \n", "One", "one", "É one", "é one", "same " * 400, "same " * 9]
    docs = list(zip(chance.sample(range(5000), len(texts)), texts))
    assert groups(spark, docs) == expected(docs)


def test_copies_too_far_apart_to_link_are_not_compared_in_pairs(spark, monkeypatch):
    """Copies of one text, made up for the test, with a fifth of the runs changed in each."""
    chance = random.Random(3)
    base, compared = [f"w{k}" for k in range(150)], []
    verified = jaccard.verified_components

    def counting(members, alike):
        def counted(pairs):
            compared.append(pairs.count())
            return alike(pairs)

        return verified(members, counted)

    monkeypatch.setattr(jaccard, "verified_components", counting)
    texts = []
    for number in range(300):
        copy = list(base)
        for place in chance.sample(range(5, 145, 5), 6):
            copy[place] = f"own{number}"
        texts.append(" ".join(copy))
    docs = list(enumerate([*texts, texts[0] + " end"]))
    assert groups(spark, docs) == expected(docs)
    assert 0 < sum(compared) < len(docs)


def test_repeated_and_missing_rows(spark):
    docs = [(7, "a b c d e f"), (7, "a b c d e f"), (9, "A b c d e f"), (None, "a b c d e f"), (None, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = sorted(map(tuple, jaccard.near_duplicates(rows).collect()), key=str)
    assert found == [(7, 2, 7), (7, 2, 7), (9, 2, 7), (None, 0, None), (None, 2, 7)]
    assert jaccard.near_duplicates(rows.where("false")).count() == 0


def test_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.document_groups(spark, root).collect()} == expected(docs)
