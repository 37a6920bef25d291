import random

import numpy as np

from shelfwise.llm import minhash


def runs(text):
    words = text.split()
    return set(zip(*(words[k:] for k in range(5))))


def test_likeness_estimates_jaccard_similarity(spark, table):
    chance, rows = random.Random(7), []
    for i in range(60):
        words = [f"w{chance.randrange(10**6)}" for _ in range(400)]
        cut = chance.randrange(400)
        rows.append((i, " ".join(words), " ".join(words[:cut] + [w + "x" for w in words[cut:]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    found = minhash.with_fingerprints(docs, {"text": "a", "other": "b"}, {"other": "near"}).orderBy("doc_id").collect()
    truth = [len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for _, a, b in rows]
    errors = np.array([r.near for r in found]) - truth
    assert abs(errors.mean()) < 0.02 and abs(errors).max() < 0.2


def test_odd_texts(table):
    texts = [None, "", " \n", "one", "one", "two words", "long " * 100000 + "end"]
    found = [r.f for r in minhash.with_fingerprints(table(texts), {"text": "f"}).orderBy("doc_id").collect()]
    assert found[0] == found[1] == found[2] and found[3] == found[4] and len(set(found)) == 4
    assert minhash.with_fingerprints(table(texts).where("false"), {"text": "f"}).count() == 0


def test_near_duplicates_match_comparing_all_pairs(table):
    chance = random.Random(8)
    bases = [[f"w{chance.randrange(10**6)}" for _ in range(200)] for _ in range(5)]
    texts = []
    for _ in range(60):
        words = list(chance.choice(bases))
        for _ in range(chance.choice([0, 0, 1, 2, 40])):
            words[chance.randrange(200)] = "changed"
        texts.append(" ".join(words))
    top = list(range(1, 61))
    for _ in range(8):
        for i, a in enumerate(texts):
            for j, b in enumerate(texts):
                if len(runs(a) & runs(b)) >= 0.8 * len(runs(a) | runs(b)):
                    top[i] = top[j] = min(top[i], top[j])
    found = minhash.near_duplicates(table([*texts, None, ""])).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [*top, 61, 61]
    assert minhash.near_duplicates(table(texts).where("false")).count() == 0


def test_finds_a_link_between_texts_that_are_unlike_the_first_of_each_band(table):
    words = [f"word{i}" for i in range(400)]
    # Each lacks a stretch, too long to be a near duplicate of the whole, and some lack none of the words that decide a band.
    shortened = [" ".join(words[:k] + words[k + 92 :]) for k in range(0, 309, 4)]
    texts = [*shortened, " ".join(words), " ".join([*words, "end"])]
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(table(texts)).collect()}
    assert found == {k: 1 if k <= len(shortened) else len(shortened) + 1 for k in range(1, len(texts) + 1)}
