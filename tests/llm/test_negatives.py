import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import negatives


def expected(rows):
    """Every anchor against every vector, in Python integers."""
    usable = {}
    for i, v, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(i, ([math.floor(256 * x) for x in v], label))
    found = []
    for a, (vector, label) in usable.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (v, _) in usable.items() if i != a)
        for positive, p in [(-s, i) for s, i in scores if usable[i][1] == label][:5]:
            fits = [(-s, i) for s, i in scores if usable[i][1] != label and 30 * positive <= -100 * s <= 90 * positive]
            found += [(a, p, rank, i, positive, s) for rank, (s, i) in enumerate(fits[:10], 1)]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("extra"))
    return sorted(map(tuple, negatives.mine_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).collect()))


def test_products_are_exact():
    chance = np.random.default_rng(3)
    for top, width in ((150, 64), (4000, 3000), (1 << 20, 50)):
        a, b = (chance.integers(-top, top, (n, width)) for n in (7, 9))
        primes = negatives.primes_for(width * top * top)
        found = negatives.exact_products(*(negatives.residues(x.astype(float), primes) for x in (a, b)), primes)
        assert np.array_equal(found, a @ b.T)
    with pytest.raises(ValueError):
        negatives.primes_for(1 << 60)


def test_equals_a_search_of_all_pairs(spark, monkeypatch):
    chance = random.Random(5)
    centres = [[chance.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + chance.gauss(0, 0.4) for x in chance.choice(centres)], chance.randrange(3)) for i in range(-40, 400)]
    rows += [(i, centres[0], i % 3) for i in range(400, 460)]  # ties
    rows += rows[:30] + [(500, None, 1), (510, [1.0, None], 1), (520, [1.0, math.nan], 1), (530, [math.inf], 1), (540, [1.0], None)]
    rows += [(550, [2.0, 1.0], 1), (560, [], 2), (None, [1.0], 1)]
    assert mined(spark, rows) == expected(rows)
    monkeypatch.setattr(negatives, "BLOCK", 20)
    assert mined(spark, rows) == expected(rows)
    assert mined(spark, rows[:1]) == mined(spark, []) == []
