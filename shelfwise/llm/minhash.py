"""Document fingerprints by MinHash, and near duplicates through them.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash functions, the
lowest value over the text's runs of five words. The share of equal values in
two fingerprints estimates how many of the texts' word runs are common to both
(their Jaccard similarity), within about 0.04.

For near duplicates, fingerprints are cut into bands. Texts that agree in a
band are compared run by run, first with the first text of that band, then with
more and more others, until every two of them are compared or in one component.
A group of copies thus takes one comparison each; only texts that agree in a
band and are not alike are compared in all pairs.

Defined results: null text counts as empty. Words are runs of anything but
ASCII white space. A text of fewer than five words has one run, all its words;
texts without words have equal fingerprints and likeness 1. Repeated rows share
their results. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import add_columns, pinned
from shelfwise.llm.components import components

PERMUTATIONS = 128
RUN = 5
BANDS = 32
#: Word runs that are permuted at once.
PERMUTED = 2048
_random = np.random.default_rng(1)
#: h(x) = (a * x + b) mod 2^64, of which the upper half counts; a is odd.
FACTORS = _random.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, PERMUTATIONS, np.uint64)


def word_runs(text: str | None) -> np.ndarray:
    """32-bit hashes of the different runs of ``RUN`` words."""
    words = np.fromiter(map(xxhash.xxh64_intdigest, (text or "").encode("utf-8", "replace").split()), np.uint64)
    length = min(RUN, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        runs = (runs ^ words[k : len(words) - length + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    runs = np.sort(runs & np.uint64(0xFFFFFFFF))
    return runs[np.diff(runs, prepend=runs[0] + np.uint64(1)) != 0]


def signature(text: str | None) -> np.ndarray:
    """Lowest value of the text's word runs under each permutation."""
    runs, lowest = word_runs(text), np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    for start in range(0, len(runs), PERMUTED):
        permuted = runs[start : start + PERMUTED, None] * FACTORS
        permuted += OFFSETS
        np.minimum(lowest, permuted.min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype(">u4")


def with_fingerprints(df: DataFrame, texts: dict[str, str], likeness: dict[str, str] | None = None) -> DataFrame:
    """Replace text columns by fingerprints in hexadecimal digits.

    ``texts`` maps each text column to the name of its fingerprint. For columns
    in ``likeness``, a further column of the given name says how like their
    fingerprint is to that of the first text column, from 0 to 1.
    """
    compared = likeness or {}
    columns = list(texts)

    def compute(*values: list[str | None]) -> list[list]:
        # Texts that stand in several columns or rows are hashed once.
        found = {t: signature(t) for t in {t for column in values for t in column}}
        shown = {t: s.tobytes().hex() for t, s in found.items()}
        first = [found[t] for t in values[0]]
        alike = [[float(np.mean(a == found[t])) for a, t in zip(first, values[columns.index(c)])] for c in compared]
        return [[shown[t] for t in column] for column in values] + alike

    schema = [f"`{name}` string" for name in texts.values()] + [f"`{name}` double" for name in compared.values()]
    return add_columns(df, columns, ", ".join(schema), compute, drop=columns)


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id and component_id, the smallest doc_id that verified links lead to.

    A link joins two texts whose word runs have a Jaccard similarity of
    ``similarity`` or more.
    """

    def compute(texts: list[str | None]) -> list[list]:
        width = PERMUTATIONS // BANDS * 4
        marks = [signature(t).tobytes() for t in texts]
        bands = [[xxhash.xxh64_intdigest(m[k : k + width], k) - (1 << 63) for k in range(0, len(m), width)] for m in marks]
        return [bands, [word_runs(t).astype(np.int64) for t in texts]]

    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    texts = keyed.groupBy("text_hash").agg(F.min("doc_id").alias("id"), F.min("text").alias("text")).where("id IS NOT NULL")
    hashed = pinned(add_columns(texts, ["text"], "bands array<long>, runs array<long>", compute, drop=["text"]))
    runs = lambda side: hashed.select(F.col("id").alias(side), F.col("runs").alias(f"runs_{side}"))
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    either = F.size("runs_a") + F.size("runs_b") - both
    named = hashed.select(F.col("id").alias("node"), F.col("id").alias("component")).where("false")
    members, heads = hashed.select("id", F.explode("bands").alias("band"), F.col("id").alias("component")), 0
    while True:
        # Bands whose texts are not yet in one component; their heads meet all others and leave.
        sizes = members.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        drawn = F.pmod(F.xxhash64("id", "band"), F.lit(1 << 20)) * F.col("size") < F.lit(heads << 20)
        marked = members.join(sizes.where("low < high"), "band").withColumn("head", (F.col("id") == F.col("first")) | drawn)
        marked = pinned(marked.select("band", "id", "component", "head"))
        if marked.isEmpty():
            break
        leading = marked.where("head").select("band", F.col("id").alias("a"), F.col("component").alias("component_a"))
        pairs = leading.join(marked, "band").where("component != component_a AND (NOT head OR a < id)")
        pairs = pairs.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
        alike = pairs.join(runs("a"), "a").join(runs("b"), "b").where(both >= similarity * either).select("a", "b")
        # A component's star of links stands for all links found in it so far.
        named = components(named.select(F.col("component").alias("a"), F.col("node").alias("b")).union(alike))
        left = marked.where("NOT head").select("id", "band").join(named.withColumnRenamed("node", "id"), "id", "left")
        members, heads = left.select("id", "band", F.coalesce("component", "id").alias("component")), max(1, 2 * heads)
    groups = hashed.join(named.withColumnRenamed("node", "id"), "id", "left")
    found = groups.select("text_hash", F.coalesce("component", "id").alias("component_id"))
    return keyed.select("doc_id", "text_hash").join(found, "text_hash", "left").select("doc_id", "component_id")
