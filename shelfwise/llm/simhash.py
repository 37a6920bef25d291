"""Near duplicates by SimHash: 64-bit fingerprints that differ in few bits.

A fingerprint holds, for each bit, what most shingle hashes of the text say.
Fingerprints within ``distance`` bits are found with a binary trie joined with
itself: pairs of nodes are followed down together, differing bits add up, and a
pair is dropped as soon as they exceed the budget. To spread that over a
cluster, the 64 bits are cut into ``distance + 1`` blocks; two fingerprints in
reach of each other agree in one of them, so each block value gets a trie of
its own. Only different fingerprints enter, and every trie returns a spanning
forest of its links, never all pairs of a group.

Defined results: null text counts as empty. A text without words has
fingerprint 0, which links like any other. Repeated rows share their result. A
null doc_id never names a component unless no other id is in it. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import add_columns, free_name, pinned, read_documents
from shelfwise.llm.components import components

BITS = 64
#: Seed of the shingle hash; part of the fingerprint's definition.
SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 15
#: Node pairs of a trie that are followed down at once.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased text over runs of ``shingle`` words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), COUNTED):
        part = hashes[start : start + COUNTED].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """Replace ``text`` by its fingerprint as 16 hexadecimal digits."""

    def compute(texts: list[str | None]) -> list[list[str]]:
        return [[f"{fingerprint(t, shingle):016x}" for t in texts]]

    return add_columns(docs, ["text"], f"`{name}` string", compute, drop=["text"])


class Forest:
    """Components of positions 0..n-1 under the links found so far."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.links = [np.zeros((0, 2), np.int64)]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add links; those that connect two components so far are kept."""
        while len(a):
            low, high = np.minimum(self.label[a], self.label[b]), np.maximum(self.label[a], self.label[b])
            apart = low != high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            # One link for each upper component, so that no circle closes.
            high, first = np.unique(high, return_index=True)
            self.links.append(np.stack([a[first], b[first]], axis=1))
            parent = np.arange(len(self.label))
            parent[high] = low[first]
            while not np.array_equal(up := parent[parent], parent):
                parent = up
            self.label = parent[self.label]

    def uniform_until(self) -> np.ndarray:
        """For each position, the end of the run of equal labels that it lies in."""
        ends = np.flatnonzero(np.diff(self.label, append=-1)) + 1
        return ends[np.searchsorted(ends, np.arange(len(self.label)), side="right")]


def linked(values: np.ndarray, distance: int, prefix: int = 0) -> np.ndarray:
    """A spanning forest of the pairs of ``values`` (sorted, unique) within ``distance`` bits.

    Only values that agree in the first ``prefix`` bits are compared. A trie
    node is a range of the sorted values with a common prefix. The traversal
    runs for budgets 1, 2, ... in turn; node pairs that already lie in one
    component are not entered again, which keeps dense groups cheap.
    """
    forest = Forest(len(values))
    if len(values) < 2:
        return np.zeros((0, 2), np.int64)
    leading = values >> np.uint64(BITS - prefix) if prefix else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], leading[1:] != leading[:-1]]))
    ends = np.append(starts[1:], len(values))
    roots = np.stack([starts, ends, starts, ends, np.zeros_like(starts)], axis=1)[ends - starts > 1]
    for budget in range(1, distance + 1):
        until = forest.uniform_until()
        todo = [(prefix, roots)]
        while todo:
            depth, pairs = todo.pop()
            same = (forest.label[pairs[:, 0]] == forest.label[pairs[:, 2]]) & (until[pairs[:, 0]] >= pairs[:, 1]) & (until[pairs[:, 2]] >= pairs[:, 3])
            pairs = pairs[~same]
            if depth == BITS:
                forest.join(pairs[:, 0], pairs[:, 2])
                until = forest.uniform_until()
                continue
            if len(pairs) > FRONTIER:
                todo += [(depth, half) for half in np.array_split(pairs, 2)]
            elif len(pairs):
                todo.append((depth + 1, descend(values, pairs, depth, budget)))
    return np.concatenate(forest.links)


def descend(values: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Children of node pairs (start, end, start, end, differing bits) within the budget."""
    bit = np.uint64(1 << (BITS - 1 - depth))
    set_before = np.concatenate([[0], np.cumsum((values & bit) != 0)])
    a, a_end, b, b_end, apart = pairs.T
    a_mid, b_mid = (end - (set_before[end] - set_before[start]) for start, end in ((a, a_end), (b, b_end)))
    itself = a == b
    found = [
        np.stack([a, a_mid, b, b_mid, apart], axis=1),
        np.stack([a_mid, a_end, b_mid, b_end, apart], axis=1),
        np.stack([a, a_mid, b_mid, b_end, apart + 1], axis=1),
        np.stack([a_mid, a_end, b, b_mid, apart + 1], axis=1)[~itself],
    ]
    children = np.concatenate(found)
    filled = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
    alone = (children[:, 0] == children[:, 2]) & (children[:, 1] - children[:, 0] == 1)
    return children[filled & ~alone & (children[:, 4] <= budget)]


def link_blocks(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the ids of near fingerprints.

    Each fingerprint is turned so that one block after the other leads. Values
    that agree in the leading block meet in one task, which joins the tries of
    all its block values at once.
    """
    cuts = np.linspace(0, BITS // 4, distance + 2).round().astype(int).tolist()  # in hexadecimal digits
    turned = F.array(*(
        F.struct(
            F.lit(end - start).alias("digits"),
            F.concat(F.substring("fingerprint", start + 1, BITS // 4), F.substring("fingerprint", 1, start)).alias("value"),
            F.lit(start).alias("start"),
        )
        for start, end in zip(cuts, cuts[1:])
    ))
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.select("id", F.explode(turned).alias("turned")).select("id", "turned.*")
    spread = spread.withColumn("share", F.pmod(F.xxhash64("start", F.expr("left(value, digits)")), F.lit(tasks)))

    def join_group(group: pd.DataFrame) -> pd.DataFrame:
        values = np.array([int(x, 16) for x in group["value"]], np.uint64)
        order = np.argsort(values)
        ids = group["id"].to_numpy()[order]
        found = linked(values[order], distance, 4 * int(group["digits"].iloc[0]))
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return spread.groupBy("start", "share").applyInPandas(join_group, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id within reach."""
    prints = pinned(with_fingerprints(docs.select("doc_id", "text"), shingle))
    different = pinned(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = components(link_blocks(different.where("id IS NOT NULL"), distance))
    named = different.join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, root))


def keep_one_of_each(spark, docs: DataFrame, root: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id.

    Rows that repeat the id of a kept document go too. Rows without an id
    cannot be named as a copy and stay.
    """
    found = near_duplicates(docs)
    kept = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    single = docs.join(kept.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.union(repeated).union(docs.where("doc_id IS NULL")).select(*docs.columns)
