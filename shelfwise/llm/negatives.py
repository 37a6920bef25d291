"""Hard negatives for contrastive training, by exact integer similarity.

Vectors are rounded down to integers, and the score of two of them is their
inner product. An anchor's positives are the best-scoring vectors of its own
label; the negatives of each positive are the best-scoring vectors of other
labels whose score lies in a window below that of the positive.

Scores are exact although the work is done by single-precision matrix products:
the components are taken modulo several small primes, one product is computed
for each prime, and the Chinese remainder theorem puts the signed scores
together again. As many primes are used as the largest possible score needs.

Anchors are compared with all vectors in tiles: a block of at most ``BLOCK``
anchors is held by a task while its part of the vectors streams past. A task
keeps the best few of each anchor, so what tasks return does not grow with the
vectors.

Defined results: rows with a null id, label or vector, or with a null or
non-finite component, take no part. Shorter vectors count as filled up with
zeros. Rows that repeat an id count once, with the smallest label and vector.
Equal scores are ordered by id. Vectors whose scores could pass 10^16 are
refused with an error. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Components are multiplied by this before they are rounded down.
SCALE = 256
#: Anchors that a task holds at once.
BLOCK = 8192
#: Scores that are computed at once.
CELLS = 1 << 20
#: The largest primes below 256, so that 1,024 products of residues stay exact in single precision.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
#: Components multiplied before the residues are reduced again.
SUMMED = 1024
#: Positives per anchor and negatives per positive.
POSITIVES, NEGATIVES = 5, 10
#: What a negative scores at least and at most, in per cent of the positive's score.
SCORED = (30, 90)


def primes_for(bound: int) -> tuple[int, ...]:
    """The primes whose product tells all integers from ``-bound`` to ``bound`` apart."""
    for count in range(1, len(PRIMES) + 1):
        if prod(PRIMES[:count]) > 2 * bound:
            return PRIMES[:count]
    raise ValueError(f"scores up to {bound} are too large to be computed exactly; use a smaller scale")


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Values (integers in floating point) modulo ``prime``, close to zero."""
    return values - prime * np.rint(values / prime)


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [centred(vectors, p).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of ``left`` and ``right``, given by their residues, as int64."""
    total, modulus = np.int64(0), 1
    for a, b, prime in zip(left, right, primes):
        product = np.zeros((len(a), len(b)), np.float32)
        for k in range(0, a.shape[1], SUMMED):
            product = centred(product + a[:, k : k + SUMMED] @ b[:, k : k + SUMMED].T, np.float32(prime))
        # The digit that makes the number so far agree with this residue as well.
        digit = (product.astype(np.int64) - total) % prime * pow(modulus, -1, prime) % prime
        total, modulus = total + modulus * digit, modulus * prime
    return np.where(total > modulus // 2, total - modulus, total)


class Best:
    """The ``k`` best scores for each of ``queries`` queries; equal scores are ordered by id."""

    def __init__(self, queries: int, k: int):
        self.k, self.lowest = k, np.full(queries, np.iinfo(np.int64).min)
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Take in a column of scores per query where ``allowed``."""
        allowed = allowed & (scores >= self.lowest)
        if len(ids) > self.k:
            shown = np.where(allowed, scores, np.iinfo(np.int64).min)
            allowed &= scores >= np.partition(shown, -self.k, axis=0)[-self.k]
        row, query = np.nonzero(allowed)
        if not len(row):
            return
        query, score, found = (np.concatenate(pair) for pair in ((self.query, query), (self.score, scores[row, query]), (self.id, ids[row])))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.score, self.id = query[kept], score[kept], found[kept]
        full = rank[kept] == self.k - 1
        self.lowest[self.query[full]] = self.score[full]


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rounded components of a column of vectors, filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * rows)


class Tile:
    """A block of anchors that vectors stream past."""

    def __init__(self, anchors: list[tuple], primes: tuple[int, ...], k: int, same_label: bool):
        self.ids, self.labels, vectors, self.wants = (list(column) for column in zip(*anchors))
        self.primes, self.same_label = primes, same_label
        self.vectors = residues(np.stack(vectors), primes)
        low, high = np.int64(1), np.int64(0)  # no score lies between these
        self.slots = []
        for slot in range(max(map(len, self.wants))):
            bounds = [(w[slot]["low"], w[slot]["high"]) if slot < len(w) else (low, high) for w in self.wants]
            self.slots.append((*np.array(bounds, np.int64).T, Best(len(anchors), k)))

    def pass_by(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        step = max(CELLS // len(self.ids), 1)
        for k in range(0, len(ids), step):
            part = slice(k, k + step)
            scores = exact_products(residues(vectors[part], self.primes), self.vectors, self.primes)
            fits = (labels[part, None] == np.array(self.labels)) == self.same_label
            fits &= ids[part, None] != np.array(self.ids)
            for low, high, best in self.slots:
                best.offer(ids[part], scores, fits & (low <= scores) & (scores <= high))

    def found(self) -> Iterator[dict]:
        for slot, (_, _, best) in enumerate(self.slots):
            for query, score, found in zip(best.query.tolist(), best.score.tolist(), best.id.tolist()):
                want = self.wants[query][slot]
                yield {"anchor_id": self.ids[query], "positive_id": want["positive_id"], "positive_score": want["positive_score"], "id": found, "score": score}


def best_matches(vectors: DataFrame, anchors: DataFrame, sizes: dict, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors for each entry of an anchor's ``wants``.

    ``vectors`` and ``anchors`` have id, label and vector. ``wants`` lists
    positive_id, positive_score and the range (low, high) that scores must lie in.
    ``sizes`` holds the longest vector, the largest component and the number of anchors.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = ceil(sizes["anchors"] / BLOCK) or 1
    parts = ceil(tasks / blocks)
    width, primes = max(sizes["width"] or 0, 1), primes_for((sizes["width"] or 0) * (SCALE * int(sizes["largest"] or 0) + SCALE) ** 2)
    part, block = (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)) for salt, n in ((1, parts), (2, blocks)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = anchors.select("id", "label", "vector", "wants", block.alias("block"), every(parts).alias("part"))
    passing = vectors.select("id", "label", "vector", F.lit(None).alias("wants"), every(blocks).alias("block"), part.alias("part"))
    columns = [(F.col("block") * parts + F.col("part")).alias("tile"), "wants", "id", "label", "vector"]
    rows = held.select(*columns, F.lit(0).alias("kind")).union(passing.select(*columns, F.lit(1).alias("kind")))
    rows = rows.repartition(tasks, "tile").sortWithinPartitions("tile", "kind", "id", "label", "vector")

    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, anchors, tile, last = None, [], None, None
        for batch in batches:
            tiles, kinds, ids, labels = (batch.column(c).to_numpy() for c in ("tile", "kind", "id", "label"))
            components = matrix(batch.column("vector"), width)
            # Only the first row of an id counts; the rows are sorted.
            keys = np.stack([tiles, kinds, ids], axis=1)
            first = np.any(np.diff(keys, axis=0, prepend=keys[:1]) != 0, axis=1)
            first[:1] = last is None or np.any(keys[0] != last)
            last = keys[-1] if len(keys) else last
            starts = np.flatnonzero(np.any(np.diff(keys[:, :2], axis=0, prepend=keys[:1, :2] - 1) != 0, axis=1))
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                rows = start + np.flatnonzero(first[start:end])
                if tiles[start] != place:
                    if tile:
                        yield pa.RecordBatch.from_pylist(list(tile.found()), schema=arrow)
                    place, anchors, tile = tiles[start], [], None
                if kinds[start] == 0:
                    wants = batch.column("wants").take(pa.array(rows)).to_pylist()
                    anchors += zip(ids[rows].tolist(), labels[rows].tolist(), components[rows], wants)
                elif anchors:
                    tile = tile or Tile(anchors, primes, k, same_label)
                    tile.pass_by(ids[rows], labels[rows], components[rows])
        if tile:
            yield pa.RecordBatch.from_pylist(list(tile.found()), schema=arrow)

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and the scores of both, for all rows where ``anchor`` holds.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; ``anchor``
    is a condition on vec_id.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    largest = F.array_max(F.transform("vector", F.abs))
    sizes = rows.agg(F.max(F.size("vector")).alias("width"), F.max(largest).alias("largest"), F.count_if("anchor").alias("anchors")).first().asDict()

    anchors, others = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    score = lambda x: F.lit(x).cast("long")
    whole = F.struct(F.col("id").alias("positive_id"), score(0).alias("positive_score"), score(-(1 << 62)).alias("low"), score(1 << 62).alias("high"))
    positives = best_matches(others, anchors.withColumn("wants", F.array(whole)), sizes, POSITIVES, same_label=True)

    least, most = SCORED
    # Below zero, the window is empty.
    window = F.struct(F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.expr(f"({least} * score + 99) div 100").alias("low"), F.expr(f"{most} * score div 100").alias("high"))
    wants = positives.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window).alias("wants"))
    asking = anchors.join(wants.withColumnRenamed("anchor_id", "id"), "id")
    found = best_matches(others, asking, sizes, NEGATIVES, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
