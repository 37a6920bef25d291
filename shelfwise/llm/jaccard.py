"""Exact Jaccard join of documents over their runs of five words.

Two documents link when their sets of word runs have a Jaccard similarity of
``SIMILARITY`` or more, and links lead to components. No link is lost: pairs are
found by the pigeonhole principle and then compared in full.

All runs are put in one order, the rarest in the corpus first. Linked sets share
so many runs that the first one they have in common must come early in both: how
early depends on their sizes. So a set is indexed by its first runs, each with the
largest partner it can lead to, and two sets meet where both runs reach the size of
the other. Edited copies of one text that are too far apart to link have enough runs
of their own to fill these places, however many copies there are, and do not meet.

How common a run is comes from counts in ``CELLS`` cells over all documents; they
only decide the order, never what is found.

Before two sets are compared run by run, a bit sketch of each is: it holds, for
each of about as many cells as there are runs, whether an odd number of runs fall
into it. Sets cannot differ in fewer runs than their sketches do in bits, which
rules out most pairs that share no more than a passage.

Defined results: A-Z are lower-cased, and words are runs of anything but ASCII
white space. A text of fewer than five words has one run, all its words; texts
without words, and null ones, have an empty set and link with nothing. Equal sets
are compared once. Rows that repeat an id each get its result; should their texts
differ, the smallest is compared. A null doc_id
never names a component unless no other id is in it. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.batches import add_columns, pinned, read_documents, slices
from shelfwise.llm.components import verified_components
from shelfwise.llm.passages import run_hashes
from shelfwise.session import written

RUN = 5
#: The least similarity of a link, as a fraction.
SIMILARITY = (4, 5)
#: Cells in which runs are counted.
CELLS = 1 << 18
#: Classes of set sizes for each factor of e.
CLASSES = 24
#: Odd multiplier that turns words into runs.
MIXER = 0xD6E8FEB86659FD93


def word_runs(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``RUN`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.sort(run_hashes(hashes, min(RUN, len(words)), MIXER)) if words else hashes
    return runs[np.diff(runs, prepend=~runs[:1]) != 0]


def subsets(runs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """The rarest runs of a set, in order, by which it is indexed; sets that link share one."""
    part, whole = SIMILARITY
    wanted = len(runs) * (whole - part) // whole + 1 if len(runs) else 0
    return runs[np.lexsort((runs, costs[runs % np.uint64(CELLS)]))[:wanted]].view(np.int64)


def meetings(ranked: DataFrame) -> DataFrame:
    """id, key and meets for every place where a set may meet others; ``ranked`` has id, size, run and its rank.

    Sets of like size form a class. A key names a run, the own class and that of
    the partners, so ``meets`` is the key of the partners.
    """
    part, whole = SIMILARITY
    together = Window.partitionBy("run")
    like = lambda size: F.floor(F.log(size) * CLASSES)
    smallest = F.expr(f"({part} * size + {whole - 1}) div {whole}")
    largest = F.expr(f"({whole} * size - {whole + part} * rank) div {part}")
    shared = ranked.withColumn("low", F.min("id").over(together)).withColumn("high", F.max("id").over(together)).where("low < high")
    classed = shared.withColumn("own", like(F.col("size"))).withColumn("classes", F.collect_set("own").over(together))
    partners = F.filter("classes", lambda other: other.between(like(smallest), like(largest)))
    classed = classed.withColumn("other", F.explode(partners))
    return classed.select("id", F.xxhash64("run", "own", "other").alias("key"), F.xxhash64("run", "other", "own").alias("meets"))


def odd_cells(runs: np.ndarray) -> np.ndarray:
    """Bits that tell in which cells an odd number of runs lie; the count of cells is a power of two."""
    cells = max(64, 1 << (len(runs) - 1).bit_length()) if len(runs) else 64
    odd = np.bincount((runs % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def differing_bits(a, b) -> F.Column:
    """Bits in which two sketches differ; the longer one may have twice as many cells."""
    half = lambda x: (F.size(x) / 2).cast("int")
    folded = lambda x: F.zip_with(F.slice(x, 1, half(x)), F.slice(x, half(x) + 1, half(x)), lambda p, q: p.bitwiseXOR(q))
    short = lambda x, y: F.when(F.size(x) > F.size(y), folded(x)).otherwise(F.col(x))
    bits = F.zip_with(short(a, b), short(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def described(docs: DataFrame) -> DataFrame:
    """doc_id, size, digest and sketch of each document's set, and one row per task with its ``counts`` of runs."""
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_shingles long, runs_key binary, odd array<long>, counts array<int>")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slices(batch, ["text"]):
                sets = [word_runs(t) for t in part.column("text").to_pylist()]
                counts += np.bincount(np.concatenate(sets) % np.uint64(CELLS), minlength=CELLS)
                keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                odd = pa.array(map(odd_cells, sets), arrow.field("odd").type)
                columns = [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), odd, pa.nulls(len(sets), odd.type)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)
        yield pa.RecordBatch.from_pylist([{"counts": counts}], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_costs(counts: DataFrame) -> np.ndarray:
    """How common the runs of each cell are, in 256ths of a power of two."""
    totals = np.zeros(CELLS)
    summed = counts.select(F.posexplode("counts").alias("cell", "n")).groupBy("cell").agg(F.sum("n").alias("n"))
    found = summed.toArrow()  # one row per cell
    totals[found["cell"].to_numpy()] = found["n"].to_numpy()
    return (256 * np.log2(totals + 1)).astype(np.uint16)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    found = pinned(described(docs))
    sets = found.where("counts IS NULL").drop("counts")
    costs = run_costs(found.where("counts IS NOT NULL"))
    originals = pinned(sets.where("n_shingles > 0").groupBy("runs_key", "n_shingles", "odd").agg(F.min("doc_id").alias("id")))

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text")
    def rarest(values: list) -> list:
        sets = [word_runs(t) for t in values]
        return [list(map(len, sets)), [subsets(s, costs) for s in sets]]

    indexed = add_columns(texts, ["text"], "size int, runs array<long>", rarest, drop=["text"]).join(originals, "id", "left_semi")
    ranked = indexed.select("id", "size", F.posexplode("runs").alias("rank", "run"))

    part, whole = SIMILARITY
    sketch = lambda side: originals.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("odd").alias(f"odd_{side}"))
    like_sizes = F.expr(f"{whole} * least(n_a, n_b) >= {part} * greatest(n_a, n_b)")
    allowed = F.expr(f"{whole - part} * (n_a + n_b) div {whole + part}")
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    either = F.size("runs_a") + F.size("runs_b") - both

    def alike(pairs: DataFrame) -> DataFrame:
        close = pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(like_sizes).where(differing_bits("odd_a", "odd_b") <= allowed)
        # Few pairs are left, and with their real size known Spark need not shuffle all texts for them.
        close = written(close.select("a", "b"), "jaccard-pairs")
        ids = written(close.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "jaccard-ids")
        own = texts.join(ids, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
        runs = pinned(add_columns(own, ["text"], "runs array<long>", lambda values: [[word_runs(t).view(np.int64) for t in values]], drop=["text"]))
        side = lambda name: runs.select(F.col("id").alias(name), F.col("runs").alias(f"runs_{name}"))
        return close.join(side("a"), "a").join(side("b"), "b").where(whole * both >= part * either).select("a", "b")

    groups = verified_components(pinned(meetings(ranked)), alike).withColumnRenamed("node", "id")
    named = originals.join(groups, "id", "left").select("runs_key", F.coalesce("component", "id").alias("component_id"))
    return sets.join(named, "runs_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark, root: str) -> DataFrame:
    """Size of every document's set of word runs, and its component."""
    return near_duplicates(read_documents(spark, root))
