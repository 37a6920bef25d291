"""Removal of passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. A word goes when a
window over it has the same words as a window that starts earlier: in a
document with a smaller id, or before it in the same document. The first
occurrence of every passage stays.

Comparing all windows would shuffle the corpus many times over, so each window
names one anchor, the run of ``GRAM`` words in it with the lowest hash; equal
windows name equal anchors. Anchors that occur only once rule out their windows.
What is left is compared window by window. Exact copies of a text need no
comparison: all but the first lose every word that a window covers. Anchors and
windows are shuffled once each; Spark can spill the rows of a hot one.

Defined results: null text has no words; a text shorter than a window keeps all
its words. Rows that repeat an id and a text are one document and each get its
result. Where one id has several texts, they are ordered by their hash. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import add_columns, read_documents
from shelfwise.session import written

WINDOW = 20
GRAM = 8
#: Odd multipliers of the rolling combination of word hashes.
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def run_hashes(words: np.ndarray, length: int, mixer: int) -> np.ndarray:
    """A hash of every run of ``length`` words; equal runs have equal hashes."""
    count = len(words) - length + 1
    total = np.zeros(max(count, 0), np.uint64)
    for k in range(length if count > 0 else 0):
        total = (total ^ words[k : k + count]) * np.uint64(mixer)
        total ^= total >> np.uint64(29)
    return total


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def window_anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``GRAM`` words, and the anchor of every window."""
    grams = run_hashes(words, GRAM, MIXERS[0])
    return grams, sliding(grams, WINDOW - GRAM + 1, np.minimum)


def hashed(text: str | None) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words_of(text)), np.uint64)


def anchors_of(text: str | None) -> tuple[list, list]:
    """Anchor hashes of a text and, for each place where one lies, the place."""
    words = hashed(text)
    if len(words) < WINDOW:
        return [], []
    grams, anchors = window_anchors(words)
    around = WINDOW - GRAM
    padded = np.concatenate([np.zeros(around, np.uint64), anchors, np.zeros(around, np.uint64)])
    places = np.flatnonzero(sliding(padded, around + 1, np.maximum) == grams)
    return grams[places].view(np.int64), places


def windows_of(text: str | None, repeated: list[int]) -> tuple[list, list, list]:
    """Two hashes and the start of every window whose anchor is in ``repeated``."""
    words = hashed(text)
    _, anchors = window_anchors(words)
    places = np.flatnonzero(np.isin(anchors.view(np.int64), np.array(repeated, np.int64)))
    first, second = (run_hashes(words, WINDOW, m)[places].view(np.int64) for m in MIXERS)
    return first, second, places


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def keep(text: str | None, starts: list[int]) -> list[bytes]:
    """Words of ``text`` that no window starting at ``starts`` covers."""
    words = words_of(text)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.array(starts, np.int64) + WINDOW, -1)
    return [w for w, covered in zip(words, np.cumsum(edges)) if not covered]


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """(text_hash, anchors): the anchors of each text that occur anywhere else too."""

    def compute(texts: list[str | None]) -> list[list]:
        return [list(column) for column in zip(*map(anchors_of, texts))]

    listed = add_columns(docs.select("text_hash", "text"), ["text"], "anchor array<long>, place array<int>", compute, ["text"])
    places = listed.select("text_hash", F.explode(F.arrays_zip("anchor", "place")).alias("at")).select("text_hash", "at.*")
    # Copies of a text have their anchors in the same places, so they count once.
    together = Window.partitionBy("anchor")
    apart = lambda name: F.min(name).over(together) != F.max(name).over(together)
    holders = places.withColumn("repeated", apart("text_hash") | apart("place")).where("repeated")
    return holders.groupBy("text_hash").agg(F.collect_set("anchor").alias("anchors"))


def later_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, starts) of windows that also start earlier; texts have ``anchors``."""

    def compute(values: list[str], anchors: list[list[int]]) -> list[list]:
        return [list(column) for column in zip(*map(windows_of, values, anchors))]

    kinds = "first array<long>, second array<long>, start array<int>"
    listed = add_columns(texts, ["text", "anchors"], kinds, compute, ["text", "anchors"])
    windows = listed.select("doc_id", "text_hash", F.explode(F.arrays_zip("first", "second", "start")).alias("at"))
    windows = windows.select("doc_id", "text_hash", "at.*")
    in_order = Window.partitionBy("first", "second").orderBy("doc_id", "text_hash", "start")
    later = windows.withColumn("nth", F.row_number().over(in_order)).where("nth > 1")
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("start").alias("starts"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, kept text (null: as it was) and removed words of texts that lose any.

    ``docs`` has doc_id, text and text_hash. Exact copies are not listed.
    """
    originals = docs.where("text IS NOT NULL").groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    wanted = repeated_anchors(docs).join(originals, "text_hash")
    texts = written(docs.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"]), "passages")
    cut = texts.drop("anchors").join(later_windows(texts), ["doc_id", "text_hash"])

    def compute(values: list[str], starts: list[list[int]]) -> list[list]:
        kept = [keep(*pair) for pair in zip(values, starts)]
        return [[b" ".join(k).decode("utf-8", "surrogatepass") for k in kept], [len(k) for k in kept]]

    return add_columns(cut, ["text", "starts"], "kept string, n_kept long", compute, ["text", "starts"])


def deduplicated_documents(spark, root: str) -> DataFrame:
    """Words, removed words and digest of the kept words of every document."""
    docs = read_documents(spark, root).withColumn("text_hash", F.xxhash64("text"))

    def compute(texts: list[str | None]) -> list[list]:
        words = [words_of(t) for t in texts]
        return [[len(w) for w in words], [digest(w) for w in words]]

    whole = add_columns(docs, ["text"], "n_words long, whole_sha256 string", compute, ["text"])
    first = docs.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
    cut = remove_repeats(docs).select("doc_id", "text_hash", "n_kept", F.sha2("kept", 256).alias("cut_sha256"))
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= WINDOW)
    n_kept = F.when(copy, 0).otherwise(F.coalesce("n_kept", "n_words"))
    kept_sha256 = F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "whole_sha256"))
    return (
        whole.join(first, "text_hash", "left")
        .join(cut, ["doc_id", "text_hash"], "left")
        .select("doc_id", "n_words", (F.col("n_words") - n_kept).alias("n_removed"), kept_sha256.alias("kept_sha256"))
    )
