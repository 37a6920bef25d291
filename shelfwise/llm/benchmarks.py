"""Benchmark decontamination: training documents that contain test items.

The test items are indexed, not the corpus: a BM25 inverted index whose
postings lie in blocks with the highest impact of each. Every passage of every
document is a query against it. Block-max WAND skips items that cannot reach
the threshold, and returns all that do. A found item counts as leaked when the
document also holds it as a whole, and its question and its answer each, by runs
of five words or by words in order. One changed word breaks five runs, which a
short item may not have; in order, it costs no more than itself.

Items are cut into segments that fit between two passage starts, so a copied
segment always lies whole in one passage and scores 1 there. The index is sent
to the tasks in blocks of items of bounded size; each block is one pass over
the documents. Term weights count the segments of all items, so an item scores
the same whichever others share its block.

Defined results: words are compared in lower case without punctuation. A null
or empty document leaks nothing; null or empty items are never found. Repeated
rows and repeated items each get their rows. Without a column ``answer``, an
item's last sentence is its answer. A question or answer may always miss one
word, so an answer of a single word is left to the item as a whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import add_columns, free_name, pinned, read_documents

#: Words in an indexed segment at most; passages are twice as long and start this far apart.
SEGMENT = 64
#: Postings under one block maximum.
BLOCK = 16
#: Ranges of segments whose bounds are looked at before any posting.
RANGES = 64
#: Words in the runs that verify an item.
RUN = 5
#: Items that one index holds.
INDEXED_ITEMS = 20_000
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text up to its last sentence, and that sentence."""
    cut = re.search(r"[.?!\n]\s*(?=[^.?!\n]*\w[^.?!\n]*[.?!\s]*$)", text)
    return (text[: cut.end()], text[cut.end() :]) if cut and words_of(text[: cut.end()]) else (text, "")


def runs(words: list[str], length: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[k:] for k in range(length))))


def fewest_edits(part: list[str], words: list[str]) -> int:
    """Words to change, add or drop until ``part`` stands somewhere in ``words``.

    Myers' bit-parallel search: a bit per word of ``part`` says whether the
    edits rise or fall from the word before it.
    """
    full, last = (1 << len(part)) - 1, 1 << len(part) >> 1
    places: dict[str, int] = defaultdict(int)
    for k, word in enumerate(part):
        places[word] |= 1 << k
    rise, fall, edits, fewest = full, 0, len(part), len(part)
    for word in words:
        equal = places.get(word, 0)
        across = (((equal & rise) + rise) ^ rise) | equal
        down = equal | fall
        up, less = fall | (full & ~(across | rise)), rise & across
        edits += bool(up & last) - bool(less & last)
        fewest = min(fewest, edits)
        up, less = up << 1 & full, less << 1 & full
        rise, fall = less | (full & ~(down | up)), up & down
    return fewest


class Item:
    """The words and word runs of a question and its answer."""

    def __init__(self, item_id: int, question: str, answer: str):
        self.item_id = item_id
        self.words = [words_of(question), words_of(answer)]
        self.whole, *self.parts = [(min(RUN, len(w)), runs(w, min(RUN, len(w))) if w else set()) for w in (sum(self.words, []), *self.words)]

    def overlaps(self, words: list[str], document: dict[int, set], least: float) -> list[float] | None:
        """Shares of the question and the answer that the document holds; None if it does not hold the item.

        A share is that of the runs or of the words in order, whichever is
        higher. Question and answer may stand apart, so the runs across their
        border count only where that helps.
        """
        held = [len(part & document[length]) for length, part in self.parts]
        edits = [fewest_edits(part, words) if n < len(all_runs) else 0 for part, n, (_, all_runs) in zip(self.words, held, self.parts)]
        length, whole = self.whole
        apart = sum(held) / sum(len(part) for _, part in self.parts)
        in_order = 1 - sum(edits) / sum(map(len, self.words))
        if max(apart, len(whole & document[length]) / len(whole), in_order) < least:
            return None
        shares = [max(n / len(runs), 1 - e / len(part)) if part else 1.0 for part, n, e, (_, runs) in zip(self.words, held, edits, self.parts)]
        return shares if all(share >= least or e <= 1 for share, e in zip(shares, edits)) else None


class Cursor:
    """A place in the postings of one term."""

    __slots__ = ("segments", "impacts", "blocks", "top", "at", "segment")

    def __init__(self, postings: tuple[list[int], list[float], list[float], float]):
        self.segments, self.impacts, self.blocks, self.top = postings
        self.at, self.segment = 0, self.segments[0]

    def seek(self, segment: int) -> bool:
        """Move to the first posting at ``segment`` or later; false at the end."""
        self.at = bisect_left(self.segments, segment, self.at)
        if self.at == len(self.segments):
            return False
        self.segment = self.segments[self.at]
        return True

    def block(self, segment: int) -> tuple[float, int]:
        """Highest impact in the block that may hold ``segment``, and the last segment it covers."""
        k = self.at // BLOCK
        while (last := self.segments[min((k + 1) * BLOCK, len(self.segments)) - 1]) < segment:
            k += 1
            if k == len(self.blocks):
                return 0.0, np.iinfo(np.int64).max
        return self.blocks[k], last


def segments_of(words: list[str]) -> list[list[str]]:
    """``words`` in as few even parts as keep to ``SEGMENT`` words."""
    parts = -(-len(words) // SEGMENT)
    return [words[len(words) * k // parts : len(words) * (k + 1) // parts] for k in range(parts)]


class Counts(NamedTuple):
    """How many segments hold each term, how many there are, and their mean length."""

    held: dict[str, int]
    segments: int
    mean: float


class Index:
    """BM25 impacts of item segments, scaled so that a segment scores 1 against itself.

    ``counts`` are those of the collection that the items belong to; without
    them, the items are the whole collection.
    """

    def __init__(self, items: list[tuple[int, str, str]], counts: Counts | None = None, k1: float = 1.2, b: float = 0.75):
        self.items = [Item(*item) for item in items if words_of(item[1] + " " + item[2])]
        texts = [words_of(f"{q} {a}") for _, q, a in items if words_of(q + " " + a)]
        self.owner: list[int] = []
        segments: list[Counter] = []
        for k, words in enumerate(texts):
            for part in segments_of(words):
                self.owner.append(k)
                segments.append(Counter(part))
        if counts is None:
            held = Counter(term for s in segments for term in s)
            counts = Counts(held, len(segments), sum(s.total() for s in segments) / max(len(segments), 1))
        idf = {t: np.log1p((counts.segments - n + 0.5) / (n + 0.5)) for t, n in counts.held.items()}
        listed: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for k, segment in enumerate(segments):
            norm = k1 * (1 - b + b * segment.total() / counts.mean)
            impacts = {t: idf[t] * n * (k1 + 1) / (n + norm) for t, n in segment.items()}
            whole = sum(impacts.values())
            for term, impact in impacts.items():
                listed[term].append((k, impact / whole))
        self.terms = {term: i for i, term in enumerate(listed)}
        self.postings = []
        for found in listed.values():
            impacts = [x for _, x in found]
            blocks = [max(impacts[s : s + BLOCK]) for s in range(0, len(impacts), BLOCK)]
            self.postings.append(([k for k, _ in found], impacts, blocks, max(impacts)))
        self.ranges = np.arange(RANGES + 1) * len(segments) // RANGES
        self.bounds = np.zeros((len(self.postings), RANGES), np.float32)
        for term, (found, impacts, _, _) in enumerate(self.postings):
            np.maximum.at(self.bounds[term], np.searchsorted(self.ranges, found, side="right") - 1, impacts)

    def search(self, terms: list[int], threshold: float, start: int = 0, end: int | None = None) -> list[tuple[int, float]]:
        """Block-max WAND: every segment from ``start`` to before ``end`` that scores ``threshold`` or more."""
        end = len(self.owner) if end is None else end
        live, found = [c for t in terms if (c := Cursor(self.postings[t])).seek(start)], []
        while live := [c for c in live if c.segment < end]:
            live.sort(key=lambda c: c.segment)
            bound, pivot = 0.0, -1
            for k, cursor in enumerate(live):
                bound += cursor.top
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                return found
            target = live[pivot].segment
            while pivot + 1 < len(live) and live[pivot + 1].segment == target:
                pivot += 1
            blocks = [c.block(target) for c in live[: pivot + 1]]
            if sum(top for top, _ in blocks) < threshold:
                target = min(last for _, last in blocks) + 1
                if pivot + 1 < len(live):
                    target = min(target, live[pivot + 1].segment)
            elif live[0].segment == target:
                score = sum(c.impacts[c.at] for c in live[: pivot + 1])
                if score >= threshold:
                    found.append((target, score))
                target += 1
            live = [c for k, c in enumerate(live) if k > pivot or c.seek(target)]
        return found

    def promising(self, ids: np.ndarray, starts: int, threshold: float) -> np.ndarray:
        """(passage, range of segments) wherever a passage's terms can add up to ``threshold``.

        Bounds add up over the different terms of each stretch of ``SEGMENT``
        words; a passage is two neighbouring stretches.
        """
        width = len(self.postings)
        known = np.flatnonzero(ids >= 0)
        pairs = np.sort(known // SEGMENT * width + ids[known])
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        stretch = pairs // width
        first = np.flatnonzero(np.diff(stretch, prepend=-1))
        sums = np.zeros((starts + 1, RANGES), np.float32)
        if len(first):
            sums[stretch[first]] = np.add.reduceat(self.bounds[pairs % width], first)
        return np.argwhere(sums[:-1] + sums[1:] >= threshold - 1e-4)  # less for rounding

    def leaks(self, text: str | None, threshold: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """(item_id, score, question overlap, answer overlap) of the items that ``text`` holds."""
        words = words_of(text)
        ids = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        starts = max(-(-len(words) // SEGMENT), 1)
        best: dict[int, float] = {}
        for k, span in self.promising(ids, starts, threshold):
            terms = set(ids[k * SEGMENT : (k + 2) * SEGMENT].tolist()) - {-1}
            for segment, score in self.search(list(terms), threshold, *self.ranges[span : span + 2].tolist()):
                owner = self.owner[segment]
                best[owner] = max(score, best.get(owner, 0.0))
        if not best:
            return []
        lengths = {length for k in best for length, _ in (self.items[k].whole, *self.items[k].parts)}
        document = {length: runs(words, length) if length else set() for length in lengths}
        checked = [(self.items[k], score, self.items[k].overlaps(words, document, overlap)) for k, score in sorted(best.items())]
        return [(i.item_id, score, *shares) for i, score, shares in checked if shares]


def counted_items(items: DataFrame) -> tuple[DataFrame, int, float]:
    """Items as question and answer, each with the segment counts of its terms; number and mean length of all segments."""

    def parts(texts: list[str | None], answers: list[str | None]) -> list[list]:
        pairs = [(t or "", a) if a else question_and_answer(t or "") for t, a in zip(texts, answers)]
        return [[q for q, _ in pairs], [a for _, a in pairs], [segments_of(words_of(f"{q} {a}")) for q, a in pairs]]

    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    rows = items.select("item_id", "text", answer.alias("given"), F.monotonically_increasing_id().alias("row"))
    rows = pinned(add_columns(rows, ["text", "given"], "question string, answer string, segments array<array<string>>", parts))
    segments = rows.select(F.explode("segments").alias("words"))
    total = segments.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean")).first()
    held = segments.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    terms = rows.select("row", F.explode(F.array_distinct(F.flatten("segments"))).alias("term")).join(held, "term")
    counts = terms.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("held"))
    return rows.join(counts, "row").select("item_id", "question", "answer", "held"), total.n, total.mean


def indexes(items: DataFrame, size: int = INDEXED_ITEMS) -> Iterator[Index]:
    """Indexes of up to ``size`` items each, one after another; items have item_id, text and perhaps answer."""
    counted, segments, mean = counted_items(items)
    rows = counted.orderBy("item_id", "question", "answer").toLocalIterator()
    while block := list(islice(rows, size)):
        held = {term: n for row in block for term, n in row.held.items()}
        yield Index([(row.item_id, row.question, row.answer) for row in block], Counts(held, segments, mean))


def find_leaks(
    docs: DataFrame, items: DataFrame, name: str = "leaks", threshold: float = 0.6, overlap: float = 0.8
) -> DataFrame:
    """Add an array column with the test items that ``text`` holds."""
    kind = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"
    found = docs.withColumn(name, F.array().cast(kind))
    for index in indexes(items):
        more = free_name(found, "more_leaks")

        def search(texts: list[str | None], index: Index = index) -> list[list]:
            keys = ("item_id", "score", "question_overlap", "answer_overlap")
            return [[[dict(zip(keys, leak)) for leak in index.leaks(t, threshold, overlap)] for t in texts]]

        found = add_columns(found, ["text"], f"`{more}` {kind}", search)
        found = found.withColumn(name, F.concat(name, more)).drop(more)
    return found


def leaked_items(spark, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its overlaps."""
    leaks = find_leaks(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return leaks.select("doc_id", F.inline("leaks"))


def drop_leaking(spark, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark item."""
    name = free_name(docs, "leaks")
    leaks = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"), name)
    return leaks.where(F.size(name) == 0).select(*docs.columns)
