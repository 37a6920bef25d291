"""Spans of patterns in texts, with positions in code points, as SQL expressions.

``regexp_extract_all`` gives the matches and ``split`` the text between them;
both go through the text from the left in the same way, so their lengths add up
to the positions. Patterns must not start a match again inside a run that has
just failed: that would take quadratic time on very long runs. For the same
reason, nothing here grows one array or text match by match: running values are
worked out in slices, and pieces of a text are read from short blocks of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items of an array that are gone through one by one before the next slice.
SLICE = 256
#: Characters in a block of text.
BLOCK = 256
#: The last two words of a text and the space after them.
LAST_WORDS = r"(?<!\S)(?:\S++\s++)?\S++\s*+\z"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string,before:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, all numbers before it combined, starting from 0.

    ``combine`` has to be associative, such as addition.
    """

    def one_by_one(part: Column, first: Column) -> Column:
        step = lambda done, n: F.struct(
            combine(done["now"], n).alias("now"), F.concat(done["before"], F.array(done["now"])).alias("before"))
        start = F.struct(first.alias("now"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(part, start, step, lambda done: done["before"])

    def by_slice(slices: Column) -> Column:
        totals = F.transform(slices, lambda part: F.aggregate(part, F.lit(0), combine))
        return F.flatten(F.zip_with(slices, one_by_one(totals, F.lit(0)), one_by_one))

    cut = lambda all_: F.transform(F.sequence(F.lit(0), F.size(all_), F.lit(SLICE)), lambda at: F.slice(all_, at + 1, SLICE))
    return bound(bound(numbers, cut), by_slice)


def find(
    text: Column,
    pattern: str,
    kind: str,
    rank: int,
    accept: Callable[[Column], Column] | None = None,
    present: str | None = None,
) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that ``accept`` lets pass.

    ``present`` is a cheaper pattern that every text with an accepted match
    holds; other texts are not looked at further. Spans of equal start sort by
    ``rank``. Each span keeps the two words ``before`` it, back to the last match.
    """
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
        F.split(text, pattern, -1).alias("gap"),
    )
    parts = F.filter(parts, lambda p: p["value"].isNotNull())

    def span(part: Column, at: Column) -> Column:
        start = at + F.length(part["gap"])
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(part["value"])).alias("end"),
            F.lit(kind).alias("kind"), part["value"].alias("value"),
            F.regexp_extract(part["gap"], LAST_WORDS, 0).alias("before"),
        )

    sizes = lambda all_: F.transform(all_, lambda p: F.length(p["gap"]) + F.length(p["value"]))
    found = bound(parts, lambda all_: F.zip_with(all_, running(sizes(all_), lambda a, b: a + b), span))
    if accept:
        found = F.filter(found, lambda s: accept(s["value"]))
    return F.when(text.rlike(present or pattern), found).otherwise(F.array().cast(SPAN)).cast(SPAN)


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and rank, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(F.sort_array(spans), one), ",")


def reached(spans: Column) -> Column:
    """For each of the sorted ``spans``, where the furthest one before it ends."""
    return running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))


def outside(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``.

    ``spans`` may not overlap each other, and rank after ``others``. In order
    of their starts, a span is then free if all before it end by its start, and
    the next one starts at its end or later.
    """
    own = lambda flag: lambda s: F.struct(s.alias("span"), F.lit(flag).alias("own"))

    def free(all_: Column) -> Column:
        ordered = F.transform(all_, lambda s: s["span"])
        following = F.slice(F.transform(ordered, lambda s: s["start"]), 2, F.size(all_))
        clear = F.zip_with(reached(ordered), following, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
        judged = F.zip_with(all_, clear, lambda s, c: F.struct(
            s["span"].alias("span"),
            (s["own"] & (s["span"]["start"] >= c["end"]) & F.coalesce(s["span"]["end"] <= c["start"], F.lit(True))).alias("free")))
        return F.transform(F.filter(judged, lambda s: s["free"]), lambda s: s["span"])

    together = F.sort_array(F.concat(F.transform(spans, own(True)), F.transform(others, own(False))))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(together, free)).otherwise(spans)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in square brackets.

    Where spans overlap, the first one's label stands and the rest of the
    overlapping text is hidden with it.
    """

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, end - start)

    def hidden(blocks: Column, ordered: Column) -> Column:
        label = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        piece = lambda s, at: F.when(s["start"] >= at, F.concat(between(blocks, at, s["start"]), label(s))).otherwise("")
        end = F.array_max(F.transform(ordered, lambda s: s["end"]))
        return F.concat(F.array_join(F.zip_with(ordered, reached(ordered), piece), ""), F.substring(text, end + 1, F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    found = bound(blocks, lambda b: bound(F.sort_array(spans), lambda ordered: hidden(b, ordered)))
    return F.when(F.size(spans) > 0, found).otherwise(text)
