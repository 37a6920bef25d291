"""Attribute text and the flattened tables of a joining library."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.attributes import attribute_pairs
from shelfwise.operators.reports import lower_median
from shelfwise.plans import jobs
from shelfwise.plans.flatten import flatten_database
from shelfwise.sources import Tables, load_tables
from tests.compare import spark_rows


def parsed(text: str | None) -> list[tuple[str, str | None]] | None:
    """The pairs of ``text``, read one character after another."""
    if text is None:
        return None
    pairs, at = [], 0

    def quoted(at):
        if text[at : at + 1] != '"':
            raise ValueError(at)
        out, at = "", at + 1
        while text[at : at + 1] != '"':
            if text[at : at + 1] == "\\":
                at += 1
                if text[at : at + 1] not in ('"', "\\"):
                    raise ValueError(at)
            if at >= len(text):
                raise ValueError(at)
            out, at = out + text[at], at + 1
        return out, at + 1

    try:
        while at < len(text):
            if pairs:
                if text[at : at + 2] != ", ":
                    return None
                at += 2
            name, at = quoted(at)
            if text[at : at + 2] != "=>":
                return None
            if text[at + 2 : at + 6] == "NULL":
                value, at = None, at + 6
            else:
                value, at = quoted(at + 2)
            pairs.append((name, value))
    except ValueError:
        return None
    return pairs if len({name for name, _ in pairs}) == len(pairs) else None


@pytest.mark.parametrize(
    "text, pairs",
    [
        (None, None),
        ("", []),
        (" ", None),
        (r'"note"=>"7\" disc, a => b", "audience"=>NULL', [("note", '7" disc, a => b'), ("audience", None)]),
        ('"a"=>"NULL", "b"=>""', [("a", "NULL"), ("b", "")]),
        ('"a"=>"x\n\\\\"', [("a", "x\n\\")]),
        ('"a"=>null', None),
        ('"a"=>"1","b"=>"2"', None),
        ('"a"=>"1", ', None),
        ('"a"=>"1"\n', None),
        ('"a"=>"1", "a"=>"2"', None),
        (r'"a"=>"\n"', None),
        ('"a"=>"' + r"\"x" * 50_000 + '"', [("a", '"x' * 50_000)]),
    ],
)
def test_attribute_text(spark, text, pairs):
    """The texts are made up for the test, the unreadable ones on purpose."""
    found = spark.createDataFrame([(text,)], "t string").select(attribute_pairs(F.col("t")).alias("p")).first().p
    assert found == pairs if pairs is None else [tuple(p) for p in found] == pairs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_attributes(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    records = Tables(spark, root)["src_record"].select("id", "attrs").collect()
    expected = [(r.id, *pair) for r in records for pair in parsed(r.attrs) or []]
    key = lambda row: tuple(map(str, row))
    assert sorted(spark_rows(jobs.record_attributes(spark, root)), key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flattened_database_reads_like_the_source_tables(spark, data_dir, scratch, folder):
    source = Tables(spark, os.path.join(data_dir, folder))
    report = {r.table_name: (r.rows, r.unresolved) for r in flatten_database(source, scratch).collect()}
    written = load_tables(spark, scratch, list(report))
    assert set(report) == {"bib", "volume", "asset_copy", "metarecord"}
    assert {name: written[name].count() for name in report} == {name: rows for name, (rows, _) in report.items()}

    entries = source["src_entry"].collect()
    ids = {kind: {e.id for e in entries if e.kind == kind} for kind in ("prefix", "suffix", "location", "status", "metarecord")}
    holdings = source["src_holding"].collect()
    lost = lambda row, *kinds: any(row[k] is not None and row[k] not in ids[k] for k in kinds)
    texts = [r.attrs for r in source["src_record"].collect()]
    assert {name: faults for name, (_, faults) in report.items()} == {
        "bib": sum(t is not None and parsed(t) is None for t in texts),
        "volume": sum(h.kind == "volume" and lost(h, "prefix", "suffix") for h in holdings),
        "asset_copy": sum(h.kind == "copy" and lost(h, "location", "status") for h in holdings),
        "metarecord": sum(e.kind == "member" and e.metarecord not in ids["metarecord"] for e in entries),
    }


def test_lower_median(spark):
    rows = [("a", v) for v in (5, -3, 12, 12)] + [("b", 7)] + [("c", v) for v in (30, 1, 2)]
    found = lower_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", 10)
    assert sorted(spark_rows(found)) == [("a", 5), ("b", 7), ("c", 2)]
