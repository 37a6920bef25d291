"""Catalogue mining: MARC parsing, ISBNs, UPCs, years, publishers, headings."""

from __future__ import annotations

import os
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.marc import RECORDS_AT_ONCE, parse_records
from shelfwise.functions.text import normalize_heading, render_list
from shelfwise.operators import catalog
from shelfwise.plans import jobs
from tests import brute
from tests.compare import spark_rows

NS = 'xmlns="http://www.loc.gov/MARC21/slim"'
PNS = 'xmlns:marc="http://www.loc.gov/MARC21/slim"'


def _field(tag, *subs, prefix=""):
    body = "".join(f'<{prefix}subfield code="{c}">{v}</{prefix}subfield>' for c, v in subs)
    return f'<{prefix}datafield tag="{tag}" ind1=" " ind2=" ">{body}</{prefix}datafield>'


def _record(*fields, prefix=""):
    ns = PNS if prefix else NS
    return f"<{prefix}record {ns}><{prefix}leader>00000nam</{prefix}leader>{''.join(fields)}</{prefix}record>"


# Catalogue records made up for these tests, including deliberately broken XML.
RECORDS = [
    (1, _record(_field("024", ("a", "012345678905")), _field("260", ("b", "AB"), ("c", "c1998.")),
                _field("264", ("b", " Penguin "), ("c", "2001")))),
    (2, _record(_field("260", ("b", "Harrow &amp; Finch ,"), ("c", "1998, c1995"), prefix="marc:"),
                _field("264", ("c", "[2001]"), prefix="marc:"), prefix="marc:")),
    (3, _record(_field("260", ("b", "AB"), ("c", "[19--]")), _field("264", ("b", " Penguin "), ("c", "n.d.")))),
    (4, _record(_field("024", ("a", "111")), _field("650", ("a", " Glass Fox "), ("x", "Fiction")),
                _field("650", ("a", "Ledger River")))[:-40]),
    (5, _record(_field("650", ("a", "A")), _field("650", ("a", "B"))) + "<!-- imported -->garbage"),
    (6, _record(_field("650", ("a", "C &amp; D"))) + "  <!-- imported --> <?done yes?>\n"),
    (7, '<marc:record><marc:datafield tag="024"><marc:subfield code="a">9</marc:subfield></marc:datafield></marc:record>'),
    (8, "<other " + NS + "></other>"),
]


@pytest.fixture(scope="module")
def bibs(spark):
    return spark.createDataFrame(RECORDS, "id bigint, marc string")


def test_quarantine_sets_aside_only_bad_records(bibs):
    got = {r["id"]: (r["reason"], r["marc_length"]) for r in catalog.marc_quarantine(bibs).collect()}
    assert got == {
        4: ("unclosed", len(RECORDS[3][1])),
        5: ("malformed", len(RECORDS[4][1])),
        7: ("malformed", len(RECORDS[6][1])),
        8: ("malformed", len(RECORDS[7][1])),
    }


def test_years_fall_back_only_when_none_survive(bibs):
    got = {r["bibid"]: r["text"] for r in catalog.bib_pub_years(bibs).collect()}
    assert got == {1: '["1998"]', 2: '["2001"]'}


def test_publishers_trim_filter_and_normalise(bibs):
    got = {r["bibid"]: r["vals"] for r in catalog.bib_publishers(bibs).collect()}
    assert got == {1: ["penguin"], 2: ["harrow & finch"], 3: ["penguin"]}


def test_upcs_skip_malformed_records(bibs):
    got = {r["bibid"]: r["text"] for r in catalog.bib_upcs(bibs).collect()}
    assert got == {1: '["012345678905"]'}


def test_subfield_values_keep_order_and_padding(bibs):
    got = sorted(tuple(r) for r in catalog.marc_subfield_values(bibs, "650", "a").collect())
    assert got == [(6, 0, "C & D")]


def test_isbn_examples(spark):
    rows = [(1, "020", "a", "0306406152:"), (1, "020", "z", " 9780306406157 (pbk.)"),
            (1, "020", "a", "978-0-306-40615-7"), (2, "020", "a", "(set)"), (3, "100", "a", "9780306406157"),
            (4, "020", "a", "0306406152"), (4, "020", "a", "0306406152")]
    fields = spark.createDataFrame(rows, "record bigint, tag string, subfield string, value string")
    got = {r["bibid"]: r["text"] for r in catalog.bib_isbns(fields).collect()}
    assert got == {1: '["9780306406157","0306406152"]', 2: '[""]', 4: '["0306406152","0306406152"]'}


def test_isbn_fallback_uses_summary_only_without_field_values(spark):
    fields = spark.createDataFrame([(1, "020", "a", "0306406152")], "record bigint, tag string, subfield string, value string")
    summary = spark.createDataFrame(
        [(1, ["1111111111"]), (2, ["9780306406157 (pbk.)", None]), (3, []), (4, None)],
        "id bigint, isbn array<string>",
    )
    got = {r["bibid"]: r["text"] for r in catalog.bib_isbns_fallback(fields, summary).collect()}
    assert got == {1: '["0306406152"]', 2: '["9780306406157"]'}


def test_heading_examples(spark):
    df = spark.createDataFrame([("Ganfi,  Thúru",), ("  O'Brien [ed.] ",), ("Łódź & Co.",), (None,)], "a string")
    got = [r[0] for r in df.select(normalize_heading(F.col("a"))).collect()]
    assert got == ["ganfi thuru", "obrien ed", "lodz & co", None]


def test_render_list(spark):
    df = spark.createDataFrame([(["a", "b"],), ([""],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(render_list(F.col("v"))).collect()] == ['["a","b"]', '[""]', None, None]


def test_clip_counts_characters_before_deleting_tabs(spark):
    title = "x" * 50 + "\t" + "y" * 69
    df = spark.createDataFrame([(1, title, "é" * 60)], "id bigint, title string, author string")
    row = catalog.clipped_titles(df).first()
    assert len(title) == 120 and len(row["title"]) == 99 and row["author"] == "é" * 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marc_mining_matches_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    bib = pd.read_parquet(os.path.join(root, "bib.parquet"), columns=["id", "marc"])
    parsed = {i: brute.parse(m) for i, m in zip(bib.id, bib.marc)}
    expect_q = {(i, brute.problem(m), len(m)) for i, m in zip(bib.id, bib.marc) if parsed[i] is None}
    assert set(spark_rows(jobs.marc_quarantine(spark, root))) == expect_q
    for job, rule in [(jobs.bib_upcs, brute.upcs), (jobs.bib_pub_years, brute.years), (jobs.bib_publishers, brute.publishers)]:
        expect = {(i, tuple(v), brute.render(v)) for i, r in parsed.items() if r is not None for v in [rule(r)] if v}
        assert set(spark_rows(job(spark, root))) == expect, job.__name__
    expect_650 = {(i, p, v) for i, r in parsed.items() if r is not None for p, v in enumerate(brute.values(r, "650", "a"))}
    assert set(spark_rows(jobs.marc_subfield_values(spark, root))) == expect_650


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_isbns_and_headings_match_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    fields = pd.read_parquet(os.path.join(root, "bib_field.parquet"))
    fields = fields[(fields.tag == "020") & fields.subfield.isin(["a", "z"])]
    expect = set()
    for record, group in fields.groupby("record"):
        vals = brute.isbns(list(group.value))
        if vals:
            expect.add((record, tuple(vals), brute.render(vals)))
    assert set(spark_rows(jobs.bib_isbns(spark, root))) == expect
    summary = pd.read_parquet(os.path.join(root, "bib_summary.parquet"))
    heads = {(i, brute.normalize(a)) for i, a in zip(summary.id, summary.author) if a is not None}
    assert set(spark_rows(jobs.normalize_headings(spark, root))) == heads


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bibs_extract_matches_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    selected = [r[0] for r in spark_rows(jobs.changed_bibs(spark, root))]
    bib = pd.read_parquet(os.path.join(root, "bib.parquet")).set_index("id")
    summary = pd.read_parquet(os.path.join(root, "bib_summary.parquet")).set_index("id")
    fields = pd.read_parquet(os.path.join(root, "bib_field.parquet"))
    fields = fields[(fields.tag == "020") & fields.subfield.isin(["a", "z"])]
    expect = []
    for i in sorted(selected):
        root_el = brute.parse(bib.at[i, "marc"])
        attrs = bib.at[i, "attrs"]
        fmt = dict(attrs).get("icon_format") if attrs is not None else None
        title = author = None
        if i in summary.index:
            t, a = summary.at[i, "title"], summary.at[i, "author"]
            title = None if t is None else t[:100].replace("\t", "")
            author = None if a is None else a[:50].replace("\t", "")
        isbn = brute.render(brute.isbns(list(fields[fields.record == i].value)))
        mined = [None, None, None]
        if root_el is not None:
            mined = [brute.render(brute.upcs(root_el)), brute.render(brute.years(root_el)),
                     brute.render(brute.publishers(root_el))]
        expect.append((i, isbn, mined[0], fmt, title, author, mined[1], mined[2]))
    assert spark_rows(jobs.bibs_extract(spark, root)) == expect


ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t,.;:'[]()-&@#+/éèêëáàâäåçñóòôöøúùûüýÿłđıÉÅÑÖÜŁ"


def test_heading_key_laws(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60))
    def check(texts):
        variants = []
        for text in texts:
            variants.append((text, text))
            variants.append((text, text.upper()))
            variants.append((text, "  " + text.replace("'", "") + " \t"))
            variants.append((text, "".join(brute.normalize(ch) or ch for ch in text)))
        df = spark.createDataFrame(variants, "base string, variant string")
        rows = df.select(
            "base",
            normalize_heading(F.col("base")).alias("k"),
            normalize_heading(F.col("variant")).alias("kv"),
            normalize_heading(normalize_heading(F.col("base"))).alias("kk"),
        ).collect()
        for row in rows:
            assert row["kk"] == row["k"]
            assert "  " not in row["k"] and row["k"] == row["k"].strip()
            assert row["k"] == brute.normalize(row["base"])
        by_base = {}
        for row in rows:
            by_base.setdefault(row["base"], set()).add(row["kv"])
        for base, keys in by_base.items():
            assert len(keys) == 1, (base, keys)

    check()


@pytest.mark.parametrize("mined", [catalog.bib_publishers, catalog.bib_upcs, catalog.marc_quarantine])
def test_records_are_parsed_once(spark, mined, capsys):
    bib = spark.createDataFrame([(1, "<record/>")], "id long, marc string")
    mined(bib).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_more_records_than_are_parsed_at_once():
    records = [_record(_field("024", ("a", n))) if n % 3 else None for n in range(2 * RECORDS_AT_ONCE + 1)]
    found = parse_records(pa.array(records)).to_pylist()
    assert [r["values"] for r in found] == [[str(n)] if n % 3 else None for n in range(len(records))]
    assert len(parse_records(pa.array([], pa.string()))) == 0


def test_memory_of_the_parser_does_not_grow_with_the_batch():
    def peak(count: int) -> int:
        records = pa.array([_record(_field("024", ("a", n))) for n in range(count)])
        tracemalloc.start()
        parse_records(records)
        try:
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(8 * RECORDS_AT_ONCE) < 2 * peak(RECORDS_AT_ONCE)
