"""Catalogue mining: identifiers, dates, publishers and format per bib.

ISBNs come from the long-form field index (``bib_field``); UPCs, years and
publishers from the MARCXML itself, parsed once per record. Records that are
not well formed are set aside (``marc_quarantine``) and yield no mined values;
every other record is unaffected. Per-bib lists are bounded by one record's
size, so collecting them per bib never gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.marc import marc_values, parse_marc
from shelfwise.functions.text import clip_text, isbn_candidate, normalize_heading, render_list

ISBN_MAX_LENGTH = 13  # a hyphenated ISBN-13 is longer and is dropped
TITLE_LENGTH = 100
AUTHOR_LENGTH = 50


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", render_list(F.col("vals")))


def _ordered_isbns(rows: DataFrame, key: str) -> DataFrame:
    """Collect cleaned candidates per key: longest first, then by value."""
    cand = isbn_candidate(F.col("raw"))
    kept = rows.select(F.col(key).alias("bibid"), cand.alias("cand")).filter(
        F.length("cand") <= ISBN_MAX_LENGTH
    )
    item = F.struct(
        (-F.length("cand")).alias("neg_len"), F.col("cand"), normalize_heading(F.col("cand")).alias("norm")
    )
    grouped = kept.groupBy("bibid").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return grouped.select("bibid", F.transform("items", lambda x: x["norm"]).alias("vals"))


def bib_isbns(bib_field: DataFrame) -> DataFrame:
    """ISBN candidates per bib from 020 subfields a and z (no checksum, repeats kept)."""
    rows = bib_field.filter((F.col("tag") == "020") & F.col("subfield").isin("a", "z")).select(
        "record", F.col("value").alias("raw")
    )
    return _with_text(_ordered_isbns(rows, "record"))


def bib_isbns_fallback(bib_field: DataFrame, bib_summary: DataFrame) -> DataFrame:
    """As ``bib_isbns``; a bib with no kept 020 value falls back to the same
    cleaning of its summary's ISBN array."""
    primary = bib_isbns(bib_field)
    summary = bib_summary.select("id", F.explode("isbn").alias("raw"))
    fallback = _ordered_isbns(summary, "id")
    fallback = fallback.join(primary.select("bibid"), "bibid", "left_anti")
    return primary.unionByName(_with_text(fallback))


def parsed_bibs(bib: DataFrame) -> DataFrame:
    """``(bibid, marc_length, p)`` with ``p`` the parsed record (see functions.marc)."""
    return bib.select(
        F.col("id").alias("bibid"),
        F.length("marc").alias("marc_length"),
        parse_marc(F.col("marc")).alias("p"),
    )


def _first_nonempty(primary: Column, secondary: Column) -> Column:
    return F.when(F.size(primary) > 0, primary).otherwise(secondary)


def upcs_of(p: Column) -> Column:
    """Every 024 a value, normalised, unfiltered."""
    return F.transform(marc_values(p, "024", "a"), normalize_heading)


def pub_years_of(p: Column) -> Column:
    """260 c with non-digits deleted, kept at exactly four digits; else 264 c."""

    def years(tag: str) -> Column:
        digits = F.transform(marc_values(p, tag, "c"), lambda v: F.regexp_replace(v, "[^0-9]", ""))
        return F.filter(digits, lambda v: v.rlike("^[0-9]{4}$"))

    return _first_nonempty(years("260"), years("264"))


def publishers_of(p: Column) -> Column:
    """260 b trimmed, kept if longer than two characters; else 264 b; normalised."""

    def names(tag: str) -> Column:
        trimmed = F.transform(marc_values(p, tag, "b"), F.trim)
        return F.filter(trimmed, lambda v: F.length(v) > 2)

    return F.transform(_first_nonempty(names("260"), names("264")), normalize_heading)


def mined_marc(bib: DataFrame) -> DataFrame:
    """Per bib: validity, problem, UPCs, publication years and publishers.

    The UDF runs once per record; the three lists are JVM expressions over
    its output. Malformed records carry NULL lists.
    """
    parsed = parsed_bibs(bib)
    p = F.col("p")
    good = p["well_formed"]
    return parsed.select(
        "bibid",
        "marc_length",
        good.alias("well_formed"),
        p["problem"].alias("problem"),
        F.when(good, upcs_of(p)).alias("upcs"),
        F.when(good, pub_years_of(p)).alias("years"),
        F.when(good, publishers_of(p)).alias("publishers"),
    )


def _list_rows(mined: DataFrame, column: str) -> DataFrame:
    out = mined.filter(F.col("well_formed") & (F.size(column) > 0)).select(
        "bibid", F.col(column).alias("vals")
    )
    return _with_text(out)


def bib_upcs(bib: DataFrame) -> DataFrame:
    return _list_rows(mined_marc(bib), "upcs")


def bib_pub_years(bib: DataFrame) -> DataFrame:
    return _list_rows(mined_marc(bib), "years")


def bib_publishers(bib: DataFrame) -> DataFrame:
    return _list_rows(mined_marc(bib), "publishers")


def marc_quarantine(bib: DataFrame) -> DataFrame:
    """Bibs whose MARCXML is not one well-formed ``record`` document.

    reason is ``unclosed`` when the root's end tag never appears, else
    ``malformed``.
    """
    parsed = parsed_bibs(bib)
    return parsed.filter(~F.col("p.well_formed")).select(
        F.col("bibid").alias("id"), F.col("p.problem").alias("reason"), "marc_length"
    )


def marc_subfield_values(bib: DataFrame, tag: str, code: str) -> DataFrame:
    """Every value of one subfield, numbered from 0 in document order per bib."""
    parsed = parsed_bibs(bib).filter(F.col("p.well_formed"))
    return parsed.select(
        "bibid", F.posexplode(marc_values(F.col("p"), tag, code)).alias("pos", "value")
    ).select("bibid", F.col("pos").cast("int").alias("pos"), "value")


def format_of(attrs: Column) -> Column:
    """The ``icon_format`` attribute; NULL when attrs or the key is missing."""
    return F.try_element_at(attrs, F.lit("icon_format"))


def bib_format(bib: DataFrame) -> DataFrame:
    return bib.select(F.col("id").alias("bibid"), format_of(F.col("attrs")).alias("format"))


def bib_details(bib: DataFrame, bib_summary: DataFrame) -> DataFrame:
    """Every bib with its summary title, author and ISBN array and its format."""
    summary = bib_summary.select(
        F.col("id").alias("__sid"), "title", "author", F.col("isbn").alias("summary_isbn")
    )
    joined = bib.select("id", "attrs").join(summary, F.col("id") == F.col("__sid"), "left")
    return joined.select("id", "title", "author", "summary_isbn", format_of(F.col("attrs")).alias("format"))


def clipped_titles(bib_summary: DataFrame) -> DataFrame:
    """Title cut to 100 and author to 50 characters, then tabs deleted."""
    return bib_summary.select(
        "id",
        clip_text("title", TITLE_LENGTH).alias("title"),
        clip_text("author", AUTHOR_LENGTH).alias("author"),
    )


def normalize_headings(bib_summary: DataFrame) -> DataFrame:
    """Heading keys of summary authors."""
    return bib_summary.filter(F.col("author").isNotNull()).select(
        "id", normalize_heading(F.col("author")).alias("author_key")
    )
