"""String expressions: heading keys, list rendering, clipping, call numbers."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

def _latin_letters() -> dict[str, str]:
    """Small Latin letters with a mark, stroke or hook, and their base letters.

    Unicode names them after the base letter, as in "LATIN SMALL LETTER H WITH
    DOT BELOW". The ranges are Latin-1 to Extended-B and Extended Additional.
    """
    found = {"\u0131": "i", "\u0149": "n"}  # dotless i, and n after an apostrophe
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        named = re.fullmatch(r"LATIN SMALL LETTER ([A-Z]) WITH .+", unicodedata.name(chr(code), ""))
        if named:
            found[chr(code)] = named[1].lower()
    return found


FOLDED_LETTERS = _latin_letters()


def normalize_heading(col: Column | str) -> Column:
    """Comparable heading key.

    Lower-case; fold Latin diacritics to base letters (precomposed letters by
    table, combining marks by deletion); delete apostrophes and square
    brackets; turn every other character except letters, digits, ``&``,
    ``@``, ``#`` and ``+`` into a space; collapse runs of spaces; trim.
    Applying it twice gives the same key.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    c = F.translate(c, "".join(FOLDED_LETTERS), "".join(FOLDED_LETTERS.values()))
    c = F.regexp_replace(c, r"[\p{M}'\[\]]", "")
    c = F.regexp_replace(c, r"[^\p{L}\p{Nd}&@#+]+", " ")
    return F.trim(c)


def render_list(values: Column | str) -> Column:
    """Render an array as ``["a","b"]``: order and duplicates kept, no escaping.

    NULL or empty arrays give NULL, so "no value" is never confused with the
    list holding one empty string, which renders as ``[""]``.
    """
    arr = F.col(values) if isinstance(values, str) else values
    text = F.concat(F.lit('["'), F.array_join(arr, '","', ""), F.lit('"]'))
    return F.when(F.size(arr) > 0, text)


def clip_text(col: Column | str, length: int) -> Column:
    """First ``length`` characters, then every tab deleted (so it may be shorter)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.substring(c, 1, length), "\t", "")


def call_number_label(prefix: Column, label: Column, suffix: Column) -> Column:
    """Shelf text ``prefix label suffix``.

    NULL parts count as empty; only the first run of two or more whitespace
    characters collapses to one space; leading and trailing spaces are cut.
    """
    joined = F.concat(
        F.coalesce(prefix, F.lit("")), F.lit(" "),
        F.coalesce(label, F.lit("")), F.lit(" "),
        F.coalesce(suffix, F.lit("")),
    )
    collapsed = F.regexp_replace(joined, r"^(?s)(.*?)\s{2,}", "$1 ")
    return F.trim(collapsed)


def isbn_candidate(col: Column | str) -> Column:
    """The text after leading whitespace and before the first whitespace,
    parenthesis, colon or full stop: the ISBN as catalogued, qualifiers cut."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"^\s*([^\s():.]*)", 1)
