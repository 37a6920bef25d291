"""Plain-Python versions of the catalogue rules, written independently of the
Spark code, to check it row by row on whole tables."""

from __future__ import annotations

import re
import unicodedata
import xml.etree.ElementTree as ET

NS = "{http://www.loc.gov/MARC21/slim}"

# Latin letters whose diacritic does not decompose in Unicode.
_UNDECOMPOSED = {"ł": "l", "đ": "d", "ø": "o", "ı": "i", "ħ": "h", "ŧ": "t"}
_KEEP = set("&@#+")


def normalize(text: str) -> str:
    out = []
    for ch in text.lower():
        ch = _UNDECOMPOSED.get(ch, ch)
        for part in unicodedata.normalize("NFD", ch):
            if unicodedata.category(part).startswith("M") or part in "'[]":
                continue
            if part.isalpha() or unicodedata.category(part) == "Nd" or part in _KEEP:
                out.append(part)
            else:
                out.append(" ")
    return re.sub(" +", " ", "".join(out)).strip()


def render(values: list[str]) -> str | None:
    return '["' + '","'.join(values) + '"]' if values else None


def parse(marc: str):
    """Element tree of a well-formed record, else None."""
    try:
        root = ET.fromstring(marc)
    except ET.ParseError:
        return None
    if root.tag.rpartition("}")[2] != "record":
        return None
    return root


def problem(marc: str) -> str | None:
    if parse(marc) is not None:
        return None
    return "malformed" if re.search(r"</(?:[\w.-]+:)?record\s*>", marc) else "unclosed"


def values(root, tag: str, code: str) -> list[str]:
    out = []
    for field in root.iter(NS + "datafield"):
        if field.get("tag") != tag:
            continue
        for sub in field.findall(NS + "subfield"):
            if sub.get("code") == code:
                out.append("".join(sub.itertext()))
    return out


def upcs(root) -> list[str]:
    return [normalize(v) for v in values(root, "024", "a")]


def years(root) -> list[str]:
    for tag in ("260", "264"):
        kept = [d for d in (re.sub(r"[^0-9]", "", v) for v in values(root, tag, "c")) if re.fullmatch(r"[0-9]{4}", d)]
        if kept:
            return kept
    return []


def publishers(root) -> list[str]:
    for tag in ("260", "264"):
        kept = [v.strip(" ") for v in values(root, tag, "b")]
        kept = [v for v in kept if len(v) > 2]
        if kept:
            return [normalize(v) for v in kept]
    return []


def isbn_candidate(value: str) -> str:
    return re.match(r"\s*([^\s():.]*)", value).group(1)


def isbns(raw_values: list[str]) -> list[str]:
    cands = [isbn_candidate(v) for v in raw_values]
    cands = sorted((c for c in cands if len(c) <= 13), key=lambda c: (-len(c), c))
    return [normalize(c) for c in cands]
