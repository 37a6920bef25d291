"""MARCXML parsing.

Spark's ``xpath`` functions throw on the first malformed record and parse the
document once per call, and ``from_xml`` accepts trailing junk and drops
prefixed elements. So each record is parsed exactly once, by the standard
library's expat parser inside an Arrow UDF, into a validity flag
and the long form of its data fields: parallel arrays of tag, subfield code
and decoded text in document order. Everything after that - picking subfields,
cleaning, fallbacks, rendering - is built-in Spark expressions.

Spark may copy a deterministic UDF into a filter on its result, and then parses
every record again for the rows that pass, with a second set of Python workers.
``parse_marc`` is marked non-deterministic so that it stays where it is called.

A record is well formed when it is one XML document whose single root element
is ``record`` (default MARC namespace or any declared prefix); whitespace,
comments and processing instructions may follow the root, nothing else.
"""

from __future__ import annotations

import re
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

MARC_NS = "http://www.loc.gov/MARC21/slim"

PARSED_MARC = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType(), False),
        T.StructField("problem", T.StringType(), True),
        T.StructField("tags", T.ArrayType(T.StringType()), True),
        T.StructField("codes", T.ArrayType(T.StringType()), True),
        T.StructField("values", T.ArrayType(T.StringType()), True),
    ]
)

#: Records whose fields are Python objects at one time; the rest of a batch is in Arrow's compact form.
RECORDS_AT_ONCE = 500

_ROOT_END = re.compile(r"</(?:[\w.-]+:)?record\s*>")


def _parse_one(text: str | None) -> tuple[bool, str | None, list, list, list]:
    if text is None:
        return False, "missing", None, None, None
    tags: list[str] = []
    codes: list[str] = []
    values: list[str] = []
    state = {"depth": 0, "tag": None, "code": None, "buf": None, "root": None}

    def start(name, attrs):
        state["depth"] += 1
        ns, _, local = name.rpartition(" ")
        if state["depth"] == 1:
            state["root"] = local
        elif ns == MARC_NS and local == "datafield":
            state["tag"] = attrs.get("tag")
        elif ns == MARC_NS and local == "subfield" and state["tag"] is not None:
            state["code"] = attrs.get("code")
            state["buf"] = []

    def end(name):
        ns, _, local = name.rpartition(" ")
        if state["buf"] is not None and ns == MARC_NS and local == "subfield":
            tags.append(state["tag"])
            codes.append(state["code"])
            values.append("".join(state["buf"]))
            state["buf"] = None
        elif ns == MARC_NS and local == "datafield":
            state["tag"] = None
        state["depth"] -= 1

    def chars(data):
        if state["buf"] is not None:
            state["buf"].append(data)

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        reason = "malformed" if _ROOT_END.search(text) else "unclosed"
        return False, reason, None, None, None
    if state["root"] != "record":
        return False, "malformed", None, None, None
    return True, None, tags, codes, values


def parse_records(marc: pa.Array) -> pa.Array:
    """One ``PARSED_MARC`` struct per record."""
    kind = to_arrow_type(PARSED_MARC)
    parts = [pa.array([], kind)]
    for start in range(0, len(marc), RECORDS_AT_ONCE):
        columns = zip(*map(_parse_one, marc.slice(start, RECORDS_AT_ONCE).to_pylist()))
        parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)))
    return pa.concat_arrays(parts)


#: Parse each MARCXML record once; see the module docstring.
parse_marc = F.arrow_udf(parse_records, PARSED_MARC).asNondeterministic()


def subfields(parsed: Column) -> Column:
    """``array<struct<tag, code, value>>`` of a parsed record, document order."""
    return F.arrays_zip(
        parsed["tags"].alias("tag"), parsed["codes"].alias("code"), parsed["values"].alias("value")
    )


def marc_values(parsed: Column, tag: str, code: str) -> Column:
    """Values of one subfield of one tag, in document order; NULL if malformed."""
    picked = F.filter(subfields(parsed), lambda f: (f["tag"] == tag) & (f["code"] == code))
    return F.transform(picked, lambda f: f["value"])
