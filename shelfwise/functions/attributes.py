"""Record attributes from the text in which a database prints them.

The text is a list of pairs such as ``"date1"=>"1998", "audience"=>NULL``. Inside
the quotes a double quote or backslash follows a backslash. Text that departs
from this form anywhere, or repeats a name, is unreadable as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"\\]*+(?:\\["\\][^"\\]*+)*+"'
_PAIR = rf"({_QUOTED})=>({_QUOTED}|NULL)"
_LIST = rf"\A(?:{_PAIR}(?:, {_PAIR})*+)?+\z"


def _unquoted(text: Column) -> Column:
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    return F.regexp_replace(inner, r'\\(["\\])', "$1")


def attribute_pairs(text: Column) -> Column:
    """Array of ``(name, value)``: empty for empty text, NULL for NULL or unreadable text."""
    names = F.transform(F.regexp_extract_all(text, F.lit(_PAIR), F.lit(1)), _unquoted)
    values = F.transform(
        F.regexp_extract_all(text, F.lit(_PAIR), F.lit(2)),
        lambda value: F.when(value != "NULL", _unquoted(value)),
    )
    readable = text.rlike(_LIST) & (F.size(F.array_distinct(names)) == F.size(names))
    return F.when(readable, F.arrays_zip(names.alias("name"), values.alias("value")))


def attribute_map(text: Column) -> Column:
    """``attribute_pairs`` as a map."""
    return F.map_from_entries(attribute_pairs(text))
