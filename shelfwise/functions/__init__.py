"""Column expressions shared by the operators. All run inside the JVM except
the MARC parser, which is one Arrow-batched pandas UDF."""

from shelfwise.functions.text import (
    call_number_label,
    clip_text,
    isbn_candidate,
    normalize_heading,
    render_list,
)
from shelfwise.functions.times import in_year, render_timestamp

__all__ = [
    "call_number_label",
    "clip_text",
    "in_year",
    "isbn_candidate",
    "normalize_heading",
    "render_list",
    "render_timestamp",
]
