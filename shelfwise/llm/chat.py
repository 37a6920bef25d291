"""Conversations as training text, with a mask of what the model learns to write.

A template (see ``templates``) lays out the turns. Control strings inside the
turns' own texts are escaped, so no text can pass for the end of a turn, and
``read_back`` recovers every turn from the formatted text.

Turns reach their conversation through one shuffle and are rendered as a sorted
stream. ``conversation_digests`` keeps one turn in memory, however long the
conversation; ``format_conversations`` returns whole texts.

Defined results: a null role or text counts as empty. Turns are ordered by turn,
then role, then text, nulls first; repeated rows are turns of their own. Turns
without a conv_id form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.batches import slices
from shelfwise.llm.templates import COMMON_FILTERS, Piece, compile_template

#: A control string is a bracket and one of these; escapes put backslashes between the two.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
TEMPLATE = (
    "{% for turn in turns %}<s>[INST]{{ turn.role | escape }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)
#: Conversations handed back to Spark at once.
RETURNED = 1000


def escape(text: str) -> str:
    """Add a backslash inside every control string, escaped ones included."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


@lru_cache
def compiled(template: str) -> Callable[[dict], Iterator[Piece]]:
    return compile_template(template, {**COMMON_FILTERS, "escape": escape})


def read_back(pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text that arrives in pieces."""
    waiting: list[str] = []
    for piece in pieces:
        waiting.append(piece)
        if "</s>" in piece:
            text, end = "".join(waiting), 0
            for turn in TURN.finditer(text):
                yield unescape(turn[1]), unescape(turn[2])
                end = turn.end()
            waiting = [text[end:]]


def per_conversation(turns: DataFrame, schema: str, convert: Callable[[Iterator[dict]], tuple]) -> DataFrame:
    """One row per conversation: conv_id and what ``convert`` makes of its stream of turns."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    found_schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(schema)])
    arrow = to_arrow_schema(found_schema)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(zip(arrow.names, zip(*found))), schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for part in slices(batch, ["text"]) for row in part.to_pylist())
        found: list[tuple] = []
        for conv_id, members in groupby(stream, key=lambda row: row["conv_id"]):
            found.append((conv_id, *convert(members)))
            if len(found) == RETURNED:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    return rows.mapInArrow(run, found_schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """conv_id, the formatted text, and start and end of each stretch to learn (code points)."""

    def convert(members: Iterator[dict]) -> tuple:
        texts, starts, ends, at = [], [], [], 0
        for text, learned in compiled(template)({"turns": members}):
            texts.append(text)
            if learned:
                starts.append(at)
                ends.append(at + len(text))
            at += len(text)
        return "".join(texts), starts, ends

    schema = "formatted string, learn_start array<long>, learn_end array<long>"
    return per_conversation(turns, schema, convert)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns, learned text and size of every formatted conversation, read back from it."""

    def convert(members: Iterator[dict]) -> tuple:
        turn_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
        count = loss_chars = formatted_chars = 0

        def watched() -> Iterator[str]:
            nonlocal loss_chars, formatted_chars
            for text, learned in compiled(TEMPLATE)({"turns": members}):
                formatted_chars += len(text)
                if learned:
                    plain = unescape(text)
                    loss_chars += len(plain)
                    loss_hash.update(plain.encode())
                yield text

        for role, text in read_back(watched()):
            count += 1
            turn_hash.update(f"{role}\n{text}\n".encode())
        return count, turn_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return per_conversation(turns, schema, convert)
