"""The prefix trie of conversations: which of them share their first turns.

A node stands for a sequence of turns that at least one conversation begins
with; its members are all those conversations. The trie shows what packing
conversations by common prefixes saves, and which ones branch where.

Turns are not grouped one by one. Each conversation is cut into blocks of
``BLOCK`` turns, and a digest of all turns up to its end names each block, so
conversations are grouped by whole blocks first. Where all that reach a block's
beginning go on in the same way, the turns inside have the block's members. Only
blocks whose siblings diverge are opened and grouped turn by turn.

Sums over subtrees are made by doubling: in each step a node takes over what
the nodes one jump below have summed, and jumps get twice as long. Nodes with a
single member need no sums, as their subtree is a chain.

Texts leave the first stage as digests and word counts only. Lists of members
that end at a node are hashed piece by piece and never gathered.

Defined results: turns are ordered by turn (null first), role and text; null
role or text counts as empty. Rows without a conv_id take no part. Repeated rows
are turns of their own. Without conversations, there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.batches import pinned, slices

#: Turns that are grouped at once.
BLOCK = 4
#: The node of no turns.
ROOT = bytes(16)
#: Rows that a task returns at once, and ids that it joins to one piece of text.
RETURNED = 2048


def rows_of(batches: Iterator[pa.RecordBatch], texts: list[str]) -> Iterator[dict]:
    return (row for batch in batches for part in slices(batch, texts) for row in part.to_pylist())


def in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == RETURNED:
            yield pa.RecordBatch.from_pylist(waiting, schema=schema)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema=schema)


def streamed(df: DataFrame, texts: list[str], convert, schema: str) -> DataFrame:
    """What ``convert`` makes of each task's stream of rows."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: in_batches(convert(rows_of(batches, texts)), arrow), schema)


def digest(before: bytes, role: str, text: str) -> bytes:
    """Name of the node that a turn leads to."""
    role_bytes = role.encode("utf-8", "surrogatepass")
    found = hashlib.blake2b(before + len(role_bytes).to_bytes(8, "big") + role_bytes, digest_size=16)
    found.update(text.encode("utf-8", "surrogatepass"))
    return found.digest()


def blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: the node before it, and node and words of each turn in it."""

    def convert(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, members in groupby(rows, key=lambda row: row["conv_id"]):
            node, depth, steps = ROOT, 0, []
            start = node
            for row in members:
                node = digest(node, row["role"], row["text"])
                steps.append({"node": node, "words": len(row["text"].encode("utf-8", "surrogatepass").split())})
                if len(steps) == BLOCK:
                    yield {"conv_id": conv_id, "start": start, "depth": depth, "steps": steps, "last": None}
                    start, depth, steps = node, depth + BLOCK, []
            # The end of a conversation, with what is left of its turns.
            yield {"conv_id": conv_id, "start": start, "depth": depth, "steps": steps, "last": node}

    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, start binary, depth long, steps array<struct<node: binary, words: long>>, last binary"
    return streamed(rows, ["text"], convert, schema)


def ends(members: DataFrame) -> DataFrame:
    """node and ends_sha256 over the ids of the members (conv_id, node) that end there, in ascending order."""

    def join_ids(rows: Iterator[dict]) -> Iterator[dict]:
        for node, own in groupby(rows, key=lambda row: row["node"]):
            ids: list[int] = []
            for row in own:
                ids.append(row["conv_id"])
                if len(ids) == RETURNED:
                    yield {"node": node, "first": ids[0], "ids": ",".join(map(str, ids))}
                    ids = []
            if ids:
                yield {"node": node, "first": ids[0], "ids": ",".join(map(str, ids))}

    def hash_ids(rows: Iterator[dict]) -> Iterator[dict]:
        for node, pieces in groupby(rows, key=lambda row: row["node"]):
            found = hashlib.sha256(next(pieces)["ids"].encode())
            for piece in pieces:
                found.update(f",{piece['ids']}".encode())
            yield {"node": node, "ends_sha256": found.hexdigest()}

    # Ranges split a node in which very many conversations end.
    ranged = members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = streamed(ranged, [], join_ids, "node binary, first long, ids string")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "first")
    return streamed(pieces, ["ids"], hash_ids, "node binary, ends_sha256 string")


def members_by_node(found: DataFrame) -> DataFrame:
    """node, parent, depth, words, conv_id (smallest member) and n_convs of every node but the root."""
    kinds = found.where(F.size("steps") > 0).groupBy("start", "depth", "steps").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    kinds = pinned(kinds)
    siblings = kinds.groupBy("start").agg(F.count("*").alias("n_blocks"))
    marked = pinned(kinds.join(siblings, "start"))

    parent = lambda step, k: F.struct(
        step["node"].alias("node"), F.when(k == 0, F.col("start")).otherwise(F.get("steps", k - 1)["node"]).alias("parent"),
        (F.col("depth") + k + 1).alias("depth"), step["words"].alias("words"),
    )
    opened = marked.select("n_blocks", "n", "conv_id", F.explode(F.transform("steps", parent)).alias("at")).select("n_blocks", "n", "conv_id", "at.*")
    names = ["node", "parent", "depth", "words"]
    alone = opened.where("n_blocks = 1").select(*names, "conv_id", F.col("n").alias("n_convs"))
    apart = opened.where("n_blocks > 1").groupBy(*names).agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"))
    return alone.union(apart)


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """node, n_leaves and saved_tokens over the subtree of every node in ``nodes``.

    ``nodes`` holds each node's ``parent`` (null: none) and its own shares of both sums.
    """
    current = pinned(nodes.select("node", F.col("parent").alias("up"), "n_leaves", "saved_tokens"))
    while not current.where("up IS NOT NULL").isEmpty():
        gained = current.where("up IS NOT NULL").groupBy("up").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
        above = current.select(F.col("node").alias("up"), F.col("up").alias("next_up"))
        summed = current.join(gained.withColumnRenamed("up", "node"), "node", "left").join(above, "up", "left")
        current = pinned(summed.select(
            "node", F.col("next_up").alias("up"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens"),
        ))
    return current.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name conversations that have no turns. Columns:
    conv_id, the smallest member; depth; parent_conv_id, the parent's smallest
    member; n_convs; n_children; n_leaves, childless nodes in the subtree;
    saved_tokens, the words of the subtree's turns that need not be repeated;
    ends_sha256, a digest of the ids of members with no further turn.
    """
    found = pinned(blocks(turns))
    last = found.where("last IS NOT NULL").select("conv_id", F.col("last").alias("node"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        last = last.union(ids.join(last, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("node")))
    last = pinned(last)
    root = last.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = pinned(members_by_node(found).union(root))

    below = nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("chains"))
    nodes = pinned(nodes.join(below.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children", "chains"]))
    # The subtree of a node with one member is a chain with one leaf and nothing to save.
    shared = nodes.where("n_convs > 1 OR parent IS NULL")
    leaves = F.col("chains") + (F.col("n_children") == 0).cast("long")
    sums = subtree_sums(shared.select("node", "parent", leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node", "left").join(ends(last), "node", "left").join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
