"""Flatten a library database into the tables that the export jobs read.

The database keeps labels (call number prefixes and suffixes, shelf locations,
statuses) as look-up entries that rows name by id, and parts and metarecord
members as map entries. No volume or copy is dropped when an entry is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.attributes import attribute_map, attribute_pairs
from shelfwise.session import written

UNRESOLVED = "unresolved"


def _entries(entry: DataFrame, kind: str) -> DataFrame:
    return entry.filter(F.col("kind") == kind)


def _with_labels(rows: DataFrame, entry: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Replace the id in each column of ``kinds`` by the name of its entry of that kind.

    ``unresolved`` tells whether any id of the row has no entry. The look-up
    entries are written first: read back, their real size lets Spark broadcast
    them, so rows that share a popular label are not shuffled together.
    """
    lookup = written(entry.filter(F.col("kind").isin(*kinds)).select("id", "kind", "name"), "labels")
    rows = rows.withColumn(UNRESOLVED, F.lit(False))
    for kind in kinds:
        named = _entries(lookup, kind).select(F.col("id").alias(kind), F.struct("name").alias("__label"))
        rows = rows.join(named, kind, "left")
        missing = F.col(kind).isNotNull() & F.col("__label").isNull()
        rows = rows.withColumn(UNRESOLVED, F.col(UNRESOLVED) | missing).withColumn(kind, F.col("__label.name"))
        rows = rows.drop("__label")
    return rows


def record_attributes(record: DataFrame) -> DataFrame:
    """One row per attribute of every record whose attribute text is readable."""
    return record.select("id", F.inline(attribute_pairs(F.col("attrs"))))


def flatten_bibs(record: DataFrame) -> DataFrame:
    """Records in the layout of ``bib``, with ``unresolved`` for unreadable attributes."""
    attrs = attribute_map(F.col("attrs"))
    return record.select(
        "id", "marc", "create_date", "edit_date", "deleted", attrs.alias("attrs"),
        (F.col("attrs").isNotNull() & attrs.isNull()).alias(UNRESOLVED),
    )


def flatten_volumes(holding: DataFrame, entry: DataFrame) -> DataFrame:
    """Volumes in the layout of ``volume``, with ``unresolved`` for missing prefixes or suffixes."""
    volumes = _with_labels(_entries(holding, "volume"), entry, ("prefix", "suffix"))
    return volumes.select(
        "id", "record", "owning_lib", "label", "prefix", "suffix", "deleted", "create_date", "edit_date", UNRESOLVED
    )


def flatten_copies(holding: DataFrame, entry: DataFrame) -> DataFrame:
    """Copies in the layout of ``asset_copy``, with ``unresolved`` for missing locations or statuses.

    A copy with several parts gets the lowest.
    """
    parts = _entries(entry, "part").groupBy(F.col("target_copy").alias("id")).agg(F.min("part").alias("part"))
    copies = _with_labels(_entries(holding, "copy"), entry, ("location", "status"))
    return copies.join(parts, "id", "left").select(
        "id", "barcode", "call_number", "circ_lib", "location", "status", "circ_modifier", "part",
        "deleted", "create_date", "edit_date", UNRESOLVED,
    )


def flatten_metarecords(entry: DataFrame) -> DataFrame:
    """Metarecords in the layout of ``metarecord``: each with its distinct members, ascending."""
    members = _entries(entry, "member").filter(F.col("source").isNotNull())
    sources = members.groupBy(F.col("metarecord").alias("id")).agg(F.sort_array(F.collect_set("source")).alias("sources"))
    none = F.array().cast("array<bigint>")
    return _entries(entry, "metarecord").select("id", "master_record").join(sources, "id", "left").select(
        "id", "master_record", F.coalesce("sources", none).alias("sources")
    )


def stray_members(entry: DataFrame) -> DataFrame:
    """Member entries that name no existing metarecord."""
    known = _entries(entry, "metarecord").select(F.col("id").alias("metarecord"))
    return _entries(entry, "member").join(known, "metarecord", "left_anti")
