"""Holds: resolving a hold's bib, and open-hold demand per bib and system.

A hold's ``target`` names a row of a table chosen by ``hold_type``: ``T`` a
bib, ``C`` a copy, ``V`` a volume, ``P`` a monograph part (carried on copies),
``M`` a metarecord. Finding the bib of one hold (``hold_bib``) and counting
the holds of one bib (the ``*_demand`` operators) follow different rules, so
they are separate lookups.

Demand counts a hold when it is open at ``as_of`` and its pickup library lies
in a system; it ignores scope, ``since`` and deleted flags. Open holds are
aggregated per (type, target, system) first - map-side, so a heavily requested
target reaches the shuffle as a few partial counts - and written. Copies, volumes
and bibs that are not on hold drop out at their first join; the counts of the
others are joined to the distinct (type, target, bib) pairs and summed. Each hold has one
type and one target, so the sums equal counts of distinct holds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.changes import open_holds
from shelfwise.operators.scope import org_system
from shelfwise.session import written

HOLD_TYPES = ("M", "P", "V", "T", "C")


def metarecord_members(metarecord: DataFrame) -> DataFrame:
    """Distinct ``(metarecord, bibid)`` pairs from each metarecord's sources."""
    return metarecord.select(
        F.col("id").alias("metarecord"), F.explode("sources").alias("bibid")
    ).distinct()


def bib_metarecord(metarecord: DataFrame) -> DataFrame:
    """One metarecord per listed bib: the lowest id that lists it."""
    return metarecord_members(metarecord).groupBy("bibid").agg(F.min("metarecord").alias("metarecord"))


def _related_by_metarecord(members: DataFrame, home: DataFrame) -> DataFrame:
    """``(m0, metarecord)``: every metarecord sharing a member with ``m0``.

    Only metarecords that are some bib's own metarecord are expanded, and the
    pairs are made distinct before any bib is attached.
    """
    homes = home.select(F.col("metarecord").alias("m0")).distinct()
    own = members.join(homes, members.metarecord == homes.m0, "inner").select("m0", "bibid")
    other = members.select(F.col("bibid").alias("__b"), F.col("metarecord").alias("related"))
    return own.join(other, own.bibid == other["__b"], "inner").select("m0", "related").distinct()


def related_metarecords(metarecord: DataFrame) -> DataFrame:
    """``(bibid, metarecord)``: two hops from a bib's own metarecord (not a closure)."""
    members = metarecord_members(metarecord)
    home = bib_metarecord(metarecord)
    related = _related_by_metarecord(members, home)
    return home.join(related, home.metarecord == related.m0, "inner").select(
        "bibid", F.col("related").alias("metarecord")
    )


def _open_hold_counts(hold: DataFrame, org_unit: DataFrame, as_of: datetime) -> DataFrame:
    """Open holds per (hold_type, target, system_id); pickups without a system dropped.

    Hold ids are unique, so a plain count is a distinct count and combines
    map-side even for the most requested target. All five demand terms read
    this one aggregate, so the hold table is scanned and shuffled once.
    """
    systems = org_system(org_unit).filter(F.col("system_id").isNotNull()).select(
        F.col("id").alias("pickup_lib"), "system_id"
    )
    holds = open_holds(hold, as_of).select("hold_type", "target", "pickup_lib")
    return (
        holds.join(systems, "pickup_lib", "inner")
        .groupBy("hold_type", "target", "system_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _only(pairs: DataFrame, bibs: DataFrame | None) -> DataFrame:
    """Keep pairs whose bib is in ``bibs`` (all when ``bibs`` is None)."""
    if bibs is None:
        return pairs
    return pairs.join(bibs.select(F.col("bibid").alias("__b")), F.col("bibid") == F.col("__b"), "left_semi")


def demand_targets(
    held: DataFrame,
    bib: DataFrame,
    metarecord: DataFrame,
    volume: DataFrame,
    asset_copy: DataFrame,
    hold_types: tuple[str, ...] = HOLD_TYPES,
) -> DataFrame:
    """Distinct ``(hold_type, target, bibid)`` for the targets in ``held(hold_type, target)``:
    which bibs a hold on a target counts for.

    ``T``: the bib itself, if it exists. ``C``: the bib of the copy's volume.
    ``V``: the volume's bib (no copy needed). ``P``: every bib with a copy
    carrying the part. ``M``: every bib whose own metarecord shares a member
    with the target metarecord. Deleted flags are ignored.
    """
    parts = []

    def on_hold(rows: DataFrame, column: str, kind: str) -> DataFrame:
        """Rows that a hold of this type targets, with ``hold_type`` and ``target``."""
        targets = held.filter(F.col("hold_type") == kind).select(F.col("target").alias("__t"))
        found = rows.join(targets, F.col(column) == F.col("__t"), "left_semi")
        return found.withColumn("target", F.col(column)).withColumn("hold_type", F.lit(kind))

    pair = ("hold_type", "target", "bibid")
    if any(kind in hold_types for kind in "CPV"):
        vols = volume.select(F.col("id").alias("call_number"), F.col("record").alias("bibid"))
    if "C" in hold_types:
        parts.append(on_hold(asset_copy.select("id", "call_number"), "id", "C").join(vols, "call_number").select(*pair))
    if "P" in hold_types:
        carrying = on_hold(asset_copy.select("part", "call_number"), "part", "P")
        parts.append(carrying.join(vols, "call_number").select(*pair).distinct())
    if "V" in hold_types:
        parts.append(on_hold(vols, "call_number", "V").select(*pair))
    if "T" in hold_types:
        parts.append(on_hold(bib.select("id", F.col("id").alias("bibid")), "id", "T").select(*pair))
    if "M" in hold_types:
        parts.append(
            related_metarecords(metarecord).select(
                F.lit("M").alias("hold_type"), F.col("metarecord").alias("target"), "bibid"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _demand(
    hold: DataFrame,
    bib: DataFrame,
    metarecord: DataFrame,
    volume: DataFrame,
    asset_copy: DataFrame,
    org_unit: DataFrame,
    as_of: datetime,
    hold_types: tuple[str, ...],
    bibs: DataFrame | None,
) -> DataFrame:
    counts = written(_open_hold_counts(hold, org_unit, as_of).filter(F.col("hold_type").isin(*hold_types)), "open-holds")
    held = counts.select("hold_type", "target")
    targets = _only(demand_targets(held, bib, metarecord, volume, asset_copy, hold_types), bibs)
    return (
        counts.join(targets, ["hold_type", "target"], "inner")
        .groupBy("bibid", "system_id")
        .agg(F.sum("n").cast("bigint").alias("holds"))
        .filter(F.col("holds") > 0)
    )


def metarecord_demand(
    hold: DataFrame, metarecord: DataFrame, org_unit: DataFrame, as_of: datetime, bibs: DataFrame | None = None
) -> DataFrame:
    """Open ``M`` holds on any metarecord related to the bib's own metarecord."""
    return _demand(hold, None, metarecord, None, None, org_unit, as_of, ("M",), bibs)


def part_demand(
    hold: DataFrame, asset_copy: DataFrame, volume: DataFrame, org_unit: DataFrame, as_of: datetime,
    bibs: DataFrame | None = None,
) -> DataFrame:
    """Open ``P`` holds on a part carried by a copy of the bib, once per hold."""
    return _demand(hold, None, None, volume, asset_copy, org_unit, as_of, ("P",), bibs)


def volume_demand(
    hold: DataFrame, volume: DataFrame, org_unit: DataFrame, as_of: datetime, bibs: DataFrame | None = None
) -> DataFrame:
    """Open ``V`` holds on the bib's volumes (no copy is needed)."""
    return _demand(hold, None, None, volume, None, org_unit, as_of, ("V",), bibs)


def title_demand(
    hold: DataFrame, bib: DataFrame, org_unit: DataFrame, as_of: datetime, bibs: DataFrame | None = None
) -> DataFrame:
    """Open ``T`` holds on the bib itself; targets that are not bibs count nowhere."""
    return _demand(hold, bib, None, None, None, org_unit, as_of, ("T",), bibs)


def copy_demand(
    hold: DataFrame, asset_copy: DataFrame, volume: DataFrame, org_unit: DataFrame, as_of: datetime,
    bibs: DataFrame | None = None,
) -> DataFrame:
    """Open ``C`` holds on copies lying on the bib's volumes."""
    return _demand(hold, None, None, volume, asset_copy, org_unit, as_of, ("C",), bibs)


def hold_demand(
    hold: DataFrame,
    bib: DataFrame,
    metarecord: DataFrame,
    volume: DataFrame,
    asset_copy: DataFrame,
    org_unit: DataFrame,
    as_of: datetime,
    bibs: DataFrame | None = None,
) -> DataFrame:
    """Open-hold demand per (bibid, system_id): metarecord + part + volume +
    title + copy demand. A hold has one type and one target, and the
    target-to-bib pairs are distinct, so one join and one sum give the
    distinct-hold count for all five at once.

    ``bibs(bibid)``, when given, limits the result to those bibs: the pairs
    are narrowed before the join, so an extract of a few holds does not
    compute demand for the whole catalogue.
    """
    return _demand(hold, bib, metarecord, volume, asset_copy, org_unit, as_of, HOLD_TYPES, bibs)


def hold_bib(hold: DataFrame, asset_copy: DataFrame, volume: DataFrame, metarecord: DataFrame) -> DataFrame:
    """``(id, hold_type, bibid)`` for each hold, following its target by type.

    ``T``: the target itself, unchecked. ``C``: the copy's volume's record.
    ``V``: the volume's record, only if some copy lists that volume. ``P``: the
    lowest record among volumes of copies carrying the part. ``M``: the
    metarecord's master record. Other types: -1. No match: NULL. Deleted
    flags are ignored. Lookups are narrowed to the targets actually held, so
    resolving a small set of holds reads little of the copy table. Title holds,
    which are most, need no look-up and take no part in any join.
    """
    every = hold.select("id", "hold_type", "target")
    looked_up = F.coalesce(F.col("hold_type").isin("C", "V", "P", "M"), F.lit(False))
    direct = every.filter(~looked_up).select(
        "id", "hold_type", F.when(F.col("hold_type") == "T", F.col("target")).otherwise(F.lit(-1).cast("bigint")).alias("bibid")
    )
    holds = every.filter(looked_up)
    wanted = holds.select("hold_type", "target").distinct()

    def targets(kind: str) -> DataFrame:
        return wanted.filter(F.col("hold_type") == kind).select(F.col("target").alias("__t"))

    vols = volume.select(F.col("id").alias("call_number"), F.col("record").alias("bibid"))
    copies = asset_copy.select("id", "call_number", "part")

    c_copies = copies.join(targets("C"), copies.id == F.col("__t"), "left_semi")
    by_copy = c_copies.join(vols, "call_number", "inner").select(
        F.lit("C").alias("hold_type"), F.col("id").alias("target"), "bibid"
    )
    v_vols = vols.join(targets("V"), vols.call_number == F.col("__t"), "left_semi").join(
        copies.select("call_number").distinct(), "call_number", "left_semi"
    )
    by_volume = v_vols.select(F.lit("V").alias("hold_type"), F.col("call_number").alias("target"), "bibid")
    p_copies = copies.filter(F.col("part").isNotNull()).join(
        targets("P"), F.col("part") == F.col("__t"), "left_semi"
    )
    by_part = (
        p_copies.join(vols, "call_number", "inner")
        .groupBy("part")
        .agg(F.min("bibid").alias("bibid"))
        .select(F.lit("P").alias("hold_type"), F.col("part").alias("target"), "bibid")
    )
    metas = metarecord.join(targets("M"), metarecord.id == F.col("__t"), "left_semi")
    by_meta = metas.select(
        F.lit("M").alias("hold_type"), F.col("id").alias("target"), F.col("master_record").alias("bibid")
    )
    lookup = by_copy.unionByName(by_volume).unionByName(by_part).unionByName(by_meta)
    found = holds.join(lookup, ["hold_type", "target"], "left").select("id", "hold_type", "bibid")
    return direct.unionByName(found)
