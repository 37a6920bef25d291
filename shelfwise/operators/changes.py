"""Change selection: which rows an extract exports for a scope and a watermark.

Time tests are strict (``> since``) and a NULL time never passes. Where a row
qualifies through either of two tables' edit times, the selector is written
as two disjoint branches, each with a simple predicate that reaches its
Parquet scan (``PushedFilters``); on a nightly diff both branches read little
and AQE broadcasts their small sides instead of shuffling whole tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.scope import carried, in_scope
from shelfwise.functions.times import ts_lit
from shelfwise.session import written

# A forced full load exports loans of the last three years only.
FORCED_FULL_LOAN_YEARS = 3


def _after(col: str, since: datetime) -> Column:
    return F.col(col) > ts_lit(since)


def _not_after(col: str, since: datetime) -> Column:
    return F.col(col).isNull() | (F.col(col) <= ts_lit(since))


def live_volumes(volume: DataFrame) -> DataFrame:
    return volume.filter(F.col("deleted") == F.lit(False))


def live_copies(
    asset_copy: DataFrame,
    volume: DataFrame,
    copy_columns: tuple[str, ...] = (),
    volume_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Copies in service: the copy and its volume both undeleted.

    Deleting a volume removes all of its copies (cascading soft delete); a
    copy whose volume row is missing is not live. Extra columns of either
    side can be carried along so callers need no second join.
    """
    vols = live_volumes(volume).select(
        F.col("id").alias("__vol"), "record", "owning_lib", *volume_columns
    )
    copies = asset_copy.filter(F.col("deleted") == F.lit(False)).select(
        "id", "call_number", "circ_lib", *copy_columns
    )
    return copies.join(vols, copies.call_number == vols["__vol"], "inner").select(
        "id", "call_number", "record", "owning_lib", "circ_lib", *copy_columns, *volume_columns
    )


def open_holds(hold: DataFrame, as_of: datetime) -> DataFrame:
    """Holds open at ``as_of``: not cancelled, not fulfilled, not expired.

    An expiry equal to ``as_of`` is closed; no expiry is open; frozen holds
    are open.
    """
    return hold.filter(
        F.col("cancel_time").isNull()
        & F.col("fulfillment_time").isNull()
        & (F.col("expire_time").isNull() | (F.col("expire_time") > ts_lit(as_of)))
    )


def changed_bibs(bib: DataFrame, volume: DataFrame, scope: DataFrame, since: datetime) -> DataFrame:
    """Bib ids with a live volume owned in scope where the bib or that volume
    was edited after ``since``. The bib's own deleted flag is not tested."""
    more = carried(scope)
    vols = in_scope(live_volumes(volume), "owning_lib", scope).select(F.col("record").alias("id"), "edit_date", *more)
    edited_vols = vols.filter(_after("edit_date", since)).select("id", *more)
    by_volume = edited_vols.join(bib.select("id"), "id", "left_semi")
    edited = bib.filter(_after("edit_date", since)).select("id")
    by_bib = vols.select("id", *more).join(edited, "id", "left_semi")
    return by_volume.unionByName(by_bib).distinct()


def changed_items(
    asset_copy: DataFrame, volume: DataFrame, scope: DataFrame, since: datetime
) -> DataFrame:
    """Ids of live copies on live volumes owned in scope where the copy or the
    volume was edited after ``since``. The copy's circ_lib plays no part."""
    more = carried(scope)
    vols = in_scope(live_volumes(volume), "owning_lib", scope).select(
        F.col("id").alias("__vol"), F.col("edit_date").alias("__vol_edit"), *more
    )
    copies = asset_copy.filter(F.col("deleted") == F.lit(False)).select(
        "id", "call_number", "edit_date"
    )
    # Copy edited: any in-scope live volume.
    by_copy = copies.filter(_after("edit_date", since)).join(
        vols, F.col("call_number") == F.col("__vol"), "inner"
    )
    # Copy not edited, volume edited: disjoint from the first branch.
    by_volume = copies.filter(_not_after("edit_date", since)).join(
        vols.filter(_after("__vol_edit", since)), F.col("call_number") == F.col("__vol"), "inner"
    )
    return by_copy.select("id", *more).unionByName(by_volume.select("id", *more))


def years_before(ts: datetime, years: int) -> datetime:
    """The same calendar moment ``years`` earlier (29 February becomes the 28th)."""
    try:
        return ts.replace(year=ts.year - years)
    except ValueError:
        return ts.replace(year=ts.year - years, day=28)


def loan_cutoff(since: datetime, as_of: datetime, forced_full: bool) -> datetime:
    """Lower bound for loans: ``since``, or three years before ``as_of`` when forced."""
    return years_before(as_of, FORCED_FULL_LOAN_YEARS) if forced_full else since


def scope_copies(asset_copy: DataFrame, volume: DataFrame, scope: DataFrame) -> DataFrame:
    """Live copies whose volume is owned in scope (the owner decides, not circ_lib)."""
    vols = in_scope(live_volumes(volume), "owning_lib", scope).select(
        F.col("id").alias("__vol"), "record", *carried(scope)
    )
    copies = asset_copy.filter(F.col("deleted") == F.lit(False)).select(
        F.col("id").alias("copy_id"), "barcode", "call_number"
    )
    return copies.join(vols, copies.call_number == vols["__vol"], "inner").select(
        "copy_id", "barcode", F.col("record").alias("bibid"), *carried(scope)
    )


def new_loan_rows(
    loan: DataFrame, asset_copy: DataFrame, volume: DataFrame, scope: DataFrame, since: datetime
) -> DataFrame:
    """One row per distinct loan started after ``since`` on a live in-scope copy,
    with the copy's barcode and bib. Replayed rows collapse to one."""
    recent = loan.filter(_after("xact_start", since))
    copies = scope_copies(asset_copy, volume, scope)
    joined = recent.join(copies, recent.target_copy == copies.copy_id, "inner")
    return joined.dropDuplicates(["id", *carried(scope)])


def changed_loan_rows(
    loan: DataFrame, loan_change: DataFrame, asset_copy: DataFrame, volume: DataFrame, scope: DataFrame, since: datetime
) -> DataFrame:
    """Like ``new_loan_rows``, with the loans that the log shows changed after
    ``since`` too, and ``changes``, the kinds of change logged since then.

    The log since the watermark is reduced to one row per loan and written, so
    that Spark broadcasts a night's changes instead of shuffling all loans.
    """
    log = loan_change.filter(_after("change_time", since)).groupBy(F.col("loan").alias("id"))
    log = written(log.agg(F.sort_array(F.collect_set("change")).alias("changes")), "changed-loans")
    touched = loan.join(log, "id", "left").filter(_after("xact_start", since) | F.col("changes").isNotNull())
    copies = scope_copies(asset_copy, volume, scope)
    joined = touched.join(copies, touched.target_copy == copies.copy_id, "inner").dropDuplicates(["id"])
    return joined.withColumn("changes", F.coalesce("changes", F.array().cast("array<string>")))


def new_loans(
    loan: DataFrame, asset_copy: DataFrame, volume: DataFrame, scope: DataFrame, since: datetime
) -> DataFrame:
    """Ids of loans started after ``since`` on live copies owned in scope."""
    return new_loan_rows(loan, asset_copy, volume, scope, since).select("id")


def changed_patrons(patron: DataFrame, scope: DataFrame, since: datetime) -> DataFrame:
    """Undeleted patrons with home_ou in scope updated after ``since``."""
    live = patron.filter((F.col("deleted") == F.lit(False)) & _after("last_update_time", since))
    return in_scope(live, "home_ou", scope).select("id", *carried(scope))


def new_holds(hold: DataFrame, scope: DataFrame, since: datetime, as_of: datetime) -> DataFrame:
    """Ids of holds open at ``as_of``, requested after ``since``, picked up in scope."""
    recent = open_holds(hold, as_of).filter(_after("request_time", since))
    return in_scope(recent, "pickup_lib", scope).select("id", *carried(scope))


def deleted_items_since(
    asset_copy: DataFrame, volume: DataFrame, scope: DataFrame, since: datetime
) -> DataFrame:
    """Copies owned in scope that left service since ``since``: the copy is
    deleted and was edited after ``since``, or its volume is deleted and was
    edited after ``since``. Diffs of live copies never carry these, so a
    vendor needs them to drop items from its snapshot."""
    vols = in_scope(volume, "owning_lib", scope).select(
        F.col("id").alias("__vol"),
        ((F.col("deleted") == F.lit(True)) & _after("edit_date", since)).alias("__vol_gone"),
    )
    copies = asset_copy.select(
        "id", "call_number",
        ((F.col("deleted") == F.lit(True)) & _after("edit_date", since)).alias("__copy_gone"),
    )
    joined = copies.join(vols, copies.call_number == vols["__vol"], "inner")
    return joined.filter(F.col("__copy_gone") | F.col("__vol_gone")).select(
        "id", F.when(F.col("__copy_gone"), F.lit("copy")).otherwise(F.lit("volume")).alias("reason")
    )


def closed_holds_since(hold: DataFrame, scope: DataFrame, since: datetime, as_of: datetime) -> DataFrame:
    """Holds picked up in scope that were open at ``since`` and closed by ``as_of``.

    The first of being fulfilled, cancelled or expired closes a hold and names
    the reason; what happens to it later changes nothing.
    """
    closed = F.least("fulfillment_time", "cancel_time", "expire_time")
    reason = F.when(closed == F.col("fulfillment_time"), "fulfilled").when(closed == F.col("cancel_time"), "cancelled")
    inside = (closed > ts_lit(since)) & (closed <= ts_lit(as_of))
    return in_scope(hold.filter(inside), "pickup_lib", scope).select(
        "id", closed.alias("closed_time"), reason.otherwise("expired").alias("reason")
    )
