"""The five vendor extracts: bibs, items, circs, patrons and holds.

Each extract is a selection (``select_*``, from ``operators.changes``) and an
enrichment (``*_rows``). The selection is written once to the shared checkpoint
folder (``pin``); the enrichment joins everything else to it with
``restrict``, so MARC is
parsed only for selected bibs and per-key statistics read the whole history of
just the selected keys without shuffling the big tables. Rows carry the source
id as ``__order`` so the sink can write them ascending; ``finish`` drops it.
Times are rendered as export text in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import call_number_label, clip_text, render_list
from shelfwise.functions.times import render_timestamp, ts_lit
from shelfwise.operators import catalog, changes, circulation, holds, patrons
from shelfwise.operators.catalog import AUTHOR_LENGTH, TITLE_LENGTH
from shelfwise.operators.scope import branch_names, org_scope, org_system
from shelfwise.plans.mined import MINED
from shelfwise.plans.usage import ITEM_USAGE, PATRON_USAGE
from shelfwise.plans.window import RunWindow
from shelfwise.session import written

ORDER = "__order"

BIBS_COLUMNS = ("id", "isbn", "upc", "mat_type", "title", "author", "publication_date", "publisher")
ITEMS_COLUMNS = (
    "copyid", "barcode", "bibid", "isbn", "upc", "collection_code", "mat_type", "branch_location",
    "owning_branch", "call_number", "shelf_location", "create_date", "status", "last_checkout",
    "last_checkin_date", "due_date", "ytd_circ_count", "circ_count",
)
CIRCS_COLUMNS = (
    "copyid", "barcode", "bibid", "checkout_date", "checkout_branch", "patron_id", "due_date",
    "checkin_date",
)
PATRONS_COLUMNS = (
    "patronid", "exiration_date", "patron_branch", "patron_status", "patron_circ_ytd",
    "patron_prev_year_circ_count", "patron_circ_count", "patron_last_active",
    "patron_last_checkout_date", "patron_create_date", "street1", "street2", "city", "state", "zip",
)
HOLDS_COLUMNS = ("bibid", "branch", "current_request_count", "report_time")

ENTITIES = ("bibs", "items", "circs", "patrons", "holds")
COLUMNS = {
    "bibs": BIBS_COLUMNS,
    "items": ITEMS_COLUMNS,
    "circs": CIRCS_COLUMNS,
    "patrons": PATRONS_COLUMNS,
    "holds": HOLDS_COLUMNS,
}


def finish(df: DataFrame) -> DataFrame:
    """Drop the ordering key after sorting by it (for previews and tests)."""
    return df.orderBy(ORDER).drop(ORDER)


def pin(ids: DataFrame) -> DataFrame:
    """Write a selection once to shared storage.

    The enrichment joins refer to the selected ids several times. Read back,
    the ids have a known size: Spark broadcasts a nightly selection, so copies,
    loans and MARC records are filtered while they are scanned, and shuffles a
    full load.
    """
    return written(ids, "selection")


def restrict(df: DataFrame, key: str, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``."""
    return df.join(ids.select(F.col(id_col).alias("__k")), df[key] == F.col("__k"), "left_semi")


def _isbn_text(bib_field: DataFrame, bibs: DataFrame) -> DataFrame:
    fields = restrict(bib_field, "record", bibs, "bibid")
    return catalog.bib_isbns(fields).select("bibid", F.col("text").alias("isbn"))


def _mined_text(t: Mapping[str, DataFrame], bibs: DataFrame) -> DataFrame:
    """Mined fields of ``bibs``: the run's stored ones if there are any, else parsed now."""
    stored = t.get(MINED)
    if stored is not None:
        mined = restrict(stored, "bibid", bibs, "bibid")
    else:
        mined = catalog.mined_marc(restrict(t["bib"], "id", bibs, "bibid"))
    return mined.select(
        "bibid",
        render_list(F.col("upcs")).alias("upc"),
        render_list(F.col("years")).alias("publication_date"),
        render_list(F.col("publishers")).alias("publisher"),
    )


def bibs_rows(t: Mapping[str, DataFrame], ids: DataFrame, w: RunWindow | None = None) -> DataFrame:
    """Catalogue rows for the bib ids in ``ids(id)``."""
    bibs = restrict(t["bib"], "id", ids).select(F.col("id").alias("bibid"), "attrs")
    summary = restrict(t["bib_summary"], "id", ids).select(
        F.col("id").alias("bibid"),
        clip_text("title", TITLE_LENGTH).alias("title"),
        clip_text("author", AUTHOR_LENGTH).alias("author"),
    )
    out = (
        bibs.join(_isbn_text(t["bib_field"], bibs), "bibid", "left")
        .join(_mined_text(t, bibs), "bibid", "left")
        .join(summary, "bibid", "left")
    )
    return out.select(
        F.col("bibid").alias("id"), "isbn", "upc", catalog.format_of(F.col("attrs")).alias("mat_type"),
        "title", "author", "publication_date", "publisher", F.col("bibid").alias(ORDER),
    )


def select_bibs(t: Mapping[str, DataFrame], scope: DataFrame, w: RunWindow) -> DataFrame:
    return changes.changed_bibs(t["bib"], t["volume"], scope, w.since)


def items_rows(t: Mapping[str, DataFrame], ids: DataFrame, w: RunWindow) -> DataFrame:
    """Holdings rows for the copy ids in ``ids(id)``; a copy whose volume,
    owning unit or circulating unit cannot be found yields no row."""
    org = t["org_unit"]
    copies = restrict(t["asset_copy"], "id", ids).select(
        F.col("id").alias("copyid"), "barcode", "call_number", "circ_lib", "location", "status",
        "circ_modifier", "create_date",
    )
    vols = t["volume"].select(
        F.col("id").alias("call_number"), F.col("record").alias("bibid"), "owning_lib",
        "prefix", "label", "suffix",
    )
    base = (
        copies.join(vols, "call_number", "inner")
        .join(branch_names(org, "circ_lib", "branch_location"), "circ_lib", "inner")
        .join(branch_names(org, "owning_lib", "owning_branch"), "owning_lib", "inner")
    )
    bibs = pin(base.select("bibid").distinct())
    stored = t.get(ITEM_USAGE)
    if stored is None:
        stats = circulation.item_loan_stats(restrict(t["loan"], "target_copy", ids), w.as_of)
    else:
        stats = restrict(stored, "copy_id", ids)
    stats = stats.withColumnRenamed("copy_id", "copyid")
    out = (
        base.join(_isbn_text(t["bib_field"], bibs), "bibid", "left")
        .join(_mined_text(t, bibs).select("bibid", "upc"), "bibid", "left")
        .join(stats, "copyid", "left")
    )
    return out.select(
        "copyid", "barcode", "bibid", "isbn", "upc",
        F.col("location").alias("collection_code"),
        F.col("circ_modifier").alias("mat_type"),
        "branch_location", "owning_branch",
        call_number_label(F.col("prefix"), F.col("label"), F.col("suffix")).alias("call_number"),
        F.col("location").alias("shelf_location"),
        render_timestamp(F.col("create_date")).alias("create_date"),
        "status",
        render_timestamp(F.col("last_start")).alias("last_checkout"),
        render_timestamp(F.col("last_finish")).alias("last_checkin_date"),
        render_timestamp(F.col("open_due")).alias("due_date"),
        F.coalesce(F.col("loans_this_year"), F.lit(0)).cast("bigint").alias("ytd_circ_count"),
        F.coalesce(F.col("loans_total"), F.lit(0)).cast("bigint").alias("circ_count"),
        F.col("copyid").alias(ORDER),
    )


def select_items(t: Mapping[str, DataFrame], scope: DataFrame, w: RunWindow) -> DataFrame:
    return changes.changed_items(t["asset_copy"], t["volume"], scope, w.since)


def select_circs(t: Mapping[str, DataFrame], scope: DataFrame, w: RunWindow) -> DataFrame:
    """Distinct loans started after the loan bound on live copies owned in scope,
    with the copy's barcode and bib (the selection carries what it joined)."""
    bound = changes.loan_cutoff(w.since, w.as_of, w.forced_full)
    return changes.new_loan_rows(t["loan"], t["asset_copy"], t["volume"], scope, bound)


def circs_rows(
    t: Mapping[str, DataFrame], loans: DataFrame, w: RunWindow, more: tuple[str, ...] = ()
) -> DataFrame:
    """Circulation rows for selected loans; a loan whose lending unit is unknown yields no row.

    ``more`` names columns of ``loans`` to carry along.
    """
    out = loans.join(branch_names(t["org_unit"], "circ_lib", "checkout_branch"), "circ_lib", "inner")
    # Through the few patrons that are gone, not a join of every loan on its patron.
    out = circulation.flag_missing(out, "usr", t["patron"], "__gone")
    return out.select(
        F.col("copy_id").alias("copyid"), "barcode", "bibid",
        render_timestamp(F.col("xact_start")).alias("checkout_date"),
        "checkout_branch",
        F.when(~F.col("__gone"), F.col("usr")).alias("patron_id"),
        render_timestamp(F.col("due_date")).alias("due_date"),
        render_timestamp(F.col("checkin_time")).alias("checkin_date"),
        *more,
        F.col("id").alias(ORDER),
    )


def patrons_rows(t: Mapping[str, DataFrame], ids: DataFrame, w: RunWindow) -> DataFrame:
    """Patron rows for the patron ids in ``ids(id)``; a patron whose home unit
    is unknown yields no row. Usage comes from the run's stored statistics if it
    has any, else from the whole loan history of just these patrons."""
    people = restrict(t["patron"], "id", ids).select(
        F.col("id").alias("patronid"), "home_ou", "barred", "deleted", "active", "create_date",
        "expire_date",
    )
    homes = branch_names(t["org_unit"], "home_ou", "patron_branch")
    stored = t.get(PATRON_USAGE)
    if stored is None:
        stats = circulation.patron_loan_stats(restrict(t["loan"], "usr", ids), w.as_of)
    else:
        stats = restrict(stored, "usr", ids)
    stats = stats.withColumnRenamed("usr", "patronid")
    activity = circulation.patron_last_activity(restrict(t["patron_activity"], "usr", ids)).withColumnRenamed(
        "usr", "patronid"
    )
    address = patrons.latest_address(restrict(t["patron_address"], "usr", ids)).drop("id").withColumnRenamed(
        "usr", "patronid"
    )
    out = (
        people.join(homes, "home_ou", "inner")
        .join(stats, "patronid", "left")
        .join(activity, "patronid", "left")
        .join(address, "patronid", "left")
    )
    return out.select(
        "patronid",
        render_timestamp(F.col("expire_date")).alias("exiration_date"),
        "patron_branch",
        patrons.patron_status(F.col("barred"), F.col("deleted"), F.col("active")).alias("patron_status"),
        F.coalesce(F.col("loans_this_year"), F.lit(0)).cast("bigint").alias("patron_circ_ytd"),
        F.coalesce(F.col("prev_year"), F.lit(0)).cast("bigint").alias("patron_prev_year_circ_count"),
        F.coalesce(F.col("loans_total"), F.lit(0)).cast("bigint").alias("patron_circ_count"),
        render_timestamp(F.col("last_active")).alias("patron_last_active"),
        render_timestamp(F.col("last_start")).alias("patron_last_checkout_date"),
        render_timestamp(F.col("create_date")).alias("patron_create_date"),
        "street1", "street2", "city", "state", F.col("post_code").alias("zip"),
        F.col("patronid").alias(ORDER),
    )


def select_patrons(t: Mapping[str, DataFrame], scope: DataFrame, w: RunWindow) -> DataFrame:
    return changes.changed_patrons(t["patron"], scope, w.since)


def select_holds(t: Mapping[str, DataFrame], scope: DataFrame, w: RunWindow) -> DataFrame:
    return changes.new_holds(t["hold"], scope, w.since, w.as_of)


def holds_rows(t: Mapping[str, DataFrame], ids: DataFrame, w: RunWindow) -> DataFrame:
    """Selected holds, each with its bib and the open-hold demand for that bib
    in the pickup's system (0 when none); the branch is NULL if unknown."""
    selected = restrict(t["hold"], "id", ids)
    found = pin(holds.hold_bib(selected, t["asset_copy"], t["volume"], t["metarecord"]))
    org = t["org_unit"]
    systems = org_system(org).select(F.col("id").alias("pickup_lib"), "system_id")
    wanted = pin(found.select("bibid").filter(F.col("bibid").isNotNull()).distinct())
    demand = holds.hold_demand(
        t["hold"], t["bib"], t["metarecord"], t["volume"], t["asset_copy"], org, w.as_of, bibs=wanted
    )
    rows = (
        selected.select("id", "pickup_lib")
        .join(found.select("id", "bibid"), "id", "inner")
        .join(branch_names(org, "pickup_lib", "branch"), "pickup_lib", "left")
        .join(systems, "pickup_lib", "left")
        .join(demand, ["bibid", "system_id"], "left")
    )
    return rows.select(
        "bibid", "branch",
        F.coalesce(F.col("holds"), F.lit(0)).cast("bigint").alias("current_request_count"),
        render_timestamp(ts_lit(w.as_of)).alias("report_time"),
        F.col("id").alias(ORDER),
    )


SELECTORS = {
    "bibs": select_bibs,
    "items": select_items,
    "circs": select_circs,
    "patrons": select_patrons,
    "holds": select_holds,
}

ENRICHERS = {
    "bibs": bibs_rows,
    "items": items_rows,
    "circs": circs_rows,
    "patrons": patrons_rows,
    "holds": holds_rows,
}


def selection(t: Mapping[str, DataFrame], entity: str, w: RunWindow, scope: DataFrame | None = None) -> DataFrame:
    """The pinned selection of one extract: ids (loan rows for circs)."""
    scope = org_scope(t["org_unit"], w.names, w.descendants) if scope is None else scope
    return pin(SELECTORS[entity](t, scope, w))


def rows_by_system(t: Mapping[str, DataFrame], entity: str, picked: DataFrame, w: RunWindow) -> DataFrame:
    """Rows of a selection made for several systems, with ``system_id``; a row that two systems share comes twice."""
    if entity == "circs":
        return circs_rows(t, picked, w, more=("system_id",))
    systems = picked.select(F.col("id").alias(ORDER), "system_id").distinct()
    return ENRICHERS[entity](t, picked, w).join(systems, ORDER)


def extract(t: Mapping[str, DataFrame], entity: str, w: RunWindow, scope: DataFrame | None = None) -> DataFrame:
    """One extract with its ``__order`` key, for the run's scope and window."""
    return ENRICHERS[entity](t, selection(t, entity, w, scope), w)


def select_late_checkins(t: Mapping[str, DataFrame], scope: DataFrame, w: RunWindow) -> DataFrame:
    """Distinct loans on live in-scope copies that started on or before
    ``since`` and were checked in during ``(since, as_of]``: the check-ins a
    diff selected by start time never re-exports."""
    loans = t["loan"].filter(
        (F.col("xact_start") <= ts_lit(w.since))
        & (F.col("checkin_time") > ts_lit(w.since))
        & (F.col("checkin_time") <= ts_lit(w.as_of))
    )
    copies = changes.scope_copies(t["asset_copy"], t["volume"], scope)
    return loans.join(copies, loans.target_copy == copies.copy_id, "inner").dropDuplicates(["id"])


def checkins_since(t: Mapping[str, DataFrame], w: RunWindow, scope: DataFrame | None = None) -> DataFrame:
    """Late check-ins in the circulation extract's layout, with the loan id."""
    scope = org_scope(t["org_unit"], w.names, w.descendants) if scope is None else scope
    picked = pin(select_late_checkins(t, scope, w))
    return circs_rows(t, picked, w).withColumn("loan_id", F.col(ORDER))


def changed_loans(t: Mapping[str, DataFrame], w: RunWindow, scope: DataFrame | None = None) -> DataFrame:
    """Loans started or changed since the watermark in the circulation extract's
    layout, with the loan id and the kinds of change."""
    scope = org_scope(t["org_unit"], w.names, w.descendants) if scope is None else scope
    rows = changes.changed_loan_rows(t["loan"], t["loan_change"], t["asset_copy"], t["volume"], scope, w.since)
    return circs_rows(t, pin(rows), w, more=("changes",)).withColumn("loan_id", F.col(ORDER))
