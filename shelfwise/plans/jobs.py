"""Runnable jobs: each takes ``(spark, root)`` - a session and the folder that
holds the source tables - and returns its result as a DataFrame.

They run the operators over the whole tables with the consortium's scheduled
windows (``plans.schedule``). Jobs that write (snapshots, exports, the cleaned
loan feed) put their output in a fresh folder under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import call_number_label
from shelfwise.operators import catalog, changes, circulation, flatten, holds, ordering, patrons, reports, scope
from shelfwise.operators.changes import years_before
from shelfwise.plans import extracts, schedule
from shelfwise.plans.export import ExportRequest, run_export
from shelfwise.plans.flatten import flatten_database as write_flattened
from shelfwise.plans.state import RunState
from shelfwise.plans.window import STATE_PREFIX, RunWindow
from shelfwise.session import new_work_dir, pin_utc
from shelfwise.sources import Tables, load_tables, source_report, stage_snapshot, sinks

W = schedule.NIGHTLY


def _tables(spark: SparkSession, root: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, root)


def _scope(t: Tables, w: RunWindow = W) -> DataFrame:
    return scope.org_scope(t["org_unit"], w.names, w.descendants)


# --- sources -----------------------------------------------------------------


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Validate the twelve tables, stage them as this run's snapshot, report counts."""
    pin_utc(spark)
    staged = stage_snapshot(load_tables(spark, root), new_work_dir(spark, "snapshot"))
    return source_report(staged)


def record_attributes(spark: SparkSession, root: str) -> DataFrame:
    return flatten.record_attributes(_tables(spark, root)["src_record"])


def flatten_volumes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return flatten.flatten_volumes(t["src_holding"], t["src_entry"]).drop(flatten.UNRESOLVED)


def flatten_copies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return flatten.flatten_copies(t["src_holding"], t["src_entry"]).drop(flatten.UNRESOLVED)


def flatten_metarecords(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_metarecords(_tables(spark, root)["src_entry"])


def flatten_database(spark: SparkSession, root: str) -> DataFrame:
    """Write the joining library's tables in the export jobs' layout and report on them."""
    return write_flattened(_tables(spark, root), new_work_dir(spark, "flattened"))


# --- organisation scope ----------------------------------------------------


def resolve_orgs(spark: SparkSession, root: str) -> DataFrame:
    return scope.resolve_orgs(_tables(spark, root)["org_unit"], schedule.RESOLVE_NAMES)


def org_closure(spark: SparkSession, root: str) -> DataFrame:
    return scope.org_closure(_tables(spark, root)["org_unit"])


def org_system(spark: SparkSession, root: str) -> DataFrame:
    return scope.org_system(_tables(spark, root)["org_unit"])


def org_scope(spark: SparkSession, root: str) -> DataFrame:
    return _scope(_tables(spark, root))


def scope_key(spark: SparkSession, root: str) -> DataFrame:
    return scope.scope_key(_scope(_tables(spark, root)), STATE_PREFIX)


# --- change selection --------------------------------------------------------


def changed_bibs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return changes.changed_bibs(t["bib"], t["volume"], _scope(t), W.since)


def changed_items(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return changes.changed_items(t["asset_copy"], t["volume"], _scope(t), W.since)


def new_loans(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return changes.new_loans(t["loan"], t["asset_copy"], t["volume"], _scope(t), W.since)


def changed_patrons(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return changes.changed_patrons(t["patron"], _scope(t), W.since)


def new_holds(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return changes.new_holds(t["hold"], _scope(t), W.since, W.as_of)


def open_holds(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return changes.open_holds(t["hold"], W.as_of).select("id", "hold_type", "target", "pickup_lib")


def live_copies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return changes.live_copies(t["asset_copy"], t["volume"])


def extract_page(spark: SparkSession, root: str) -> DataFrame:
    """Ids 1001-1500 of the nightly items selection, in ascending order."""
    return ordering.page(changed_items(spark, root), "id", limit=500, offset=1000)


# --- catalogue ---------------------------------------------------------------


def marc_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return catalog.marc_quarantine(_tables(spark, root)["bib"])


def marc_subfield_values(spark: SparkSession, root: str) -> DataFrame:
    """Subject headings: every 650 a value."""
    return catalog.marc_subfield_values(_tables(spark, root)["bib"], "650", "a")


def bib_isbns(spark: SparkSession, root: str) -> DataFrame:
    return catalog.bib_isbns(_tables(spark, root)["bib_field"])


def bib_isbns_fallback(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return catalog.bib_isbns_fallback(t["bib_field"], t["bib_summary"])


def bib_upcs(spark: SparkSession, root: str) -> DataFrame:
    return catalog.bib_upcs(_tables(spark, root)["bib"])


def bib_pub_years(spark: SparkSession, root: str) -> DataFrame:
    return catalog.bib_pub_years(_tables(spark, root)["bib"])


def bib_publishers(spark: SparkSession, root: str) -> DataFrame:
    return catalog.bib_publishers(_tables(spark, root)["bib"])


def bib_format(spark: SparkSession, root: str) -> DataFrame:
    return catalog.bib_format(_tables(spark, root)["bib"])


def bib_details(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return catalog.bib_details(t["bib"], t["bib_summary"])


def clipped_titles(spark: SparkSession, root: str) -> DataFrame:
    return catalog.clipped_titles(_tables(spark, root)["bib_summary"])


def normalize_headings(spark: SparkSession, root: str) -> DataFrame:
    return catalog.normalize_headings(_tables(spark, root)["bib_summary"])


def call_number_labels(spark: SparkSession, root: str) -> DataFrame:
    v = _tables(spark, root)["volume"]
    return v.select("id", call_number_label(F.col("prefix"), F.col("label"), F.col("suffix")).alias("call_number"))


# --- circulation and patrons -------------------------------------------------


def item_loan_stats(spark: SparkSession, root: str) -> DataFrame:
    return circulation.item_loan_stats(_tables(spark, root)["loan"], W.as_of)


def patron_loan_stats(spark: SparkSession, root: str) -> DataFrame:
    return circulation.patron_loan_stats(_tables(spark, root)["loan"], W.as_of)


def patron_loan_stats_true_prev_year(spark: SparkSession, root: str) -> DataFrame:
    return circulation.patron_loan_stats(_tables(spark, root)["loan"], W.as_of, true_prev_year=True)


def patron_last_activity(spark: SparkSession, root: str) -> DataFrame:
    return circulation.patron_last_activity(_tables(spark, root)["patron_activity"])


def loan_details(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return circulation.loan_details(t["loan"], t["asset_copy"], t["volume"], t["org_unit"], t["patron"])


def item_dimensions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return circulation.item_dimensions(t["asset_copy"], t["volume"], t["org_unit"])


def patron_status(spark: SparkSession, root: str) -> DataFrame:
    p = _tables(spark, root)["patron"]
    return p.select("id", patrons.patron_status(F.col("barred"), F.col("deleted"), F.col("active")).alias("status"))


def latest_address(spark: SparkSession, root: str) -> DataFrame:
    return patrons.latest_address(_tables(spark, root)["patron_address"])


def dedupe_contacts(spark: SparkSession, root: str) -> DataFrame:
    """One contact per e-mail address; the lowest patron id decides the spelling."""
    p = _tables(spark, root)["patron"]
    contacts = p.select(F.col("email").alias("address"), F.col("id").alias("position"))
    return patrons.dedupe_contacts(contacts)


# --- holds -------------------------------------------------------------------


def hold_bib(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return holds.hold_bib(t["hold"], t["asset_copy"], t["volume"], t["metarecord"])


def bib_metarecord(spark: SparkSession, root: str) -> DataFrame:
    return holds.bib_metarecord(_tables(spark, root)["metarecord"])


def related_metarecords(spark: SparkSession, root: str) -> DataFrame:
    return holds.related_metarecords(_tables(spark, root)["metarecord"])


def metarecord_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return holds.metarecord_demand(t["hold"], t["metarecord"], t["org_unit"], W.as_of)


def part_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return holds.part_demand(t["hold"], t["asset_copy"], t["volume"], t["org_unit"], W.as_of)


def volume_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return holds.volume_demand(t["hold"], t["volume"], t["org_unit"], W.as_of)


def title_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return holds.title_demand(t["hold"], t["bib"], t["org_unit"], W.as_of)


def copy_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return holds.copy_demand(t["hold"], t["asset_copy"], t["volume"], t["org_unit"], W.as_of)


def hold_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return holds.hold_demand(
        t["hold"], t["bib"], t["metarecord"], t["volume"], t["asset_copy"], t["org_unit"], W.as_of
    )


# --- extracts ----------------------------------------------------------------


def _extract(spark: SparkSession, root: str, entity: str, w: RunWindow = W) -> DataFrame:
    return extracts.finish(extracts.extract(_tables(spark, root), entity, w))


def bibs_extract(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root, "bibs")


def items_extract(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root, "items")


def circs_extract(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root, "circs")


def patrons_extract(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root, "patrons")


def holds_extract(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root, "holds")


def circs_forced_full(spark: SparkSession, root: str) -> DataFrame:
    """Loans of the last three years on live copies in scope, whatever the watermark."""
    return _extract(spark, root, "circs", schedule.NIGHTLY_FORCED_FULL)


def tsv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The nightly items extract as numbered text lines: header 0, rows from 1.

    The lines are rendered once, pinned, written as a UTF-8 text extract
    under a new folder, and numbered from the same pinned copy.
    """
    t = _tables(spark, root)
    items = extracts.extract(t, "items", W)
    rows = extracts.pin(sinks.tsv_rows(items, extracts.ITEMS_COLUMNS, extracts.ORDER))
    sinks.write_lines(rows, f"{new_work_dir(spark, 'tsv')}/items")
    header = rows.filter(F.col("__pos").isNull()).select(F.lit(0).cast("bigint").alias("line_no"), "line")
    body = ordering.number_rows(rows.filter(F.col("__pos").isNotNull()), "__pos", "line_no", start=1)
    return header.unionByName(body.select("line_no", "line"))


# --- export runs -------------------------------------------------------------


def full_export_first_run(spark: SparkSession, root: str) -> DataFrame:
    """The coast system's first feed: a full export into a new folder with empty state."""
    t = _tables(spark, root)
    work = new_work_dir(spark, "first-run")
    request = ExportRequest(names=schedule.COAST_FIRST.names, descendants=True, as_of=schedule.RUN_TIME)
    manifest = run_export(t, request, RunState(spark, f"{work}/state"), f"{work}/out")
    return manifest.select("entity", "job_type", "since", "rows", "dropped")


# --- reports -------------------------------------------------------------------


def overdue_loans(spark: SparkSession, root: str) -> DataFrame:
    return reports.overdue_loans(_tables(spark, root)["loan"], W.as_of)


def dead_items(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    cutoff = years_before(W.as_of, 3)
    return reports.dead_items(t["asset_copy"], t["volume"], t["org_unit"], t["loan"], _scope(t), cutoff)


def collection_turnover(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.collection_turnover(t["asset_copy"], t["volume"], t["loan"], W.as_of)


def top_titles_per_system(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.top_titles_per_system(t["loan"], t["asset_copy"], t["volume"], t["org_unit"], W.as_of)


def lending_balance(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.lending_balance(t["loan"], t["asset_copy"], t["volume"], t["org_unit"])


def monthly_circulation_by_branch(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.monthly_circulation_by_branch(t["loan"], t["org_unit"])


def duplicate_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_barcodes(_tables(spark, root)["asset_copy"])


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.dangling_references(
        t["loan"], t["asset_copy"], t["volume"], t["bib"], t["patron"], t["patron_address"],
        t["hold"], t["org_unit"],
    )


def distinct_borrowers_per_bib_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.distinct_borrowers_per_bib_approx(t["loan"], t["asset_copy"], t["volume"])


def loan_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.loan_duration_quantiles_approx(t["loan"], t["asset_copy"])


def active_patrons_monthly_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_patrons_monthly_approx(_tables(spark, root)["patron_activity"])


def hold_ratio_by_bib(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.hold_ratio_by_bib(
        t["hold"], t["bib"], t["metarecord"], t["volume"], t["asset_copy"], t["org_unit"], W.as_of
    )


def loan_feed_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned loan table (one row per loan, flags kept) and return it."""
    t = _tables(spark, root)
    path = f"{new_work_dir(spark, 'clean-loans')}/loan"
    circulation.clean_loan_feed(t["loan"], t["asset_copy"], t["patron"]).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def deleted_items_since(spark: SparkSession, root: str) -> DataFrame:
    """Copies of the nightly scope taken out of service since the watermark."""
    t = _tables(spark, root)
    return changes.deleted_items_since(t["asset_copy"], t["volume"], _scope(t), W.since)


def closed_holds_since(spark: SparkSession, root: str) -> DataFrame:
    """Holds of the nightly scope closed since the watermark, with when and why."""
    t = _tables(spark, root)
    return changes.closed_holds_since(t["hold"], _scope(t), W.since, W.as_of)


def checkins_since(spark: SparkSession, root: str) -> DataFrame:
    """Loans of the nightly scope started before the watermark and checked in after it."""
    rows = extracts.checkins_since(_tables(spark, root), W)
    return rows.orderBy(extracts.ORDER).select("loan_id", *extracts.CIRCS_COLUMNS)


def patron_usage_by_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.patron_usage_by_profile(t["loan"], t["patron"], t["org_unit"])


def changed_loans_extract(spark: SparkSession, root: str) -> DataFrame:
    """Loans of the nightly scope started, renewed, re-dated or ended since the watermark."""
    rows = extracts.changed_loans(_tables(spark, root), W)
    return rows.orderBy(extracts.ORDER).select("loan_id", *extracts.CIRCS_COLUMNS, "changes")


def copies_out_daily(spark: SparkSession, root: str) -> DataFrame:
    """Copies out at the end of every full day before the run."""
    return circulation.copies_out_daily(_tables(spark, root)["loan"], (W.as_of - timedelta(days=1)).date())


def hold_service_by_branch(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.hold_service_by_branch(t["hold"], t["org_unit"], W.as_of)
