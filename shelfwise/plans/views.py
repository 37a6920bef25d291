"""Expose the jobs to SQL users as temporary views.

``register_views(spark, root)`` registers read-only jobs under their own names,
so an analyst can join ``item_dimensions`` with ``item_loan_stats`` in
``spark.sql``. These views are lazy: nothing runs until a query reads them.

Other jobs first write a selection or the organisation tree (``FIXED_JOBS``).
They are registered when asked for by name; their selection is then that of the
moment. For current extract rows of given ids, use the table functions in
``plans.functions``. Jobs that write files as their result are not registered.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.plans import jobs

# Jobs that write files when called; they stay explicit calls.
WRITING_JOBS = {"load_sources", "tsv_lines", "full_export_first_run", "loan_feed_dedupe"}

VIEW_JOBS = (
    "resolve_orgs", "open_holds", "live_copies", "marc_quarantine", "marc_subfield_values", "bib_isbns",
    "bib_isbns_fallback", "bib_upcs", "bib_pub_years", "bib_publishers", "bib_format", "bib_details",
    "clipped_titles", "normalize_headings", "call_number_labels", "item_loan_stats", "patron_loan_stats",
    "patron_loan_stats_true_prev_year", "patron_last_activity", "item_dimensions", "patron_status",
    "latest_address", "dedupe_contacts", "hold_bib", "bib_metarecord", "related_metarecords",
    "overdue_loans", "collection_turnover", "monthly_circulation_by_branch", "duplicate_barcodes",
    "dangling_references", "distinct_borrowers_per_bib_approx", "loan_duration_quantiles_approx",
    "active_patrons_monthly_approx",
)

# Jobs whose selection is made when they are registered.
FIXED_JOBS = (
    "org_closure", "org_system", "org_scope", "scope_key", "changed_bibs", "changed_items", "new_loans",
    "changed_patrons", "new_holds", "loan_details", "metarecord_demand", "part_demand", "volume_demand",
    "title_demand", "copy_demand", "hold_demand", "bibs_extract", "items_extract", "circs_extract",
    "patrons_extract", "holds_extract", "circs_forced_full", "dead_items", "top_titles_per_system",
    "hold_ratio_by_bib", "deleted_items_since", "closed_holds_since", "checkins_since",
    "patron_usage_by_profile",
)


def register_views(spark: SparkSession, root: str, names: tuple[str, ...] = VIEW_JOBS) -> list[str]:
    """Register each named job over the tables in ``root`` as a temporary view."""
    for name in names:
        if name in WRITING_JOBS:
            raise ValueError(f"{name} writes files and is not a view")
        getattr(jobs, name)(spark, root).createOrReplaceTempView(name)
    return list(names)
