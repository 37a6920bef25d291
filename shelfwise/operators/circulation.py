"""Circulation: loan statistics per copy and patron, and loan enrichment.

Loan rows may be replayed (identical rows sharing an id). Counts therefore
aggregate in two levels: first per (key, loan id), which removes replays and
spreads evenly because loan ids are many, then per key with map-side partial
aggregation, so a hot key such as the in-house account reaches the final
shuffle as one partial row per task rather than as its raw loans.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.times import in_year
from shelfwise.operators.changes import live_copies
from shelfwise.operators.scope import branch_names
from shelfwise.session import written


def distinct_loans(loan: DataFrame) -> DataFrame:
    """One row per loan id (rows sharing an id are copies of one another)."""
    return loan.dropDuplicates(["id"])


def item_loan_stats(loan: DataFrame, as_of: datetime) -> DataFrame:
    """Per copy, over the whole loan history: loans in as_of's calendar year,
    all loans, latest start, latest finish, and the latest due date among
    loans with no ``xact_finish`` (a checked-in loan without one still counts)."""
    per_loan = loan.groupBy("target_copy", "id").agg(
        F.max("xact_start").alias("xact_start"),
        F.max("xact_finish").alias("xact_finish"),
        F.max(F.when(F.col("xact_finish").isNull(), F.col("due_date"))).alias("open_due"),
    )
    return per_loan.groupBy(F.col("target_copy").alias("copy_id")).agg(
        F.count_if(in_year(F.col("xact_start"), as_of)).alias("loans_this_year"),
        F.count(F.lit(1)).alias("loans_total"),
        F.max("xact_start").alias("last_start"),
        F.max("xact_finish").alias("last_finish"),
        F.max("open_due").alias("open_due"),
    )


def patron_loan_stats(loan: DataFrame, as_of: datetime, true_prev_year: bool = False) -> DataFrame:
    """Per patron: loans this calendar year, the previous-year figure, all
    loans and the latest start. Loans without a patron are ignored.

    The exported previous-year figure compares "year minus one" on both sides
    and so equals this year's count; ``true_prev_year`` gives the real one.
    """
    per_loan = (
        loan.filter(F.col("usr").isNotNull())
        .groupBy("usr", "id")
        .agg(F.max("xact_start").alias("xact_start"))
    )
    this_year = F.count_if(in_year(F.col("xact_start"), as_of))
    prev_year = F.count_if(in_year(F.col("xact_start"), as_of, 1)) if true_prev_year else this_year
    return per_loan.groupBy("usr").agg(
        this_year.alias("loans_this_year"),
        prev_year.alias("prev_year"),
        F.count(F.lit(1)).alias("loans_total"),
        F.max("xact_start").alias("last_start"),
    )


def patron_last_activity(patron_activity: DataFrame) -> DataFrame:
    """Latest event per patron, over every event type (replays change nothing)."""
    return patron_activity.groupBy("usr").agg(F.max("event_time").alias("last_active"))


def loan_details(
    loan: DataFrame, asset_copy: DataFrame, volume: DataFrame, org_unit: DataFrame, patron: DataFrame
) -> DataFrame:
    """Each distinct loan on a live copy at a known lending unit, with the copy's
    barcode and bib, the lending unit's shortname, and the patron id when that
    patron still exists (otherwise NULL, the loan is kept)."""
    loans = distinct_loans(loan).select(
        F.col("id").alias("loan_id"), "usr", "target_copy", "circ_lib",
        "xact_start", "due_date", "checkin_time",
    )
    copies = live_copies(asset_copy, volume, copy_columns=("barcode",)).select(
        F.col("id").alias("copy_id"), "barcode", F.col("record").alias("bibid")
    )
    branches = branch_names(org_unit, "circ_lib", "circ_branch")
    joined = loans.join(copies, loans.target_copy == copies.copy_id, "inner").join(branches, "circ_lib", "inner")
    # The patron lookup goes through the few patron ids that no longer exist,
    # never through a join of every loan on usr (the in-house account is hot).
    flagged = flag_missing(joined, "usr", patron, "__gone", referring=loan)
    return flagged.select(
        "loan_id", "copy_id", "barcode", "bibid", "circ_branch",
        F.when(~F.col("__gone"), F.col("usr")).alias("patron_id"), "xact_start", "due_date", "checkin_time",
    )


def item_dimensions(asset_copy: DataFrame, volume: DataFrame, org_unit: DataFrame) -> DataFrame:
    """Each live copy whose circulating and owning units both exist, with its
    bib, both shortnames, the volume's call number parts, status and shelf."""
    copies = live_copies(
        asset_copy, volume,
        copy_columns=("status", "location"), volume_columns=("prefix", "label", "suffix"),
    )
    joined = copies.join(branch_names(org_unit, "circ_lib", "circ_branch"), "circ_lib", "inner").join(
        branch_names(org_unit, "owning_lib", "owning_branch"), "owning_lib", "inner"
    )
    return joined.select(
        "id", "record", "circ_branch", "owning_branch", "prefix", "label", "suffix",
        "status", "location",
    )


LOAN_COLUMNS = (
    "id", "usr", "target_copy", "circ_lib", "xact_start", "due_date", "checkin_time",
    "xact_finish", "renewal_remaining",
)


def flag_missing(
    loans: DataFrame, column: str, targets: DataFrame, flag: str, referring: DataFrame | None = None
) -> DataFrame:
    """Mark rows whose ``column`` is not an id of ``targets``.

    The distinct referenced keys are reduced first (map-side, so a hot key
    costs one row per task), and the few that dangle are found by an anti join
    and written. With their real size known, Spark broadcasts them, and the loans
    stay where they are; only very many dangling keys would be a shuffle join.
    ``referring`` may name a table with all values of ``column`` that is cheaper to
    read than ``loans``.
    """
    keys = (loans if referring is None else referring).select(column).filter(F.col(column).isNotNull()).distinct()
    missing = keys.join(targets.select(F.col("id").alias(column)), column, "left_anti").withColumn(
        flag, F.lit(True)
    )
    marked = loans.join(written(missing, "dangling"), column, "left")
    return marked.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def clean_loan_feed(loan: DataFrame, asset_copy: DataFrame, patron: DataFrame) -> DataFrame:
    """One row per loan id (replays removed, late rows kept) with quality flags:
    ``dangling_copy``, ``dangling_patron`` (a NULL patron is not dangling) and
    ``bad_checkin`` (checked in before it started). Flagged rows are kept."""
    loans = distinct_loans(loan).select(*LOAN_COLUMNS)
    flagged = flag_missing(loans, "target_copy", asset_copy, "dangling_copy", referring=loan)
    flagged = flag_missing(flagged, "usr", patron, "dangling_patron", referring=loan)
    bad = F.coalesce(F.col("checkin_time") < F.col("xact_start"), F.lit(False))
    return flagged.select(*LOAN_COLUMNS, "dangling_copy", "dangling_patron", bad.alias("bad_checkin"))


def copies_out_daily(loan: DataFrame, last_day: date) -> DataFrame:
    """Copies out on loan at the end of each UTC day per lending unit, up to ``last_day``.

    A loan adds one on the day it starts and takes one away on the day it ends,
    so only the sums per unit and day are put in order, not the days of every
    loan. A loan that ends on the day it started, or before, is never out.
    """
    spans = loan.select(
        "id", "circ_lib", F.to_date("xact_start").alias("start"),
        F.to_date(F.coalesce("checkin_time", "xact_finish")).alias("end"),
    )
    spans = distinct_loans(spans.filter(F.col("end").isNull() | (F.col("end") > F.col("start"))))
    move = lambda day, change: F.struct(F.col(day).alias("day"), F.lit(change).alias("change"))
    moves = spans.select("circ_lib", F.inline(F.array(move("start", 1), move("end", -1))))
    daily = moves.filter(F.col("day") <= F.lit(last_day)).groupBy("circ_lib", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("circ_lib").orderBy("day")
    levels = daily.select(
        "circ_lib", "day", F.sum("change").over(by_day).alias("loans_out"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day)).alias("until"),
    )
    days = F.explode(F.sequence("day", "until")).alias("day")
    return levels.filter(F.col("loans_out") > 0).select("circ_lib", days, "loans_out")
