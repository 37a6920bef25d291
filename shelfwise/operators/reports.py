"""Collection and circulation reports built on the same tables as the extracts.

Where a report needs loans per copy, patron or unit, it aggregates loans in
two levels (per key and loan id, then per key) before joining anything, so a
hot copy or the in-house patron account is reduced map-side and never drags a
skewed join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.times import in_year, ts_lit
from shelfwise.operators.changes import live_copies
from shelfwise.operators.holds import hold_demand
from shelfwise.operators.scope import branch_names, in_scope, org_system

DAY_MICROS = 86_400_000_000
TOP_TITLES = 10
# HyperLogLog sketch size (log2 of buckets): about 0.8% standard error,
# and exact for the small distinct counts typical of one title or month.
HLL_LG_K = 14


def _loans_per_key(loan: DataFrame, key: str, where=None) -> DataFrame:
    """Distinct loan ids per ``key`` (replays collapse)."""
    rows = loan if where is None else loan.filter(where)
    return rows.select(key, "id").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("loans"))


def _days_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(DAY_MICROS)


def overdue_loans(loan: DataFrame, as_of: datetime) -> DataFrame:
    """Loans still out (no check-in, no finish) whose due date is before ``as_of``,
    with the whole days overdue, rounded down."""
    out = loan.filter(
        F.col("checkin_time").isNull()
        & F.col("xact_finish").isNull()
        & (F.col("due_date") < ts_lit(as_of))
    ).dropDuplicates(["id"])
    return out.select(
        F.col("id").alias("loan_id"), "usr", "target_copy", "circ_lib", "due_date",
        F.floor(_days_between(ts_lit(as_of), F.col("due_date"))).cast("int").alias("days_overdue"),
    )


def dead_items(
    asset_copy: DataFrame,
    volume: DataFrame,
    org_unit: DataFrame,
    loan: DataFrame,
    scope: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Live copies owned in scope, created before ``cutoff``, with no loan started
    after it; ``last_start`` is the latest start of any loan (NULL if never lent)."""
    copies = in_scope(
        live_copies(asset_copy, volume, copy_columns=("circ_modifier", "create_date")),
        "owning_lib",
        scope,
    ).filter(F.col("create_date") < ts_lit(cutoff))
    last = loan.groupBy("target_copy").agg(F.max("xact_start").alias("last_start"))
    joined = copies.join(last, copies.id == last.target_copy, "left").filter(
        F.col("last_start").isNull() | (F.col("last_start") <= ts_lit(cutoff))
    )
    named = joined.join(branch_names(org_unit, "owning_lib", "owning_branch"), "owning_lib", "inner")
    return named.select(F.col("id").alias("copy_id"), "owning_branch", "circ_modifier", "last_start")


def collection_turnover(asset_copy: DataFrame, volume: DataFrame, loan: DataFrame, as_of: datetime) -> DataFrame:
    """Loans this calendar year per live copy, by owning library and loan type."""
    copies = live_copies(asset_copy, volume, copy_columns=("circ_modifier",))
    per_copy = _loans_per_key(loan, "target_copy", in_year(F.col("xact_start"), as_of))
    joined = copies.join(per_copy, copies.id == per_copy.target_copy, "left")
    grouped = joined.groupBy("owning_lib", "circ_modifier").agg(
        F.count(F.lit(1)).alias("copies"),
        F.coalesce(F.sum("loans"), F.lit(0)).cast("bigint").alias("loans"),
    )
    return grouped.withColumn("turnover", F.col("loans") / F.col("copies"))


def _unit_systems(org_unit: DataFrame, column: str) -> DataFrame:
    return org_system(org_unit).filter(F.col("system_id").isNotNull()).select(
        F.col("id").alias(column), "system_id"
    )


def top_titles_per_system(
    loan: DataFrame, asset_copy: DataFrame, volume: DataFrame, org_unit: DataFrame, as_of: datetime
) -> DataFrame:
    """The ten most borrowed bibs this year in each system (ties: lower bib id).

    Loans are counted per (copy, lending unit) first, so the joins to copies
    and volumes see one row per pair rather than one per loan. The ranking
    filter lets Spark keep only the top rows per system inside each task
    before the final shuffle.
    """
    per_copy = (
        loan.filter(in_year(F.col("xact_start"), as_of))
        .select("target_copy", "circ_lib", "id").distinct()
        .groupBy("target_copy", "circ_lib").agg(F.count(F.lit(1)).alias("n"))
    )
    copies = asset_copy.select(F.col("id").alias("target_copy"), "call_number")
    vols = volume.select(F.col("id").alias("call_number"), F.col("record").alias("bibid"))
    counted = (
        per_copy.join(copies, "target_copy", "inner")
        .join(vols, "call_number", "inner")
        .join(_unit_systems(org_unit, "circ_lib"), "circ_lib", "inner")
        .groupBy("system_id", "bibid")
        .agg(F.sum("n").cast("bigint").alias("loans"))
    )
    rank = F.row_number().over(Window.partitionBy("system_id").orderBy(F.desc("loans"), F.asc("bibid")))
    return (
        counted.withColumn("rank", rank)
        .filter(F.col("rank") <= TOP_TITLES)
        .select("system_id", F.col("rank").cast("int").alias("rank"), "bibid", "loans")
    )


def monthly_circulation_by_branch(loan: DataFrame, org_unit: DataFrame) -> DataFrame:
    """Loans and distinct borrowers per lending unit and calendar month."""
    month = F.to_date(F.date_trunc("month", F.col("xact_start")))
    per_loan = loan.select("circ_lib", month.alias("month"), "usr", "id").distinct()
    per_usr = per_loan.groupBy("circ_lib", "month", "usr").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_usr.groupBy("circ_lib", "month").agg(
        F.sum("n").cast("bigint").alias("loans"), F.count("usr").alias("patrons")
    )
    named = grouped.join(branch_names(org_unit, "circ_lib", "branch"), "circ_lib", "left")
    return named.select("circ_lib", "month", "branch", "loans", "patrons")


def duplicate_barcodes(asset_copy: DataFrame) -> DataFrame:
    """Barcodes shared by two or more copies once padding and case are ignored."""
    key = F.upper(F.regexp_replace(F.col("barcode"), r"^\s+|\s+$", ""))
    grouped = asset_copy.select(key.alias("barcode_key"), "id").groupBy("barcode_key").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("copy_ids")
    )
    return grouped.filter(F.col("copies") >= 2)


def dangling_references(
    loan: DataFrame,
    asset_copy: DataFrame,
    volume: DataFrame,
    bib: DataFrame,
    patron: DataFrame,
    patron_address: DataFrame,
    hold: DataFrame,
    org_unit: DataFrame,
) -> DataFrame:
    """Rows whose reference has no target, by kind (loan kinds count distinct loans).

    Loans are first reduced to distinct-loan counts per referenced key, so the
    anti joins see one row per copy or patron, however busy.
    """

    def missing(rows: DataFrame, ref: str, target: DataFrame, weight: str | None = None) -> DataFrame:
        keys = target.select(F.col("id").alias("__id"))
        gone = rows.join(keys, rows[ref] == keys["__id"], "left_anti")
        total = F.sum(weight) if weight else F.count(F.lit(1))
        return gone.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("rows"))

    per_copy = _loans_per_key(loan, "target_copy")
    per_usr = _loans_per_key(loan, "usr", F.col("usr").isNotNull())
    holds_t = hold.filter(F.col("hold_type") == "T")
    parents = org_unit.filter(F.col("parent_ou").isNotNull())
    kinds = [
        ("loan_copy", missing(per_copy, "target_copy", asset_copy, "loans")),
        ("loan_patron", missing(per_usr, "usr", patron, "loans")),
        ("copy_volume", missing(asset_copy, "call_number", volume)),
        ("volume_bib", missing(volume, "record", bib)),
        ("address_patron", missing(patron_address, "usr", patron)),
        ("hold_title", missing(holds_t, "target", bib)),
        ("org_parent", missing(parents, "parent_ou", org_unit)),
    ]
    out = None
    for kind, df in kinds:
        part = df.select(F.lit(kind).alias("kind"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def distinct_borrowers_per_bib_approx(loan: DataFrame, asset_copy: DataFrame, volume: DataFrame) -> DataFrame:
    """Estimated distinct borrowers per bib over the whole history.

    Each copy's borrowers become one mergeable HyperLogLog sketch first; only
    those sketches are joined to copies and volumes and unioned per bib, so no
    loan-level row crosses a join.
    """
    per_copy = (
        loan.filter(F.col("usr").isNotNull())
        .groupBy("target_copy")
        .agg(F.hll_sketch_agg("usr", HLL_LG_K).alias("sketch"))
    )
    copies = asset_copy.select(F.col("id").alias("target_copy"), "call_number")
    vols = volume.select(F.col("id").alias("call_number"), F.col("record").alias("bibid"))
    merged = (
        per_copy.join(copies, "target_copy", "inner")
        .join(vols, "call_number", "inner")
        .groupBy("bibid")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
    )
    return merged.select("bibid", F.hll_sketch_estimate("sketch").cast("double").alias("borrowers"))


def loan_duration_quantiles_approx(loan: DataFrame, asset_copy: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile loan length in days per loan type.

    ``percentile_approx`` keeps a bounded sketch per group; ``loans`` is exact.
    """
    loans = loan.filter(
        F.col("checkin_time").isNotNull() & (F.col("checkin_time") >= F.col("xact_start"))
    ).dropDuplicates(["id"])
    copies = asset_copy.select(F.col("id").alias("target_copy"), "circ_modifier")
    joined = loans.join(copies, "target_copy", "inner").select(
        "circ_modifier", _days_between(F.col("checkin_time"), F.col("xact_start")).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    grouped = joined.groupBy("circ_modifier").agg(F.count(F.lit(1)).alias("loans"), q.alias("q"))
    return grouped.select(
        "circ_modifier", "loans",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def active_patrons_monthly_approx(patron_activity: DataFrame) -> DataFrame:
    """Estimated distinct patrons with any event per UTC calendar month."""
    month = F.to_date(F.date_trunc("month", F.col("event_time")))
    return (
        patron_activity.groupBy(month.alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("usr", HLL_LG_K)).cast("double").alias("active"))
    )


def hold_ratio_by_bib(
    hold: DataFrame,
    bib: DataFrame,
    metarecord: DataFrame,
    volume: DataFrame,
    asset_copy: DataFrame,
    org_unit: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Open-hold demand per bib and system against the live copies circulating there."""
    demand = hold_demand(hold, bib, metarecord, volume, asset_copy, org_unit, as_of)
    copies = (
        live_copies(asset_copy, volume)
        .join(_unit_systems(org_unit, "circ_lib"), "circ_lib", "inner")
        .groupBy(F.col("record").alias("bibid"), "system_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = demand.join(copies, ["bibid", "system_id"], "left")
    copies_col = F.coalesce(F.col("copies"), F.lit(0)).cast("bigint")
    return joined.select(
        "bibid", "system_id", "holds", copies_col.alias("copies"),
        F.when(copies_col > 0, F.col("holds") / copies_col).alias("ratio"),
    )


def patron_usage_by_profile(loan: DataFrame, patron: DataFrame, org_unit: DataFrame) -> DataFrame:
    """Loans and distinct borrowers per patron profile, home system and UTC month.

    Loans are counted per (patron, month) before the patron join, so even
    the in-house account reaches the join as one row per month. Loans without
    a patron, or whose patron no longer exists, are left out; a home unit
    without a system forms its own NULL group.
    """
    month = F.to_date(F.date_trunc("month", F.col("xact_start")))
    per_usr = (
        loan.filter(F.col("usr").isNotNull())
        .select("usr", month.alias("month"), "id").distinct()
        .groupBy("usr", "month").agg(F.count(F.lit(1)).alias("n"))
    )
    systems = org_system(org_unit).select(F.col("id").alias("home_ou"), "system_id")
    people = patron.select(F.col("id").alias("usr"), "profile", "home_ou").join(systems, "home_ou", "left")
    joined = per_usr.join(people, "usr", "inner")
    return joined.groupBy("profile", "system_id", "month").agg(
        F.sum("n").cast("bigint").alias("loans"), F.count(F.lit(1)).alias("patrons")
    )


def lower_median(rows: DataFrame, keys: list[str], value: str, step: int) -> DataFrame:
    """Exact lower median of the whole numbers in ``value`` per group, as ``median``.

    Counts per range of ``step`` numbers show in which range the median lies;
    only the distinct numbers of that range are then ranked. So no task has to
    hold all numbers of a large group.
    """
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("range", F.floor(F.col(value) / step))
    group = Window.partitionBy(*keys)
    ranges = counted.groupBy(*keys, "range").agg(F.sum("n").alias("n")).select(
        *keys, "range", F.sum("n").over(group).alias("total"),
        (F.sum("n").over(group.orderBy("range")) - F.col("n")).alias("before"), "n",
    )
    middle = ranges.filter((2 * F.col("before") < F.col("total")) & (2 * (F.col("before") + F.col("n")) >= F.col("total")))
    inside = counted.join(middle.drop("n"), [*keys, "range"])
    up_to = F.col("before") + F.sum("n").over(group.orderBy(value))
    ranked = inside.select(*keys, value, "total", up_to.alias("up_to"))
    return ranked.filter(2 * F.col("up_to") >= F.col("total")).groupBy(*keys).agg(F.min(value).alias("median"))


def hold_service_by_branch(hold: DataFrame, org_unit: DataFrame, as_of: datetime) -> DataFrame:
    """How the holds requested in each month at each pickup unit ended by ``as_of``,
    and the median wait of the filled ones in days."""
    outcome = (
        F.when(F.col("fulfillment_time").isNotNull(), "filled")
        .when(F.col("cancel_time").isNotNull(), "cancelled")
        .when(F.col("expire_time") <= ts_lit(as_of), "expired")
        .otherwise("still_open")
    )
    keys = ["pickup_lib", "month"]
    holds = hold.select(
        "pickup_lib", F.trunc("request_time", "month").alias("month"), outcome.alias("outcome"),
        (F.unix_micros("fulfillment_time") - F.unix_micros("request_time")).alias("wait"),
    )
    counts = holds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("holds"),
        *(F.count_if(F.col("outcome") == kind).alias(kind) for kind in ("filled", "cancelled", "expired", "still_open")),
    )
    waits = lower_median(holds.filter(F.col("outcome") == "filled"), keys, "wait", DAY_MICROS)
    return counts.join(waits, keys, "left").join(branch_names(org_unit, "pickup_lib", "branch"), "pickup_lib", "left").select(
        *keys, "branch", "holds", "filled", "cancelled", "expired", "still_open",
        (F.col("median") / DAY_MICROS).alias("median_wait_days"),
    )


def lending_balance(loan: DataFrame, asset_copy: DataFrame, volume: DataFrame, org_unit: DataFrame) -> DataFrame:
    """Loans that each system lent to and borrowed from every other one, per UTC year.

    The lender is the system that owns the copy's volume, the borrower that of the
    lending unit; deleted flags do not matter. Each pair has two rows a year.
    """
    systems = org_system(org_unit).filter(F.col("system_id").isNotNull())
    system = lambda unit, name: systems.select(F.col("id").alias(unit), F.col("system_id").alias(name))
    volumes = volume.select(F.col("id").alias("call_number"), "owning_lib").join(system("owning_lib", "lender"), "owning_lib")
    copies = asset_copy.select(F.col("id").alias("target_copy"), "call_number").join(volumes, "call_number")
    loans = loan.select("id", "target_copy", "circ_lib", F.year("xact_start").alias("year")).join(system("circ_lib", "borrower"), "circ_lib")
    between = loans.join(copies, "target_copy").filter("lender != borrower").dropDuplicates(["id"])
    pairs = between.groupBy("year", "lender", "borrower").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    lent = pairs.select("year", F.col("lender").alias("system_id"), F.col("borrower").alias("partner_id"), F.col("n").alias("lent"), none.alias("borrowed"))
    borrowed = pairs.select("year", F.col("borrower").alias("system_id"), F.col("lender").alias("partner_id"), none.alias("lent"), F.col("n").alias("borrowed"))
    totals = lent.unionByName(borrowed).groupBy("year", "system_id", "partner_id").agg(F.sum("lent").alias("lent"), F.sum("borrowed").alias("borrowed"))
    return totals.withColumn("balance", F.col("lent") - F.col("borrowed"))
