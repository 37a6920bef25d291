"""Stored loan statistics per copy and patron, kept current from run to run.

Counting the whole loan history every night costs the same however little has
happened. ``LoanUsage`` keeps one row per copy and per patron, with loans by
calendar year, and counts again only those that a new or changed loan touches.

The time of a count stands in its rows, so statistics and watermark are written
together: a refresh that fails leaves both as they were and can be repeated.
Changes that reach the tables up to ``OVERLAP`` late are still seen; a loan that
arrives later than that without an entry in the log is found by ``recount``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.times import ts_lit
from shelfwise.plans.snapshot import SnapshotTable
from shelfwise.plans.state import OVERLAP
from shelfwise.session import written

#: Names under which a run's tables hold the statistics.
ITEM_USAGE, PATRON_USAGE = "item_usage", "patron_usage"
#: The loan column that each stored table counts by.
KEYS = {ITEM_USAGE: "target_copy", PATRON_USAGE: "usr"}


def yearly_usage(loan: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``: loans by year of their start, all loans, and the latest times.

    Replayed loans count once. Loans without ``key`` are ignored.
    """
    per_loan = loan.filter(F.col(key).isNotNull()).groupBy(key, "id").agg(
        F.max("xact_start").alias("last_start"),
        F.max("xact_finish").alias("last_finish"),
        F.max(F.when(F.col("xact_finish").isNull(), F.col("due_date"))).alias("open_due"),
    )
    latest = [F.max(name).alias(name) for name in ("last_start", "last_finish", "open_due")]
    by_year = per_loan.groupBy(key, F.year("last_start").alias("year")).agg(F.count(F.lit(1)).alias("loans"), *latest)
    years = F.map_from_entries(F.collect_list(F.struct("year", "loans"))).alias("loans_by_year")
    return by_year.groupBy(key).agg(years, F.sum("loans").alias("loans_total"), *latest)


@dataclass
class LoanUsage:
    """Loan statistics stored under ``path``."""

    spark: SparkSession
    path: str

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/{name}")

    def recount(self, loan: DataFrame, as_of: datetime) -> None:
        """Count all loans."""
        for name, key in KEYS.items():
            self._table(name).write_version(yearly_usage(loan, key).withColumn("counted_at", ts_lit(as_of)))

    def refresh(self, loan: DataFrame, loan_change: DataFrame, as_of: datetime) -> None:
        """Count the copies and patrons of loans that are new or changed since the last count, all at first."""
        for name, key in KEYS.items():
            table = self._table(name)
            if not table.exists():
                table.write_version(yearly_usage(loan, key).withColumn("counted_at", ts_lit(as_of)))
                continue
            touched = written(self._touched(table.read(), loan, loan_change, key), "touched")
            if touched.isEmpty():
                continue
            counted = yearly_usage(loan.join(touched, key, "left_semi"), key)
            table.merge(written(counted.withColumn("counted_at", ts_lit(as_of)), "usage"), key)

    def _touched(self, stored: DataFrame, loan: DataFrame, loan_change: DataFrame, key: str) -> DataFrame:
        """Values of ``key`` among loans started, checked in, finished or logged as changed since the last count."""
        last = stored.agg(F.unix_micros(F.max("counted_at")).alias("last")).first()["last"]
        since = F.timestamp_micros(F.lit(last or 0)) - F.lit(OVERLAP)
        log = loan_change.filter(F.col("change_time") > since).select(F.col("loan").alias("id")).distinct()
        changed = loan.join(written(log, "changed-loans"), "id", "left_semi")
        recent = loan.filter((F.col("xact_start") > since) | (F.col("checkin_time") > since) | (F.col("xact_finish") > since))
        return changed.select(key).union(recent.select(key)).filter(F.col(key).isNotNull()).distinct()

    def items(self, as_of: datetime) -> DataFrame:
        """The rows of ``item_loan_stats`` at ``as_of``."""
        return self._table(ITEM_USAGE).read().select(
            F.col("target_copy").alias("copy_id"), _in_year(as_of.year).alias("loans_this_year"),
            "loans_total", "last_start", "last_finish", "open_due",
        )

    def patrons(self, as_of: datetime, true_prev_year: bool = False) -> DataFrame:
        """The rows of ``patron_loan_stats`` at ``as_of``."""
        return self._table(PATRON_USAGE).read().select(
            "usr", _in_year(as_of.year).alias("loans_this_year"),
            _in_year(as_of.year - true_prev_year).alias("prev_year"), "loans_total", "last_start",
        )


def _in_year(year: int) -> F.Column:
    return F.coalesce(F.try_element_at("loans_by_year", F.lit(year)), F.lit(0).cast("bigint"))
