"""What a run does before its extracts: one view of the sources, mined fields, reports."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.catalog import marc_quarantine, mined_marc
from shelfwise.plans import jobs, schedule
from shelfwise.plans.export import ExportRequest, run_export
from shelfwise.plans.mined import MinedRecords, quarantined
from shelfwise.plans.state import RunState
from shelfwise.sources import SOURCE_TABLES, Tables
from tests.compare import spark_rows


@pytest.fixture()
def copied(spark, data_dir, scratch):
    """A folder of tables that a test may add to."""
    for name in SOURCE_TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


def test_run_reports_and_reads_one_state_of_the_sources(spark, copied, scratch):
    dangling = sorted(spark_rows(jobs.dangling_references(spark, copied)))
    request = ExportRequest(names="CONS", descendants=True, as_of=schedule.RUN_TIME)
    t = Tables(spark, copied)
    holds = t["hold"].count()

    def add_holds(entity):
        if entity == "bibs":  # while the run is under way
            more = spark.read.parquet(f"{copied}/hold.parquet").withColumn("id", -F.col("id") - 1)
            more.write.mode("append").parquet(f"{copied}/hold.parquet")

    run = lambda tables, place, after=None: {r.entity: r.rows for r in run_export(tables, request, RunState(spark, f"{scratch}/{place}-state"), f"{scratch}/{place}", after_write=after).collect()}
    during = run(t, "during", add_holds)
    assert Tables(spark, copied)["hold"].count() == 2 * holds
    assert run(Tables(spark, copied), "after")["holds"] == 2 * during["holds"] > 0

    written = f"{scratch}/during/library/sources"
    day = f"run_date={schedule.RUN_TIME:%Y-%m-%d}/seq=1"
    assert sorted(spark_rows(spark.read.parquet(f"{written}/dangling_references/{day}"))) == dangling
    bad = spark.read.parquet(f"{written}/marc_quarantine/{day}")
    assert sorted(spark_rows(bad)) == sorted(spark_rows(marc_quarantine(t["bib"]))) != []


def test_only_edited_records_are_mined_again(spark, data_dir, scratch):
    bib = Tables(spark, os.path.join(data_dir, "sf0.001"))["bib"]
    store = MinedRecords(spark, f"{scratch}/mined")
    assert sorted(spark_rows(store.refresh(bib).select("bibid", "upcs")), key=str) == sorted(spark_rows(mined_marc(bib).select("bibid", "upcs")), key=str)
    rows = lambda: spark.read.parquet(store.path).count()
    assert rows() == bib.count()
    # The text of one record changes with its edit time, that of another without.
    moved = F.when(F.col("id") == 1, F.col("edit_date") + F.lit(timedelta(days=1))).otherwise(F.col("edit_date"))
    edited = bib.withColumn("marc", F.when(F.col("id").isin(1, 2), "<record").otherwise(F.col("marc"))).withColumn("edit_date", moved)
    found = store.refresh(edited)
    assert rows() == bib.count() + 1 and found.count() == bib.count()
    assert quarantined(found).filter("id IN (1, 2)").collect() == quarantined(found).filter("id = 1").collect() != []
    store.refresh(edited)
    assert rows() == bib.count() + 1
