"""Physical plans of the extracts: built-in expressions, keyed joins, pushdown."""

from __future__ import annotations

import os
import re

import pytest

from shelfwise.plans import extracts, jobs, schedule
from shelfwise.sources import Tables


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("entity", extracts.ENTITIES)
def test_extract_plans_have_no_row_udf_or_cartesian_join(spark, data_dir, entity):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(extracts.finish(extracts.extract(t, entity, schedule.NIGHTLY)))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    # Only the catalogue parse crosses into Python, as one Arrow-batched UDF.
    assert ("ArrowEvalPython" in plan) == (entity in ("bibs", "items"))


def test_change_filters_reach_the_parquet_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = jobs.changed_items(spark, os.path.join(data_dir, "sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "asset_copy.parquet" in line and "PushedFilters" in line]
    assert any("GreaterThan(edit_date," in line for line in pushed)
    assert any("Not(EqualTo(deleted,true))" in line for line in pushed)


def test_loan_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.patron_loan_stats(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,usr:bigint,xact_start:timestamp>" in plan


@pytest.mark.parametrize("entity", ["bibs", "items", "patrons"])
def test_nightly_extracts_filter_big_tables_without_shuffle_joins(spark, data_dir, entity):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(extracts.finish(extracts.extract(t, entity, schedule.NIGHTLY)))
    assert "SortMergeJoin" not in plan
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)


def test_loans_are_not_shuffled_on_their_patron(spark, data_dir):
    plan = _plan(jobs.loan_details(spark, os.path.join(data_dir, "sf0.01")))
    assert "hashpartitioning(usr" not in plan
    assert re.search(r"BroadcastHashJoin \[usr#\d+L\].*LeftOuter", plan)


def test_copies_not_on_hold_drop_out_at_the_first_join(spark, data_dir):
    plan = _plan(jobs.copy_demand(spark, os.path.join(data_dir, "sf0.01"))).split("Initial Plan")[0]
    lines = plan.splitlines()
    scan = next(k for k, line in enumerate(lines) if "asset_copy.parquet" in line)
    nearest = next(line for line in reversed(lines[:scan]) if "Join" in line)
    assert "LeftSemi" in nearest


def test_title_holds_take_no_part_in_the_look_up(spark, data_dir):
    plan = _plan(jobs.hold_bib(spark, os.path.join(data_dir, "sf0.01"))).split("Initial Plan")[0]
    branch = plan.split("Union", 1)[1].split("hold.parquet", 1)[0]
    assert "Join" not in branch
