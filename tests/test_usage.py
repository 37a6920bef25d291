"""Stored loan statistics equal a full count after nights of new, replayed and changed loans."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.times import ts_lit
from shelfwise.operators.circulation import item_loan_stats, patron_loan_stats
from shelfwise.plans import extracts, schedule
from shelfwise.plans.export import ExportRequest, prepare_sources
from shelfwise.plans.usage import ITEM_USAGE, LoanUsage
from shelfwise.plans.window import RunWindow
from shelfwise.sources import Tables
from tests.compare import spark_rows


def as_it_stood(t, moment):
    """The loans that had started by ``moment``, without what happened to them later."""
    undone = lambda name: F.when(F.col(name) <= ts_lit(moment), F.col(name)).alias(name)
    others = [c for c in t["loan"].columns if c not in ("checkin_time", "xact_finish")]
    return t["loan"].filter(F.col("xact_start") <= ts_lit(moment)).select(*others, undone("checkin_time"), undone("xact_finish"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_a_full_count_every_night(spark, data_dir, scratch, tables):
    t = Tables(spark, os.path.join(data_dir, tables))
    usage = LoanUsage(spark, f"{scratch}/usage")
    for nights_left in (30, 2, 1, 0):
        as_of = schedule.RUN_TIME - timedelta(days=nights_left)
        loans = as_it_stood(t, as_of)
        loans = loans.union(loans.filter("id % 3 = 0")).select(*t["loan"].columns)  # replays
        usage.refresh(loans, t["loan_change"].filter(F.col("change_time") <= ts_lit(as_of)), as_of)
        assert sorted(spark_rows(usage.items(as_of)), key=str) == sorted(spark_rows(item_loan_stats(loans, as_of)), key=str)
        for real in (False, True):
            expected = patron_loan_stats(loans, as_of, real)
            assert sorted(spark_rows(usage.patrons(as_of, real)), key=str) == sorted(spark_rows(expected), key=str)


def test_counts_only_what_a_loan_touches(spark, scratch):
    day = schedule.RUN_TIME
    schema = "id long, usr long, target_copy long, xact_start timestamp, checkin_time timestamp, xact_finish timestamp, due_date timestamp"
    old = day - timedelta(days=400)
    rows = [(1, 1, 1, old, None, None, old), (2, 2, 2, old, None, None, old), (3, None, 3, old, None, None, old)]
    log = spark.createDataFrame([(3, day + timedelta(hours=1))], "loan long, change_time timestamp")
    usage = LoanUsage(spark, f"{scratch}/usage")
    usage.refresh(spark.createDataFrame(rows, schema), log.limit(0), day)
    later = day + timedelta(days=1)
    rows = [*rows[:2], (3, None, 3, old, None, None, day), (4, 1, 1, later, None, None, later)]
    for _ in range(2):  # a repeated refresh changes nothing
        usage.refresh(spark.createDataFrame(rows, schema), log, later)
        counted = usage._table(ITEM_USAGE).read().filter(F.col("counted_at") == ts_lit(later))
        assert sorted(r.target_copy for r in counted.collect()) == [1, 3]
    assert [r.open_due for r in usage.items(later).filter("copy_id = 3").collect()] == [day.replace(tzinfo=None)]
    assert usage.patrons(later).count() == 2


def test_extracts_read_the_stored_statistics(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    request = ExportRequest(names="CONS", descendants=True, as_of=schedule.RUN_TIME, keep_usage=True)
    prepared = prepare_sources(t, request, scratch)
    w = RunWindow(names="CONS", descendants=True, since=schedule.NIGHTLY_LAST_RUN, as_of=schedule.RUN_TIME, forced_full=False, job_type="diff")
    for enrich, table in ((extracts.items_rows, "asset_copy"), (extracts.patrons_rows, "patron")):
        ids = t[table].select("id").distinct()
        stored = enrich({**prepared, "loan": t["loan"].limit(0)}, ids, w)
        assert sorted(spark_rows(stored), key=str) == sorted(spark_rows(enrich(t, ids, w)), key=str) != []
