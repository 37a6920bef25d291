"""Properties across jobs: diffs inside full loads, demand sums, partition independence."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from shelfwise.operators import circulation, holds, reports
from shelfwise.plans import extracts, jobs, schedule
from shelfwise.sources import Tables
from tests.compare import spark_rows


@pytest.mark.parametrize("entity", extracts.ENTITIES)
def test_diff_rows_are_inside_the_first_full_load(spark, data_dir, entity):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    diff = Counter(spark_rows(extracts.finish(extracts.extract(t, entity, schedule.NIGHTLY))))
    full = Counter(spark_rows(extracts.finish(extracts.extract(t, entity, schedule.NIGHTLY_FULL))))
    assert diff and not (diff - full)


def test_total_demand_is_the_sum_of_the_five(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    total = Counter()
    for part in (jobs.metarecord_demand, jobs.part_demand, jobs.volume_demand, jobs.title_demand, jobs.copy_demand):
        for bibid, system_id, holds in spark_rows(part(spark, root)):
            total[(bibid, system_id)] += holds
    assert {(b, s): h for b, s, h in spark_rows(jobs.hold_demand(spark, root))} == dict(total)


@pytest.mark.parametrize("job", ["item_loan_stats", "patron_loan_stats", "hold_demand", "monthly_circulation_by_branch"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    root = os.path.join(data_dir, "odd")
    baseline = sorted(spark_rows(_rerun(job, Tables(spark, root))))
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        for shuffle, split in (("1", "134217728"), ("13", "65536")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            # a fresh table handle, so the new split size applies to the scans
            got = sorted(spark_rows(_rerun(job, Tables(spark, root))))
            assert got == baseline, (shuffle, split)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def _rerun(job: str, t: Tables):
    as_of = schedule.RUN_TIME
    if job == "item_loan_stats":
        return circulation.item_loan_stats(t["loan"], as_of)
    if job == "patron_loan_stats":
        return circulation.patron_loan_stats(t["loan"], as_of)
    if job == "hold_demand":
        return holds.hold_demand(t["hold"], t["bib"], t["metarecord"], t["volume"], t["asset_copy"], t["org_unit"], as_of)
    return reports.monthly_circulation_by_branch(t["loan"], t["org_unit"])
