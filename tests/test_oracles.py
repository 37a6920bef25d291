"""Each job against the reference SQL kept beside it, on real and odd tables."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans import jobs
from shelfwise.plans import sql as job_sql
from tests.compare import diff, duck

ORDERED = {
    "circs_extract", "circs_forced_full", "patrons_extract", "holds_extract", "extract_page", "checkins_since",
    "changed_loans_extract",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", job_sql.names())
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    result = getattr(jobs, name)(spark, root)
    problem = diff(result, duck(root), job_sql.load(name), ordered=name in ORDERED)
    assert problem is None, problem
