"""Exports of every library system, and the audit of a vendor's snapshot."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans import extracts, schedule
from shelfwise.plans.export import ExportRequest, SystemsFailed, export_systems, prepare_sources, run_export, system_scopes
from shelfwise.plans.snapshot import differences
from shelfwise.plans.state import RunState
from shelfwise.sources import Tables
from tests.compare import spark_rows


def test_failed_system_leaves_the_others(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    units = Tables(spark, root)["org_unit"]
    first = [row.id for row in units.filter("parent_ou = 1").orderBy("id").limit(2).collect()]
    t = Tables(spark, root, {"org_unit": units.filter(units.id.isin(1, *first))})
    systems = list(system_scopes(t["org_unit"]))
    assert systems == first

    def fail_first(system, entity):
        if system == systems[0]:
            raise OSError("made up for the test")

    state = RunState(spark, f"{scratch}/state")
    request = ExportRequest(names="", descendants=True, as_of=schedule.RUN_TIME)
    with pytest.raises(SystemsFailed) as failed:
        export_systems(t, request, state, f"{scratch}/out", after_write=fail_first)
    assert list(failed.value.causes) == systems[:1]
    assert state.history().select("key").distinct().count() == len(systems) - 1


def test_systems_share_the_work_and_get_their_own_rows(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    units = Tables(spark, root)["org_unit"]
    first = [row.id for row in units.filter("parent_ou = 1").orderBy("id").limit(2).collect()]
    t = Tables(spark, root, {"org_unit": units.filter(units.id.isin(1, *first) | units.parent_ou.isin(first))})
    request = ExportRequest(names="", descendants=True, as_of=schedule.RUN_TIME)
    selected, selection = [], extracts.selection
    monkeypatch.setattr(extracts, "selection", lambda t, entity, *more: selected.append(entity) or selection(t, entity, *more))
    together = export_systems(t, request, RunState(spark, f"{scratch}/state"), f"{scratch}/out").collect()
    assert sorted(selected) == sorted(extracts.ENTITIES)

    lines = lambda row: sorted(line.value for line in spark.read.text(row.location).collect())
    sources = prepare_sources(t, request, f"{scratch}/alone")
    system, scope = list(system_scopes(t["org_unit"]).items())[-1]
    alone = run_export(sources, request, RunState(spark, f"{scratch}/alone-state"), f"{scratch}/alone", scope=scope).collect()
    found = {row.entity: (row.rows, row.dropped, lines(row)) for row in together if row.system_id == system}
    assert found == {row.entity: (row.rows, row.dropped, lines(row)) for row in alone}
    assert all(rows > 0 for rows, _, _ in found.values())


def test_differences(spark):
    schema = "id long, a string, b int"
    truth = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "x", None), (4, "x", 4)], schema)
    snapshot = spark.createDataFrame([(1, "x", 1), (2, None, 3), (3, None, 1), (5, "x", 5)], schema)
    assert sorted(spark_rows(differences(truth, snapshot, "id"))) == [
        (2, "changed", ("b",)), (3, "changed", ("a", "b")), (4, "missing", None), (5, "surplus", None),
    ]
