"""Text sinks, run folders, run state, snapshots and the export run."""

from __future__ import annotations

import glob
import gzip
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.operators.ordering import number_rows, page
from shelfwise.plans import extracts, schedule
from shelfwise.plans.export import ExportRequest, run_export
from shelfwise.plans.snapshot import SnapshotTable, upsert
from shelfwise.plans.state import RunState, plan_runs
from shelfwise.sources import Tables, sinks

UTC = timezone.utc


def _read_parts(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        opener = gzip.open if part.endswith(".gz") else open
        with opener(part, "rt", encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_tsv_nulls_tabs_newlines_and_order(spark, scratch):
    rows = [(3, "c\td", None), (1, "a", 7), (2, "multi\nline\r", -1)]
    df = spark.createDataFrame(rows, "k bigint, s string, n bigint").repartition(3)
    path = os.path.join(scratch, "out")
    sinks.write_tsv(df, path, ["k", "s", "n"], "k")
    assert _read_parts(path) == ["k\ts\tn", "1\ta\t7", "2\tmulti line \t-1", "3\tc d\t"]


def test_tsv_empty_extract_still_has_header_and_never_overwrites(spark, scratch):
    df = spark.createDataFrame([], "k bigint, s string")
    path = os.path.join(scratch, "out")
    sinks.write_tsv(df, path, ["k", "s"], "k")
    assert _read_parts(path) == ["k\ts"]
    with pytest.raises(AnalysisException):
        sinks.write_tsv(df, path, ["k", "s"], "k")


def test_tsv_gzip(spark, scratch):
    df = spark.createDataFrame([(1, "é")], "k bigint, s string")
    path = os.path.join(scratch, "gz")
    sinks.write_tsv(df, path, ["k", "s"], "k", compress=True)
    assert _read_parts(path) == ["k\ts", "1\té"]


def test_run_sequence_never_reuses_a_folder(spark, scratch):
    folder = sinks.run_dir(scratch, "library", "diff", "items", "2026-12-01")
    assert sinks.next_run_seq(spark, folder) == 1
    os.makedirs(os.path.join(folder, "seq=1"))
    os.makedirs(os.path.join(folder, "seq=3"))
    assert sinks.next_run_seq(spark, folder) == 4


def test_number_rows_and_page(spark):
    df = spark.range(0, 2500, 1, 7).select((F.col("id") * 3).alias("k"))
    numbered = number_rows(df, "k", "n")
    got = {r["k"]: r["n"] for r in numbered.collect()}
    assert all(got[3 * i] == i + 1 for i in range(2500))
    assert [r["k"] for r in page(df, "k", 500, 1000).collect()] == [3 * i for i in range(1000, 1500)]
    assert page(df, "k", 500, 2400).count() == 100


def test_plan_runs(spark):
    history = spark.createDataFrame(
        [("K", datetime(2026, 11, 10, tzinfo=UTC)), ("K", datetime(2026, 11, 20, tzinfo=UTC))],
        "key string, last_run timestamp",
    )
    requests = spark.createDataFrame([("K", False), ("K", True), ("J", False)], "scope_key string, forced_full boolean")
    got = {(r[0], r[1]): tuple(r[2:]) for r in plan_runs(history, requests, datetime(2026, 12, 1, tzinfo=UTC)).collect()}
    assert got[("K", False)] == ("diff", datetime(2026, 11, 19, 19), datetime(2026, 11, 19, 19))
    assert got[("K", True)] == ("full", datetime(1000, 1, 1), datetime(2023, 12, 1))
    assert got[("J", False)] == ("full", datetime(1000, 1, 1), datetime(1000, 1, 1))


def test_run_state_plan_and_commit(spark, scratch):
    state = RunState(spark, os.path.join(scratch, "state"))
    as_of = datetime(2026, 12, 1, tzinfo=UTC)
    assert state.plan("k", as_of) == ("full", datetime(1000, 1, 1, tzinfo=UTC))
    state.commit("k", datetime(2026, 11, 20, tzinfo=UTC))
    job, since = state.plan("k", as_of)
    assert job == "diff" and since.replace(tzinfo=None) == datetime(2026, 11, 19, 19)
    assert state.plan("k", as_of, forced_full=True)[0] == "full"


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    snap = spark.createDataFrame([(1, "old"), (2, "old"), (-1, None)], "k bigint, v string")
    diff = spark.createDataFrame([(2, "new"), (3, "new")], "k bigint, v string")
    table = SnapshotTable(spark, os.path.join(scratch, "snap"))
    table.write_version(snap)
    table.merge(diff, "k")
    once = sorted(tuple(r) for r in table.read().collect())
    table.merge(diff, "k")
    assert sorted(tuple(r) for r in table.read().collect()) == once
    assert once == [(-1, None), (1, "old"), (2, "new"), (3, "new")]
    assert sorted(tuple(r) for r in upsert(snap, diff, "k").collect()) == once


def test_export_run_writes_counts_and_advances_state(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    state = RunState(spark, os.path.join(scratch, "state"))
    request = ExportRequest(names=schedule.NIGHTLY_NAMES, descendants=True, as_of=schedule.RUN_TIME, compress=True)
    out = os.path.join(scratch, "out")

    class Stop(RuntimeError):
        pass

    def stop_after_bibs(entity):
        if entity == "bibs":
            raise Stop

    with pytest.raises(Stop):
        run_export(t, request, state, out, after_write=stop_after_bibs)
    assert state.history().count() == 0

    manifest = {r["entity"]: r for r in run_export(t, request, state, out).collect()}
    assert set(manifest) == set(extracts.ENTITIES)
    for entity, row in manifest.items():
        assert row["job_type"] == "full" and row["since"] == datetime(1000, 1, 1)
        lines = _read_parts(row["location"])
        assert lines[0] == "\t".join(extracts.COLUMNS[entity])
        assert len(lines) - 1 == row["rows"]
        expected = extracts.finish(extracts.extract(t, entity, schedule.NIGHTLY_FULL)).count()
        assert row["rows"] == expected
    assert manifest["bibs"]["location"].endswith("seq=2")
    assert state.history().count() == 1
    second = {r["entity"]: r for r in run_export(t, request, state, out).collect()}
    assert second["items"]["job_type"] == "diff"
    assert second["items"]["since"] == datetime(2026, 11, 30, 19)


def test_small_extract_goes_to_one_sorted_file(spark, scratch):
    df = spark.range(0, 5000, 1, 6).select((4999 - F.col("id")).alias("k"), F.lit("v").alias("s"))
    one = os.path.join(scratch, "one")
    sinks.write_tsv(df, one, ["k", "s"], "k", files=1)
    parts = glob.glob(os.path.join(one, "part-*"))
    assert len(parts) == 1
    lines = _read_parts(one)
    assert lines[0] == "k\ts" and lines[1:] == [f"{i}\tv" for i in range(5000)]
    many = os.path.join(scratch, "many")
    sinks.write_tsv(df, many, ["k", "s"], "k")
    assert _read_parts(many) == lines


def test_export_from_staged_sources_matches(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    staged = ExportRequest(names=schedule.NIGHTLY_NAMES, descendants=True, as_of=schedule.RUN_TIME, stage_sources=True)
    manifest = {r["entity"]: r["rows"] for r in run_export(t, staged, RunState(spark, os.path.join(scratch, "s1")), os.path.join(scratch, "o1")).collect()}
    plain = ExportRequest(names=schedule.NIGHTLY_NAMES, descendants=True, as_of=schedule.RUN_TIME)
    direct = {r["entity"]: r["rows"] for r in run_export(t, plain, RunState(spark, os.path.join(scratch, "s2")), os.path.join(scratch, "o2")).collect()}
    assert manifest == direct
    snap = glob.glob(os.path.join(scratch, "o1", "library", "sources", "snapshot", "run_date=*", "seq=1", "loan.parquet"))
    assert len(snap) == 1
