"""Rules of a run that must hold whatever the session, host or files look like."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from shelfwise.functions.text import normalize_heading
from shelfwise.operators.changes import closed_holds_since
from shelfwise.operators.scope import org_closure
from shelfwise.plans import jobs
from shelfwise.plans.state import RunState
from shelfwise.plans.window import utc
from shelfwise.streaming.feeds import computed_once


@pytest.fixture()
def tokyo():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_watermark_does_not_depend_on_the_time_zone(spark, scratch, tokyo):
    state = RunState(spark, f"{scratch}/state")
    state.commit("key", utc(2026, 11, 20))
    assert state.plan("key", utc(2026, 12, 1)) == ("diff", utc(2026, 11, 19, 19))


def test_closure_is_whole_under_a_low_recursion_row_limit(spark):
    units = spark.createDataFrame([(i, i - 1 if i else None) for i in range(40)], "id int, parent_ou int")
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "50")
    try:
        assert org_closure(units).count() == 40 * 41 // 2
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)


def test_a_later_call_sees_new_files(spark, scratch, data_dir):
    units = spark.read.parquet(f"{data_dir}/sf0.001/org_unit.parquet")
    units.where("id < 100").write.parquet(f"{scratch}/org_unit.parquet")
    first = jobs.org_system(spark, scratch).count()
    units.where("id >= 100").write.mode("append").parquet(f"{scratch}/org_unit.parquet")
    assert (first, jobs.org_system(spark, scratch).count()) == (units.where("id < 100").count(), units.count())


def test_closed_holds_were_open_at_the_watermark(spark):
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)
    rows = [
        (1, 5, day(12), None, None),  # filled in the window
        (2, 5, day(5), None, day(12)),  # filled before it; its later expiry closes nothing
        (3, 5, None, day(13), day(14)),  # cancelled before it could expire
        (4, 5, None, None, day(15)),  # expired
        (5, 5, day(25), None, None),  # filled after the run
        (6, 9, day(12), None, None),  # another library
        (7, 5, None, None, None),  # open
        (8, 5, day(10), None, None),  # filled at the watermark
        (9, 5, None, None, day(20)),  # expired at run time
    ]
    kind = "id long, pickup_lib int, fulfillment_time timestamp, cancel_time timestamp, expire_time timestamp"
    scope = spark.createDataFrame([(5,)], "id int")
    found = closed_holds_since(spark.createDataFrame(rows, kind), scope, day(10), day(20)).collect()
    assert sorted((r.id, r.reason) for r in found) == [(1, "fulfilled"), (3, "cancelled"), (4, "expired"), (9, "expired")]


def test_composed_and_decomposed_names_share_a_key(spark):
    pairs = [("Mu\u1e25ammad", "Muh\u0323ammad"), ("\u0218tefan", "S\u0326tefan"), ("Nguy\u1ec5n", "Nguye\u0302\u0303n"), ("S\u00f8ren", "Soren")]
    keys = spark.createDataFrame(pairs, "a string, b string").select(normalize_heading("a").alias("a"), normalize_heading("b").alias("b"))
    assert [(r.a, r.b) for r in keys.collect()] == [(k, k) for k in ("muhammad", "stefan", "nguyen", "soren")]


def test_a_streamed_batch_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(100).mapInPandas(count, "id long")
    computed_once(lambda batch, _: [batch.count(), batch.agg({"id": "max"}).first()])(rows, 0)
    assert seen.value == 100
