"""Hold resolution and demand on a small consortium built by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from shelfwise.operators import holds

UTC = timezone.utc
AS_OF = datetime(2026, 12, 1, tzinfo=UTC)
REQ = datetime(2026, 11, 1, tzinfo=UTC)

HOLD_SCHEMA = (
    "id bigint, hold_type string, target bigint, pickup_lib int, cancel_time timestamp, "
    "fulfillment_time timestamp, expire_time timestamp"
)


@pytest.fixture(scope="module")
def t(spark):
    org = spark.createDataFrame(
        [(1, None, "CONS"), (10, 1, "SYS-A"), (100, 10, "A-MAIN"), (20, 1, "SYS-B"), (200, 20, "B-MAIN"),
         (300, 999, "ORPHAN")],
        "id int, parent_ou int, shortname string",
    )
    bib = spark.createDataFrame([(b,) for b in (1, 2, 3, 4, 5)], "id bigint")
    volume = spark.createDataFrame(
        [(11, 1), (12, 1), (21, 2), (31, 3), (41, 4)], "id bigint, record bigint"
    )
    copy = spark.createDataFrame(
        # copies 111-113 carry part 7 under bib 1; copy 211 carries part 7 under bib 2
        [(111, 11, 7), (112, 11, 7), (113, 12, 7), (211, 21, 7), (311, 31, None)],
        "id bigint, call_number bigint, part bigint",
    )
    meta = spark.createDataFrame(
        # 50 lists bibs 1 and 2; 51 lists 2 and 3; 52 lists 3 and 4 (two hops from 50)
        [(50, 1, [1, 2]), (51, 2, [2, 3]), (52, 3, [3, 4])],
        "id bigint, master_record bigint, sources array<bigint>",
    )
    hold = spark.createDataFrame(
        [
            (1, "T", 1, 100, None, None, None),
            (2, "C", 111, 100, None, None, None),
            (3, "V", 11, 100, None, None, None),
            (4, "P", 7, 100, None, None, None),
            (5, "M", 50, 100, None, None, None),
            (6, "T", 1, 200, None, None, None),       # other system
            (7, "T", 1, 300, None, None, None),       # pickup with no system
            (8, "T", 1, 100, REQ, None, None),        # cancelled
            (9, "V", 41, 100, None, None, None),      # volume without copies
            (10, "X", 1, 100, None, None, None),      # unknown type
            (11, "T", 404, 100, None, None, None),    # title that does not exist
            (12, "C", 999, 100, None, None, None),    # copy that does not exist
        ],
        HOLD_SCHEMA,
    )
    return dict(org=org, bib=bib, volume=volume, copy=copy, meta=meta, hold=hold)


def _demand(df):
    return {(r["bibid"], r["system_id"]): r["holds"] for r in df.collect()}


def test_hold_bib_follows_each_type(t):
    got = {r["id"]: r["bibid"] for r in holds.hold_bib(t["hold"], t["copy"], t["volume"], t["meta"]).collect()}
    assert got[1] == 1 and got[2] == 1 and got[3] == 1 and got[4] == 1 and got[5] == 1
    assert got[9] is None and got[10] == -1 and got[11] == 404 and got[12] is None


def test_five_demands_sum_per_bib_and_system(t):
    total = _demand(holds.hold_demand(t["hold"], t["bib"], t["meta"], t["volume"], t["copy"], t["org"], AS_OF))
    assert total[(1, 10)] == 5
    assert total[(1, 20)] == 1
    assert (1, None) not in total


def test_part_hold_counts_once_per_bib(t):
    got = _demand(holds.part_demand(t["hold"], t["copy"], t["volume"], t["org"], AS_OF))
    assert got == {(1, 10): 1, (2, 10): 1}


def test_volume_demand_needs_no_copy(t):
    got = _demand(holds.volume_demand(t["hold"], t["volume"], t["org"], AS_OF))
    assert got == {(1, 10): 1, (4, 10): 1}


def test_title_demand_requires_the_bib(t):
    got = _demand(holds.title_demand(t["hold"], t["bib"], t["org"], AS_OF))
    assert got == {(1, 10): 1, (1, 20): 1}


def test_metarecords_two_hops_not_closure(t):
    related = {(r["bibid"], r["metarecord"]) for r in holds.related_metarecords(t["meta"]).collect()}
    assert {m for b, m in related if b == 1} == {50, 51}
    assert {m for b, m in related if b == 4} == {51, 52}
    home = {r["bibid"]: r["metarecord"] for r in holds.bib_metarecord(t["meta"]).collect()}
    assert home == {1: 50, 2: 50, 3: 51, 4: 52}
    got = _demand(holds.metarecord_demand(t["hold"], t["meta"], t["org"], AS_OF))
    assert got == {(1, 10): 1, (2, 10): 1, (3, 10): 1}


def test_demand_limited_to_wanted_bibs(spark, t):
    wanted = spark.createDataFrame([(1,)], "bibid bigint")
    got = _demand(holds.hold_demand(t["hold"], t["bib"], t["meta"], t["volume"], t["copy"], t["org"], AS_OF, bibs=wanted))
    assert got == {(1, 10): 5, (1, 20): 1}
