"""Streaming feeds: restarts, replays and late rows on small arriving files."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from shelfwise.plans.snapshot import SnapshotTable
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming import feeds

UTC = timezone.utc
SINCE = datetime(2026, 11, 19, 19, tzinfo=UTC)


def _ts(day, hour=12):
    return datetime(2026, 11, day, hour, tzinfo=UTC)


def _loan(i, copy, start, usr=5, lib=100):
    return (i, usr, copy, lib, start, start, None, None, 2)


def _deliver(spark, rows, table, folder):
    spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _tables(spark):
    org = spark.createDataFrame([(10, None, 2, "SYS", "System"), (100, 10, 3, "MAIN", "Main")], SCHEMAS["org_unit"])
    volume = spark.createDataFrame(
        [(1, 7, 100, "L", "", "", False, _ts(1), _ts(1))], SCHEMAS["volume"]
    )
    copy = spark.createDataFrame(
        [(11, "B11", 1, 100, "S", "ok", "BOOK", None, False, _ts(1), _ts(1))], SCHEMAS["asset_copy"]
    )
    patron = spark.createDataFrame(
        [(5, 100, "adult", None, False, False, True, _ts(1), _ts(1), _ts(1))], SCHEMAS["patron"]
    )
    return {"org_unit": org, "volume": volume, "asset_copy": copy, "patron": patron}


def test_loan_feed_emits_each_loan_once_across_restarts(spark, scratch):
    t = _tables(spark)
    scope = spark.createDataFrame([(100,)], "id int")
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))

    def start():
        return feeds.start_loan_feed(spark, f"{src}/*", t, scope, SINCE, out, ckpt)

    _deliver(spark, [_loan(1, 11, _ts(20)), _loan(2, 11, _ts(10))], "loan", f"{src}/b1")
    _run(start())
    # a replay of loan 1, a new loan, and a late loan started before loan 3
    _deliver(spark, [_loan(1, 11, _ts(20)), _loan(3, 11, _ts(25)), _loan(4, 11, _ts(21), usr=None)], "loan", f"{src}/b2")
    _run(start())
    _deliver(spark, [_loan(3, 11, _ts(25)), _loan(5, 404, _ts(26))], "loan", f"{src}/b3")
    _run(start())
    got = sorted((r["loan_id"], r["patron_id"], r["checkout_branch"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, 5, "MAIN"), (3, 5, "MAIN"), (4, None, "MAIN")]


def test_daily_counts_and_last_seen_survive_restarts(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "daily", "ckpt"))

    def start():
        return feeds.start_daily_loans(spark, f"{src}/*", table, ckpt)

    _deliver(spark, [_loan(1, 11, _ts(20, 1)), _loan(2, 11, _ts(20, 23))], "loan", f"{src}/b1")
    _run(start())
    _deliver(spark, [_loan(1, 11, _ts(20, 1)), _loan(3, 11, _ts(19)), _loan(4, 11, _ts(20, 5), lib=101)], "loan", f"{src}/b2")
    _run(start())
    got = sorted(tuple(r) for r in SnapshotTable(spark, table).read().collect())
    nov = [datetime(2026, 11, d).date() for d in (19, 20)]
    assert got == [(100, nov[0], 1), (100, nov[1], 2), (101, nov[1], 1)]

    src2, table2, ckpt2 = (os.path.join(scratch, n) for n in ("asrc", "seen", "ackpt"))

    def start2():
        return feeds.start_last_seen(spark, f"{src2}/*", table2, ckpt2)

    _deliver(spark, [(1, 5, "login", _ts(20)), (2, 6, "login", _ts(21))], "patron_activity", f"{src2}/b1")
    _run(start2())
    _deliver(spark, [(3, 5, "login", _ts(10)), (2, 6, "login", _ts(21)), (4, 6, "hold", _ts(22))], "patron_activity", f"{src2}/b2")
    _run(start2())
    seen = {r["usr"]: r["last_active"] for r in SnapshotTable(spark, table2).read().collect()}
    assert seen == {5: datetime(2026, 11, 20, 12), 6: datetime(2026, 11, 22, 12)}
