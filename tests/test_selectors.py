"""Change selection and the run's time window, on tables built by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from shelfwise.operators import changes, patrons
from shelfwise.operators.changes import loan_cutoff

UTC = timezone.utc
SINCE = datetime(2026, 11, 19, 19, tzinfo=UTC)
AS_OF = datetime(2026, 12, 1, tzinfo=UTC)
OLD = datetime(2020, 1, 1, tzinfo=UTC)
NEW = datetime(2026, 11, 25, tzinfo=UTC)


@pytest.fixture(scope="module")
def scope(spark):
    return spark.createDataFrame([(10,)], "id int")


@pytest.fixture(scope="module")
def volume(spark):
    rows = [
        (1, 1, 10, False, OLD),   # old volume in scope
        (2, 2, 20, False, NEW),   # recent volume out of scope
        (3, 3, 10, False, NEW),   # recent volume in scope
        (4, 4, 10, True, NEW),    # deleted volume in scope
        (5, 99, 10, False, NEW),  # volume whose bib does not exist
    ]
    return spark.createDataFrame(rows, "id bigint, record bigint, owning_lib int, deleted boolean, edit_date timestamp")


def test_changed_bibs(spark, scope, volume):
    bib = spark.createDataFrame(
        [(1, NEW), (2, OLD), (3, OLD), (4, NEW), (6, NEW)], "id bigint, edit_date timestamp"
    )
    got = {r["id"] for r in changes.changed_bibs(bib, volume, scope, SINCE).collect()}
    # 1: edited bib, live in-scope volume; 3: old bib, edited in-scope volume;
    # 2: only volume out of scope; 4: only in-scope volume deleted; 6: no volume.
    assert got == {1, 3}


def test_changed_items(spark, scope, volume):
    copy = spark.createDataFrame(
        [(11, 1, False, NEW), (12, 1, False, OLD), (13, 3, False, OLD), (14, 3, True, NEW),
         (15, 4, False, NEW), (16, 2, False, NEW), (17, 77, False, NEW), (18, 1, False, None)],
        "id bigint, call_number bigint, deleted boolean, edit_date timestamp",
    )
    got = {r["id"] for r in changes.changed_items(copy, volume, scope, SINCE).collect()}
    assert got == {11, 13}


def test_new_loans_strict_bound_replays_and_owner_scope(spark, scope, volume):
    copy = spark.createDataFrame(
        [(11, "B11", 1, False, 20), (13, "B13", 3, False, 10), (14, "B14", 4, False, 10), (16, "B16", 2, False, 10)],
        "id bigint, barcode string, call_number bigint, deleted boolean, circ_lib int",
    )
    loans = spark.createDataFrame(
        [(1, 11, NEW, None), (1, 11, NEW, None), (2, 13, SINCE, 5), (3, 13, NEW, 5), (4, 14, NEW, 5),
         (5, 16, NEW, 5), (6, 404, NEW, 5)],
        "id bigint, target_copy bigint, xact_start timestamp, usr bigint",
    )
    got = sorted(r["id"] for r in changes.new_loans(loans, copy, volume, scope, SINCE).collect())
    assert got == [1, 3]


def test_changed_patrons_and_null_update_time(spark, scope):
    patron = spark.createDataFrame(
        [(1, 10, False, NEW), (2, 10, True, NEW), (3, 20, False, NEW), (4, 10, False, None), (5, 10, False, OLD)],
        "id bigint, home_ou int, deleted boolean, last_update_time timestamp",
    )
    first_run = datetime(1000, 1, 1, tzinfo=UTC)
    assert {r["id"] for r in changes.changed_patrons(patron, scope, SINCE).collect()} == {1}
    assert {r["id"] for r in changes.changed_patrons(patron, scope, first_run).collect()} == {1, 5}


def test_open_holds_expiry_and_frozen(spark):
    hold = spark.createDataFrame(
        [(1, None, None, None), (2, None, None, AS_OF), (3, None, None, NEW.replace(month=12, day=2)),
         (4, OLD, None, None), (5, None, datetime(2030, 1, 1, tzinfo=UTC), None)],
        "id bigint, cancel_time timestamp, fulfillment_time timestamp, expire_time timestamp",
    )
    assert {r["id"] for r in changes.open_holds(hold, AS_OF).collect()} == {1, 3}


def test_loan_cutoff_forced_full_goes_back_three_years():
    assert loan_cutoff(SINCE, AS_OF, False) == SINCE
    assert loan_cutoff(SINCE, AS_OF, True) == datetime(2023, 12, 1, tzinfo=UTC)
    leap = datetime(2028, 2, 29, tzinfo=UTC)
    assert loan_cutoff(SINCE, leap, True) == datetime(2025, 2, 28, tzinfo=UTC)


def test_patron_status_first_match_wins(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(True, True, True), (False, True, True), (False, False, True), (False, False, False)],
        "barred boolean, deleted boolean, active boolean",
    )
    got = [r[0] for r in df.select(patrons.patron_status(F.col("barred"), F.col("deleted"), F.col("active"))).collect()]
    assert got == ["barred", "deleted", "active", "inactive"]


def test_latest_address_keeps_nulls_of_chosen_row(spark):
    rows = [(7, 1, "7 Elm", "Apt 2", "A", "ST", "00001"), (9, 1, "9 Oak", None, "B", None, "00002"),
            (3, 2, "3 Ash", None, "C", "ST", "00003")]
    df = spark.createDataFrame(rows, "id bigint, usr bigint, street1 string, street2 string, city string, state string, post_code string")
    got = {tuple(r) for r in patrons.latest_address(df).collect()}
    assert got == {(1, 9, "9 Oak", None, "B", None, "00002"), (2, 3, "3 Ash", None, "C", "ST", "00003")}


def test_dedupe_contacts_keeps_first_spelling(spark):
    # Addresses made up for this test.
    rows = [(5, "Ann <A@x.org>"), (8, " a@x.org "), (9, "b@y.org"), (10, None), (11, "   "), (12, "Bob <>")]
    df = spark.createDataFrame(rows, "position bigint, address string")
    got = {tuple(r) for r in patrons.dedupe_contacts(df).collect()}
    assert got == {("a@x.org", "Ann <A@x.org>", 5, 2), ("b@y.org", "b@y.org", 9, 1)}
