"""Organisation tree: name resolution, closure, systems, scope and its key."""

from __future__ import annotations

import pytest

from shelfwise.operators import scope

UNITS = [
    (1, None, "CONS"),
    (10, 1, "LAKE"),
    (100, 10, "LAKE-MAIN"),
    (101, 100, "LAKE-BM"),
    (102, 10, "Lake East"),
    (11, 1, "PINES"),
    (110, 11, "Pines-Oak"),
    (120, 999, "OLD-ANNEX"),
    (130, 131, "LOOP-A"),
    (131, 130, "LOOP-B"),
]


@pytest.fixture(scope="module")
def org(spark):
    return spark.createDataFrame(UNITS, "id int, parent_ou int, shortname string")


def test_resolve_ignores_case_whitespace_and_unknown_names(org):
    got = {r["id"] for r in scope.resolve_orgs(org, " lake, PINES-oak , Lake East,nowhere,,").collect()}
    assert got == {10, 110}


def test_closure_distances_missing_parent_and_cycle(org):
    pairs = {(r["ancestor"], r["descendant"]): r["distance"] for r in scope.org_closure(org).collect()}
    assert pairs[(1, 101)] == 3 and pairs[(10, 101)] == 2 and pairs[(101, 101)] == 0
    assert [k for k in pairs if k[1] == 120] == [(120, 120)]
    assert pairs[(130, 131)] == 1 and pairs[(131, 130)] == 1 and pairs[(130, 130)] == 0
    assert len(pairs) == len(set(pairs))


def test_system_is_depth_one_ancestor(org):
    got = {r["id"]: r["system_id"] for r in scope.org_system(org).collect()}
    assert got[1] is None and got[10] == 10 and got[101] == 10 and got[110] == 11
    assert got[120] is None and got[130] is None


def test_scope_with_and_without_descendants(org):
    with_below = {r["id"] for r in scope.org_scope(org, "LAKE, pines-oak", True).collect()}
    assert with_below == {10, 100, 101, 102, 110}
    only_named = {r["id"] for r in scope.org_scope(org, "LAKE, pines-oak", False).collect()}
    assert only_named == {10, 110}
    assert scope.org_scope(org, "nowhere", True).count() == 0


def test_scope_key_sorts_ids_as_text(spark):
    ids = spark.createDataFrame([(2,), (10,), (1,), (2,)], "id int")
    assert scope.scope_key(ids, "lib").first()["scope_key"] == "lib_1,10,2"
    empty = spark.createDataFrame([], "id int")
    assert scope.scope_key(empty, "lib").first()["scope_key"] == "lib_-1"


def test_long_cycle_terminates_beyond_recursion_limit(spark):
    # A made-up ring of 150 units, longer than Spark's default recursion limit of 100.
    ring = [(i, (i % 150) + 1, f"R{i}") for i in range(1, 151)] + [(1000, None, "ROOT"), (1001, 1000, "LEAF")]
    org = spark.createDataFrame(ring, "id int, parent_ou int, shortname string")
    pairs = {(r["ancestor"], r["descendant"]): r["distance"] for r in scope.org_closure(org).collect()}
    assert len(pairs) == 150 * 150 + 3
    assert pairs[(2, 1)] == 1 and pairs[(1, 2)] == 149 and pairs[(1000, 1001)] == 1
