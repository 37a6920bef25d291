"""Organisation scope: which units an export covers, and each unit's system.

The tree is ``org_unit(id, parent_ou)``. A parent that does not exist ends the
chain; cycles are tolerated (each pair keeps its smallest distance).
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import written

_CLOSURE_SQL = """
WITH RECURSIVE closure(ancestor, descendant, distance) MAX RECURSION LEVEL {levels} AS (
  SELECT id, id, 0 FROM {units}
  UNION ALL
  SELECT c.ancestor, u.id, c.distance + 1
  FROM closure c JOIN {units} u ON u.parent_ou = c.descendant
  WHERE u.id <> c.ancestor AND c.distance < (SELECT count(*) FROM {units})
)
SELECT ancestor, descendant, CAST(min(distance) AS INT) AS distance
FROM (SELECT * FROM closure LIMIT ALL)
GROUP BY ancestor, descendant
"""


# Derived tree tables, written once per unit table handle: every extract and
# demand query of a run consults them. A new run opens the tables anew, so it
# sees the tree as it is then.
_DERIVED: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def _derived(org_unit: DataFrame) -> dict:
    if org_unit not in _DERIVED:
        _DERIVED[org_unit] = {}
    return _DERIVED[org_unit]


def parse_names(names: str) -> list[str]:
    """Lower-case the comma list, remove every whitespace character, split."""
    squashed = "".join(names.lower().split())
    return [item for item in squashed.split(",") if item]


def resolve_orgs(org_unit: DataFrame, names: str) -> DataFrame:
    """Units whose lower-cased shortname equals an item of ``names``.

    Unknown names are ignored, and a shortname holding whitespace can never
    match, because the list loses all its whitespace first.
    """
    items = parse_names(names)
    return org_unit.filter(F.lower("shortname").isin(items)).select("id", "shortname")


def org_closure(org_unit: DataFrame) -> DataFrame:
    """Every (ancestor, descendant, distance) pair, distance 0 for a unit itself.

    A recursive query expands one level per step. Each unit has one parent,
    so a downward walk can only come back to a unit by going round a cycle to
    its own starting ancestor; stopping there ends every cycle after one lap,
    and the number of steps is the depth of the tree. The unit count stays as
    a second guard.
    """
    memo = _derived(org_unit)
    if "closure" not in memo:
        units = org_unit.select("id", "parent_ou")
        # No path is longer than the number of units (one count of a small table).
        levels = units.count() + 1
        query = _CLOSURE_SQL.replace("{levels}", str(max(levels, 2)))
        memo["closure"] = org_unit.sparkSession.sql(query, units=units)
        memo["closure"] = written(memo["closure"], "closure")
    return memo["closure"]


def org_system(org_unit: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Each unit's system: its ancestor-or-self at depth 1 (the root is depth 0).

    NULL for the root and for units whose chain never reaches a root.
    """
    memo, from_tree = _derived(org_unit), closure is None
    if from_tree and "system" in memo:
        return memo["system"]
    closure = org_closure(org_unit) if from_tree else closure
    roots = org_unit.filter(F.col("parent_ou").isNull()).select(F.col("id").alias("root"))
    depth = (
        closure.join(roots, closure.ancestor == roots.root, "left_semi")
        .select(F.col("descendant").alias("unit"), F.col("distance").alias("depth"))
    )
    systems = depth.filter(F.col("depth") == 1).select(F.col("unit").alias("system_id"))
    links = closure.join(
        systems, closure.ancestor == systems.system_id, "inner"
    ).select(F.col("descendant").alias("id"), "system_id")
    systems_of = written(org_unit.select("id").join(links, "id", "left"), "systems")
    if from_tree:
        memo["system"] = systems_of
    return systems_of


def org_scope(org_unit: DataFrame, names: str, descendants: bool = True) -> DataFrame:
    """Distinct ids of the named units and, optionally, every unit below them.

    No match gives an empty scope, and every extract over it is empty.
    """
    memo = _derived(org_unit)
    key = ("scope", tuple(parse_names(names)), descendants)
    if key in memo:
        return memo[key]
    named = resolve_orgs(org_unit, names).select("id")
    if not descendants:
        out = named.distinct()
    else:
        closure = org_closure(org_unit)
        below = closure.join(named, closure.ancestor == named.id, "left_semi").select(
            F.col("descendant").alias("id")
        )
        out = named.unionByName(below).distinct()
    out = written(out, "scope")
    memo[key] = out
    return out


def scope_key(scope: DataFrame, prefix: str) -> DataFrame:
    """One-row run-state key ``prefix_1,10,2``: distinct ids sorted as text.

    An empty scope gives ``prefix_-1``. A changed scope is a new key, so it
    starts with a full load.
    """
    ids = F.array_sort(F.collect_set(F.col("id").cast("string")))
    joined = F.when(F.size(ids) > 0, F.array_join(ids, ",")).otherwise(F.lit("-1"))
    return scope.agg(F.concat(F.lit(prefix + "_"), joined).alias("scope_key"))


def carried(scope: DataFrame) -> list[str]:
    """Columns of a scope besides the unit id; a selection carries them, one row per id and value."""
    return [name for name in scope.columns if name != "id"]


def in_scope(df: DataFrame, column: str, scope: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is a unit of ``scope``, with what ``scope`` says of the unit."""
    more = carried(scope)
    units = scope.select(F.col("id").alias("__scope_id"), *more)
    return df.join(units, df[column] == units["__scope_id"], "inner" if more else "left_semi").drop("__scope_id")


def branch_names(org_unit: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``(id_col, name_col)`` lookup of unit shortnames."""
    return org_unit.select(F.col("id").alias(id_col), F.col("shortname").alias(name_col))
