-- Each unit's ancestor-or-self at depth 1 below a root; NULL when none.
WITH RECURSIVE closure(ancestor, descendant, distance) AS (
  SELECT id, id, 0 FROM org_unit
  UNION ALL
  SELECT c.ancestor, u.id, c.distance + 1
  FROM closure c JOIN org_unit u ON u.parent_ou = c.descendant
  WHERE c.distance < (SELECT count(*) FROM org_unit)
),
depth AS (
  SELECT c.descendant AS unit, min(c.distance) AS depth
  FROM closure c JOIN org_unit r ON r.id = c.ancestor AND r.parent_ou IS NULL
  GROUP BY c.descendant
),
links AS (
  SELECT c.descendant AS id, c.ancestor AS system_id
  FROM closure c JOIN depth d ON d.unit = c.ancestor AND d.depth = 1
)
SELECT o.id, l.system_id FROM org_unit o LEFT JOIN links l ON l.id = o.id
