-- Every ancestor-descendant pair of the unit tree with its smallest distance.
WITH RECURSIVE closure(ancestor, descendant, distance) AS (
  SELECT id, id, 0 FROM org_unit
  UNION ALL
  SELECT c.ancestor, u.id, c.distance + 1
  FROM closure c JOIN org_unit u ON u.parent_ou = c.descendant
  WHERE c.distance < (SELECT count(*) FROM org_unit)
)
SELECT ancestor, descendant, CAST(min(distance) AS INTEGER) AS distance
FROM closure GROUP BY ancestor, descendant
