-- Undeleted patrons of scope updated after since.
WITH RECURSIVE closure(ancestor, descendant, distance) AS (
  SELECT id, id, 0 FROM org_unit
  UNION ALL
  SELECT c.ancestor, u.id, c.distance + 1
  FROM closure c JOIN org_unit u ON u.parent_ou = c.descendant
  WHERE c.distance < (SELECT count(*) FROM org_unit)
),
scope AS (
  SELECT DISTINCT descendant AS id FROM closure
  WHERE ancestor IN (SELECT id FROM org_unit WHERE lower(shortname) IN ('lake', 'pines-oak'))
)
SELECT id FROM patron
WHERE deleted = false AND home_ou IN (SELECT id FROM scope)
  AND last_update_time > TIMESTAMPTZ '2026-11-19 19:00:00+00'
