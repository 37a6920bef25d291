-- Loans started after since on live copies owned in scope.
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
SELECT DISTINCT l.id
FROM loan l JOIN asset_copy c ON c.id = l.target_copy JOIN volume v ON v.id = c.call_number
WHERE l.xact_start > TIMESTAMPTZ '2026-11-19 19:00:00+00' AND c.deleted = false AND v.deleted = false
  AND v.owning_lib IN (SELECT id FROM scope)
