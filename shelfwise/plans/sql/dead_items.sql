-- Live in-scope copies created before the cutoff with no loan after it.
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
),
last AS (SELECT target_copy, max(xact_start) AS last_start FROM loan GROUP BY target_copy)
SELECT c.id AS copy_id, o.shortname AS owning_branch, c.circ_modifier, last.last_start
FROM asset_copy c JOIN volume v ON v.id = c.call_number JOIN org_unit o ON o.id = v.owning_lib
LEFT JOIN last ON last.target_copy = c.id
WHERE c.deleted = false AND v.deleted = false AND v.owning_lib IN (SELECT id FROM scope)
  AND c.create_date < TIMESTAMPTZ '2023-12-01 00:00:00+00'
  AND (last.last_start IS NULL OR last.last_start <= TIMESTAMPTZ '2023-12-01 00:00:00+00')
