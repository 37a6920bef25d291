-- Copies owned in scope deleted (or on a volume deleted) since the watermark.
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
SELECT c.id, CASE WHEN c.deleted AND c.edit_date > TIMESTAMPTZ '2026-11-19 19:00:00+00' THEN 'copy' ELSE 'volume' END AS reason
FROM asset_copy c JOIN volume v ON v.id = c.call_number
WHERE v.owning_lib IN (SELECT id FROM scope)
  AND ((c.deleted AND c.edit_date > TIMESTAMPTZ '2026-11-19 19:00:00+00')
    OR (v.deleted AND v.edit_date > TIMESTAMPTZ '2026-11-19 19:00:00+00'))
