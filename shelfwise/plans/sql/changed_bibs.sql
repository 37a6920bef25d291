-- Bibs with a live volume owned in scope where bib or volume was edited after since.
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
SELECT DISTINCT b.id
FROM bib b JOIN volume v ON v.record = b.id
WHERE v.deleted = false AND v.owning_lib IN (SELECT id FROM scope)
  AND (v.edit_date > TIMESTAMPTZ '2026-11-19 19:00:00+00' OR b.edit_date > TIMESTAMPTZ '2026-11-19 19:00:00+00')
