-- Manifest of the coast system's first (full) export.
WITH RECURSIVE closure(ancestor, descendant, distance) AS (
  SELECT id, id, 0 FROM org_unit
  UNION ALL
  SELECT c.ancestor, u.id, c.distance + 1
  FROM closure c JOIN org_unit u ON u.parent_ou = c.descendant
  WHERE c.distance < (SELECT count(*) FROM org_unit)
),
scope AS (
  SELECT DISTINCT descendant AS id FROM closure
  WHERE ancestor IN (SELECT id FROM org_unit WHERE lower(shortname) IN ('coast'))
),
lv AS (SELECT * FROM volume WHERE deleted = false AND owning_lib IN (SELECT id FROM scope)),
sel_items AS (
  SELECT c.id, c.circ_lib, v.owning_lib FROM asset_copy c JOIN lv v ON v.id = c.call_number
  WHERE c.deleted = false AND (c.edit_date > TIMESTAMPTZ '1000-01-01 00:00:00+00' OR v.edit_date > TIMESTAMPTZ '1000-01-01 00:00:00+00')
),
sel_circs AS (
  SELECT DISTINCT l.id, l.circ_lib FROM loan l JOIN asset_copy c ON c.id = l.target_copy JOIN lv v ON v.id = c.call_number
  WHERE c.deleted = false AND l.xact_start > TIMESTAMPTZ '1000-01-01 00:00:00+00'
),
sel_patrons AS (
  SELECT id, home_ou FROM patron
  WHERE deleted = false AND home_ou IN (SELECT id FROM scope) AND last_update_time > TIMESTAMPTZ '1000-01-01 00:00:00+00'
),
counts AS (
  SELECT 'bibs' AS entity, (SELECT count(DISTINCT b.id) FROM bib b JOIN lv v ON v.record = b.id
                            WHERE v.edit_date > TIMESTAMPTZ '1000-01-01 00:00:00+00' OR b.edit_date > TIMESTAMPTZ '1000-01-01 00:00:00+00') AS selected,
         (SELECT count(DISTINCT b.id) FROM bib b JOIN lv v ON v.record = b.id
          WHERE v.edit_date > TIMESTAMPTZ '1000-01-01 00:00:00+00' OR b.edit_date > TIMESTAMPTZ '1000-01-01 00:00:00+00') AS rows
  UNION ALL
  SELECT 'items', (SELECT count(*) FROM sel_items),
         (SELECT count(*) FROM sel_items s WHERE s.circ_lib IN (SELECT id FROM org_unit) AND s.owning_lib IN (SELECT id FROM org_unit))
  UNION ALL
  SELECT 'circs', (SELECT count(*) FROM sel_circs), (SELECT count(*) FROM sel_circs s WHERE s.circ_lib IN (SELECT id FROM org_unit))
  UNION ALL
  SELECT 'patrons', (SELECT count(*) FROM sel_patrons), (SELECT count(*) FROM sel_patrons s WHERE s.home_ou IN (SELECT id FROM org_unit))
  UNION ALL
  SELECT 'holds', h.n, h.n FROM (
    SELECT count(*) AS n FROM hold WHERE cancel_time IS NULL AND fulfillment_time IS NULL
      AND (expire_time IS NULL OR expire_time > TIMESTAMPTZ '2026-12-01 00:00:00+00')
      AND request_time > TIMESTAMPTZ '1000-01-01 00:00:00+00' AND pickup_lib IN (SELECT id FROM scope)) h
)
SELECT entity, 'full' AS job_type, TIMESTAMPTZ '1000-01-01 00:00:00+00' AS since, rows, selected - rows AS dropped FROM counts
