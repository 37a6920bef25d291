-- The ten most borrowed bibs this year per system.
WITH RECURSIVE closure_all(ancestor, descendant, distance) AS (
  SELECT id, id, 0 FROM org_unit
  UNION ALL
  SELECT c.ancestor, u.id, c.distance + 1
  FROM closure_all c JOIN org_unit u ON u.parent_ou = c.descendant
  WHERE c.distance < (SELECT count(*) FROM org_unit)
),
depth AS (
  SELECT c.descendant AS unit, min(c.distance) AS depth
  FROM closure_all c JOIN org_unit r ON r.id = c.ancestor AND r.parent_ou IS NULL
  GROUP BY c.descendant
),
sys AS (
  SELECT c.descendant AS id, c.ancestor AS system_id
  FROM closure_all c JOIN depth d ON d.unit = c.ancestor AND d.depth = 1
),
oh AS (
  SELECT h.id, h.hold_type, h.target, s.system_id
  FROM hold h JOIN sys s ON s.id = h.pickup_lib
  WHERE h.cancel_time IS NULL AND h.fulfillment_time IS NULL
    AND (h.expire_time IS NULL OR h.expire_time > TIMESTAMPTZ '2026-12-01 00:00:00+00')
),
counted AS (
  SELECT s.system_id, v.record AS bibid, count(DISTINCT l.id) AS loans
  FROM loan l JOIN asset_copy c ON c.id = l.target_copy JOIN volume v ON v.id = c.call_number
  JOIN sys s ON s.id = l.circ_lib
  WHERE year(l.xact_start AT TIME ZONE 'UTC') = 2026
  GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY loans DESC, bibid) AS rank FROM counted)
SELECT system_id, CAST(rank AS INTEGER) AS rank, bibid, loans FROM ranked WHERE rank <= 10
