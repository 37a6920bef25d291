-- Loans started or changed after since on live copies owned in scope, as export text.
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
log AS (
  SELECT loan, coalesce(list(DISTINCT change ORDER BY change) FILTER (WHERE change IS NOT NULL), []) AS changes
  FROM loan_change WHERE change_time > TIMESTAMPTZ '2026-11-19 19:00:00+00' GROUP BY loan
),
l AS (
  SELECT DISTINCT loan.*, coalesce(log.changes, []) AS changes FROM loan LEFT JOIN log ON log.loan = loan.id
  WHERE xact_start > TIMESTAMPTZ '2026-11-19 19:00:00+00' OR log.loan IS NOT NULL
)
SELECT l.id AS loan_id, c.id AS copyid, c.barcode, v.record AS bibid, (rtrim(rtrim(strftime(l.xact_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00') AS checkout_date,
  o.shortname AS checkout_branch, p.id AS patron_id, (rtrim(rtrim(strftime(l.due_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00') AS due_date, (rtrim(rtrim(strftime(l.checkin_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00') AS checkin_date, l.changes
FROM l JOIN asset_copy c ON c.id = l.target_copy JOIN volume v ON v.id = c.call_number
JOIN org_unit o ON o.id = l.circ_lib LEFT JOIN patron p ON p.id = l.usr
WHERE c.deleted = false AND v.deleted = false AND v.owning_lib IN (SELECT id FROM scope)
ORDER BY l.id
