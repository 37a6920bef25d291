-- Each distinct loan on a live copy at a known lending unit; patron id only if the patron exists.
WITH l AS (SELECT DISTINCT * FROM loan)
SELECT l.id AS loan_id, c.id AS copy_id, c.barcode, v.record AS bibid, o.shortname AS circ_branch,
  p.id AS patron_id, l.xact_start, l.due_date, l.checkin_time
FROM l JOIN asset_copy c ON c.id = l.target_copy JOIN volume v ON v.id = c.call_number
JOIN org_unit o ON o.id = l.circ_lib LEFT JOIN patron p ON p.id = l.usr
WHERE c.deleted = false AND v.deleted = false
