-- Usage per copy over the whole loan history (replayed rows once).
WITH l AS (SELECT DISTINCT * FROM loan)
SELECT target_copy AS copy_id,
  count(*) FILTER (WHERE year(xact_start AT TIME ZONE 'UTC') = 2026) AS loans_this_year,
  count(*) AS loans_total,
  max(xact_start) AS last_start,
  max(xact_finish) AS last_finish,
  max(due_date) FILTER (WHERE xact_finish IS NULL) AS open_due
FROM l GROUP BY target_copy
