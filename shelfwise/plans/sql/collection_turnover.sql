-- Loans this year per live copy by owning library and loan type.
WITH lc AS (
  SELECT c.id, v.owning_lib, c.circ_modifier FROM asset_copy c JOIN volume v ON v.id = c.call_number
  WHERE c.deleted = false AND v.deleted = false
),
yl AS (SELECT target_copy, count(DISTINCT id) AS n FROM loan WHERE year(xact_start AT TIME ZONE 'UTC') = 2026 GROUP BY target_copy)
SELECT lc.owning_lib, lc.circ_modifier, count(*) AS copies, CAST(coalesce(sum(yl.n), 0) AS BIGINT) AS loans,
  CAST(coalesce(sum(yl.n), 0) AS DOUBLE) / count(*) AS turnover
FROM lc LEFT JOIN yl ON yl.target_copy = lc.id
GROUP BY lc.owning_lib, lc.circ_modifier
