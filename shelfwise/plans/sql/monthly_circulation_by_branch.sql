-- Loans and distinct borrowers per lending unit and UTC calendar month.
SELECT l.circ_lib, CAST(date_trunc('month', l.xact_start AT TIME ZONE 'UTC') AS DATE) AS month, o.shortname AS branch,
  count(DISTINCT l.id) AS loans, count(DISTINCT l.usr) AS patrons
FROM loan l LEFT JOIN org_unit o ON o.id = l.circ_lib
GROUP BY 1, 2, 3
