-- Usage per patron; the exported previous-year figure equals this year's.
WITH l AS (SELECT DISTINCT * FROM loan WHERE usr IS NOT NULL)
SELECT usr,
  count(*) FILTER (WHERE year(xact_start AT TIME ZONE 'UTC') = 2026) AS loans_this_year,
  count(*) FILTER (WHERE year(xact_start AT TIME ZONE 'UTC') = 2026) AS prev_year,
  count(*) AS loans_total,
  max(xact_start) AS last_start
FROM l GROUP BY usr
