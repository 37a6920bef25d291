-- Undeleted patrons of scope updated after since, with status, usage and latest address.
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
sel AS (SELECT * FROM patron WHERE deleted = false AND home_ou IN (SELECT id FROM scope) AND last_update_time > TIMESTAMPTZ '2026-11-19 19:00:00+00')
SELECT p.id AS patronid, (rtrim(rtrim(strftime(p.expire_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00') AS exiration_date, o.shortname AS patron_branch,
  CASE WHEN p.barred THEN 'barred' WHEN p.deleted THEN 'deleted' WHEN p.active THEN 'active' ELSE 'inactive' END AS patron_status,
  coalesce(s.ytd, 0) AS patron_circ_ytd, coalesce(s.ytd, 0) AS patron_prev_year_circ_count,
  coalesce(s.total, 0) AS patron_circ_count, (rtrim(rtrim(strftime(a.last_active AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00') AS patron_last_active,
  (rtrim(rtrim(strftime(s.last_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00') AS patron_last_checkout_date, (rtrim(rtrim(strftime(p.create_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00') AS patron_create_date,
  ad.street1, ad.street2, ad.city, ad.state, ad.post_code AS zip
FROM sel p JOIN org_unit o ON o.id = p.home_ou
LEFT JOIN (SELECT usr, count(*) FILTER (WHERE year(xact_start AT TIME ZONE 'UTC') = 2026) AS ytd, count(*) AS total,
             max(xact_start) AS last_start FROM (SELECT DISTINCT * FROM loan) GROUP BY usr) s ON s.usr = p.id
LEFT JOIN (SELECT usr, max(event_time) AS last_active FROM patron_activity GROUP BY usr) a ON a.usr = p.id
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY usr ORDER BY id DESC) AS rn FROM patron_address) WHERE rn = 1) ad ON ad.usr = p.id
ORDER BY p.id
