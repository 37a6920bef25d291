-- Holds picked up in scope that closed between the watermark and the run time.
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
w AS (
  SELECT id, least(fulfillment_time, cancel_time, expire_time) AS closed_time, fulfillment_time, cancel_time
  FROM hold WHERE pickup_lib IN (SELECT id FROM scope)
)
SELECT id, closed_time,
  CASE WHEN closed_time = fulfillment_time THEN 'fulfilled' WHEN closed_time = cancel_time THEN 'cancelled' ELSE 'expired' END AS reason
FROM w WHERE closed_time > TIMESTAMPTZ '2026-11-19 19:00:00+00' AND closed_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
