-- Outcome of the holds of each pickup unit and request month, with the exact lower median wait.
WITH h AS (
  SELECT *, date_trunc('month', request_time AT TIME ZONE 'UTC')::DATE AS month,
    CASE WHEN fulfillment_time IS NOT NULL THEN 'filled' WHEN cancel_time IS NOT NULL THEN 'cancelled'
         WHEN expire_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00' THEN 'expired' ELSE 'still_open' END AS outcome
  FROM hold
),
w AS (
  SELECT pickup_lib, month, epoch_us(fulfillment_time) - epoch_us(request_time) AS wait,
    row_number() OVER (PARTITION BY pickup_lib, month ORDER BY epoch_us(fulfillment_time) - epoch_us(request_time)) AS place,
    count(*) OVER (PARTITION BY pickup_lib, month) AS n
  FROM h WHERE outcome = 'filled'
)
SELECT h.pickup_lib, h.month, any_value(o.shortname) AS branch, count(*) AS holds,
  count(*) FILTER (WHERE outcome = 'filled') AS filled, count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE outcome = 'expired') AS expired, count(*) FILTER (WHERE outcome = 'still_open') AS still_open,
  any_value(m.wait) / 86400000000.0 AS median_wait_days
FROM h LEFT JOIN org_unit o ON o.id = h.pickup_lib
LEFT JOIN w m ON m.pickup_lib = h.pickup_lib AND m.month = h.month AND m.place = (m.n + 1) // 2
GROUP BY h.pickup_lib, h.month
