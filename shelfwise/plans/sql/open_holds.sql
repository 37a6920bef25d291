-- Holds open at 2026-12-01 00:00 UTC.
SELECT id, hold_type, target, pickup_lib FROM hold
WHERE cancel_time IS NULL AND fulfillment_time IS NULL
  AND (expire_time IS NULL OR expire_time > TIMESTAMPTZ '2026-12-01 00:00:00+00')
