-- Loans still out past their due date at 2026-12-01 00:00 UTC, with whole days overdue.
SELECT DISTINCT id AS loan_id, usr, target_copy, circ_lib, due_date,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(due_date)) / 86400000000.0) AS INTEGER) AS days_overdue
FROM loan
WHERE checkin_time IS NULL AND xact_finish IS NULL AND due_date < TIMESTAMPTZ '2026-12-01 00:00:00+00'
