-- Loans out at each midnight, counted from the loans themselves.
WITH l AS (SELECT DISTINCT id, circ_lib, xact_start AS s, coalesce(checkin_time, xact_finish) AS e FROM loan),
days AS (
  SELECT unnest(generate_series((SELECT min(s AT TIME ZONE 'UTC')::DATE FROM l)::TIMESTAMP, TIMESTAMP '2026-11-30', INTERVAL 1 DAY))::DATE AS day
)
SELECT l.circ_lib, d.day, count(*) AS loans_out
FROM days d JOIN l ON l.s < timezone('UTC', (d.day + 1)::TIMESTAMP)
  AND coalesce(l.e, TIMESTAMPTZ '9999-01-01 00:00:00+00') >= timezone('UTC', (d.day + 1)::TIMESTAMP)
GROUP BY ALL
