-- Latest event per patron.
SELECT usr, max(event_time) AS last_active FROM patron_activity GROUP BY usr
