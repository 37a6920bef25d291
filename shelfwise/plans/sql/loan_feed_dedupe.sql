-- One row per loan id with dangling-reference and impossible-time flags.
SELECT DISTINCT l.id, l.usr, l.target_copy, l.circ_lib, l.xact_start, l.due_date, l.checkin_time,
  l.xact_finish, l.renewal_remaining,
  l.target_copy NOT IN (SELECT id FROM asset_copy) AS dangling_copy,
  (l.usr IS NOT NULL AND l.usr NOT IN (SELECT id FROM patron)) AS dangling_patron,
  coalesce(l.checkin_time < l.xact_start, false) AS bad_checkin
FROM loan l
