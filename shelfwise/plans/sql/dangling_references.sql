-- References with no target, by kind.
SELECT 'loan_copy' AS kind, count(DISTINCT id) AS rows FROM loan WHERE target_copy NOT IN (SELECT id FROM asset_copy)
UNION ALL SELECT 'loan_patron', count(DISTINCT id) FROM loan WHERE usr IS NOT NULL AND usr NOT IN (SELECT id FROM patron)
UNION ALL SELECT 'copy_volume', count(*) FROM asset_copy WHERE call_number NOT IN (SELECT id FROM volume)
UNION ALL SELECT 'volume_bib', count(*) FROM volume WHERE record NOT IN (SELECT id FROM bib)
UNION ALL SELECT 'address_patron', count(*) FROM patron_address WHERE usr NOT IN (SELECT id FROM patron)
UNION ALL SELECT 'hold_title', count(*) FROM hold WHERE hold_type = 'T' AND target NOT IN (SELECT id FROM bib)
UNION ALL SELECT 'org_parent', count(*) FROM org_unit WHERE parent_ou IS NOT NULL AND parent_ou NOT IN (SELECT id FROM org_unit)
