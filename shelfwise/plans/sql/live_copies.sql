-- Copies in service: copy and volume both undeleted.
SELECT c.id, c.call_number, v.record, v.owning_lib, c.circ_lib
FROM asset_copy c JOIN volume v ON v.id = c.call_number
WHERE c.deleted = false AND v.deleted = false
