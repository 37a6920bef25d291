-- Volumes of the joining library with their prefix and suffix as text.
SELECT h.id, h.record, h.owning_lib, h.label, p.name AS prefix, s.name AS suffix, h.deleted, h.create_date, h.edit_date
FROM src_holding h
LEFT JOIN src_entry p ON p.kind = 'prefix' AND p.id = h.prefix
LEFT JOIN src_entry s ON s.kind = 'suffix' AND s.id = h.suffix
WHERE h.kind = 'volume'
