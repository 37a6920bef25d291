-- Copies of the joining library with location and status as text and their lowest part.
SELECT h.id, h.barcode, h.call_number, h.circ_lib, l.name AS location, s.name AS status, h.circ_modifier,
  (SELECT min(p.part) FROM src_entry p WHERE p.kind = 'part' AND p.target_copy = h.id) AS part,
  h.deleted, h.create_date, h.edit_date
FROM src_holding h
LEFT JOIN src_entry l ON l.kind = 'location' AND l.id = h.location
LEFT JOIN src_entry s ON s.kind = 'status' AND s.id = h.status
WHERE h.kind = 'copy'
