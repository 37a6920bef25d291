-- The bib each hold is for, following its target by hold type.
WITH cv AS (SELECT c.id AS target, v.record FROM asset_copy c JOIN volume v ON v.id = c.call_number),
vv AS (SELECT v.id AS target, v.record FROM volume v WHERE EXISTS (SELECT 1 FROM asset_copy c WHERE c.call_number = v.id)),
pv AS (SELECT c.part AS target, min(v.record) AS record FROM asset_copy c JOIN volume v ON v.id = c.call_number WHERE c.part IS NOT NULL GROUP BY c.part)
SELECT h.id, h.hold_type,
  CASE WHEN h.hold_type = 'T' THEN h.target WHEN h.hold_type = 'C' THEN cv.record WHEN h.hold_type = 'V' THEN vv.record
       WHEN h.hold_type = 'P' THEN pv.record WHEN h.hold_type = 'M' THEN m.master_record ELSE -1 END AS bibid
FROM hold h
LEFT JOIN cv ON h.hold_type = 'C' AND cv.target = h.target
LEFT JOIN vv ON h.hold_type = 'V' AND vv.target = h.target
LEFT JOIN pv ON h.hold_type = 'P' AND pv.target = h.target
LEFT JOIN metarecord m ON h.hold_type = 'M' AND m.id = h.target
