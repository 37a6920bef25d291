-- Metarecords of the joining library with their distinct member records, ascending.
SELECT m.id, m.master_record,
  coalesce((SELECT list(DISTINCT e.source ORDER BY e.source) FROM src_entry e
            WHERE e.kind = 'member' AND e.metarecord = m.id AND e.source IS NOT NULL), []) AS sources
FROM src_entry m WHERE m.kind = 'metarecord'
