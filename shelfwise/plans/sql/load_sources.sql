-- Rows and distinct first-column values of the twelve source tables.
SELECT 'org_unit' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_keys FROM org_unit
UNION ALL SELECT 'bib', count(*), count(DISTINCT id) FROM bib
UNION ALL SELECT 'bib_field', count(*), count(DISTINCT record) FROM bib_field
UNION ALL SELECT 'bib_summary', count(*), count(DISTINCT id) FROM bib_summary
UNION ALL SELECT 'metarecord', count(*), count(DISTINCT id) FROM metarecord
UNION ALL SELECT 'volume', count(*), count(DISTINCT id) FROM volume
UNION ALL SELECT 'asset_copy', count(*), count(DISTINCT id) FROM asset_copy
UNION ALL SELECT 'patron', count(*), count(DISTINCT id) FROM patron
UNION ALL SELECT 'patron_address', count(*), count(DISTINCT id) FROM patron_address
UNION ALL SELECT 'loan', count(*), count(DISTINCT id) FROM loan
UNION ALL SELECT 'hold', count(*), count(DISTINCT id) FROM hold
UNION ALL SELECT 'patron_activity', count(*), count(DISTINCT id) FROM patron_activity
