-- ISBNs from 020 fields, else from the summary ISBN array.
WITH cand AS (
  SELECT record AS bibid, regexp_extract(value, '^\s*([^\s():.]*)', 1) AS cand
  FROM bib_field WHERE tag = '020' AND subfield IN ('a', 'z')
),
kept AS (SELECT bibid, cand, trim(regexp_replace(regexp_replace(translate(lower(cand), 'àáâãäåāăąçćĉċčďđèéêëēĕėęěĝğġģĥħìíîïĩīĭįıĵķĺļľŀłñńņňŉòóôõöøōŏőŕŗřśŝşšţťŧùúûüũūŭůűųŵýÿŷźżž', 'aaaaaaaaacccccddeeeeeeeeegggghhiiiiiiiiijklllllnnnnnooooooooorrrsssstttuuuuuuuuuuwyyyzzz'), '[\p{M}''\[\]]', '', 'g'), '[^\p{L}\p{Nd}&@#+]+', ' ', 'g')) AS norm FROM cand WHERE length(cand) <= 13),
primary_isbns AS (
  SELECT bibid, list(norm ORDER BY length(cand) DESC, cand, norm) AS vals FROM kept GROUP BY bibid
),
scand AS (SELECT id AS bibid, regexp_extract(raw, '^\s*([^\s():.]*)', 1) AS cand FROM (SELECT id, unnest(isbn) AS raw FROM bib_summary)),
skept AS (SELECT bibid, cand, trim(regexp_replace(regexp_replace(translate(lower(cand), 'àáâãäåāăąçćĉċčďđèéêëēĕėęěĝğġģĥħìíîïĩīĭįıĵķĺļľŀłñńņňŉòóôõöøōŏőŕŗřśŝşšţťŧùúûüũūŭůűųŵýÿŷźżž', 'aaaaaaaaacccccddeeeeeeeeegggghhiiiiiiiiijklllllnnnnnooooooooorrrsssstttuuuuuuuuuuwyyyzzz'), '[\p{M}''\[\]]', '', 'g'), '[^\p{L}\p{Nd}&@#+]+', ' ', 'g')) AS norm FROM scand WHERE length(cand) <= 13),
summary_isbns AS (SELECT bibid, list(norm ORDER BY length(cand) DESC, cand, norm) AS vals FROM skept WHERE bibid NOT IN (SELECT bibid FROM primary_isbns) GROUP BY bibid),
both_isbns AS (SELECT * FROM primary_isbns UNION ALL SELECT * FROM summary_isbns)
SELECT bibid, vals, '["' || array_to_string(vals, '","') || '"]' AS text FROM both_isbns
