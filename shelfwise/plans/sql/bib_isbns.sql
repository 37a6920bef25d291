-- ISBN candidates per bib from 020 a and z: longest first, then by value.
WITH cand AS (
  SELECT record AS bibid, regexp_extract(value, '^\s*([^\s():.]*)', 1) AS cand
  FROM bib_field WHERE tag = '020' AND subfield IN ('a', 'z')
),
kept AS (SELECT bibid, cand, trim(regexp_replace(regexp_replace(translate(lower(cand), 'àáâãäåāăąçćĉċčďđèéêëēĕėęěĝğġģĥħìíîïĩīĭįıĵķĺļľŀłñńņňŉòóôõöøōŏőŕŗřśŝşšţťŧùúûüũūŭůűųŵýÿŷźżž', 'aaaaaaaaacccccddeeeeeeeeegggghhiiiiiiiiijklllllnnnnnooooooooorrrsssstttuuuuuuuuuuwyyyzzz'), '[\p{M}''\[\]]', '', 'g'), '[^\p{L}\p{Nd}&@#+]+', ' ', 'g')) AS norm FROM cand WHERE length(cand) <= 13),
primary_isbns AS (
  SELECT bibid, list(norm ORDER BY length(cand) DESC, cand, norm) AS vals FROM kept GROUP BY bibid
)
SELECT bibid, vals, '["' || array_to_string(vals, '","') || '"]' AS text FROM primary_isbns
