-- Heading keys of summary authors.
SELECT id, trim(regexp_replace(regexp_replace(translate(lower(author), 'àáâãäåāăąçćĉċčďđèéêëēĕėęěĝğġģĥħìíîïĩīĭįıĵķĺļľŀłñńņňŉòóôõöøōŏőŕŗřśŝşšţťŧùúûüũūŭůűųŵýÿŷźżž', 'aaaaaaaaacccccddeeeeeeeeegggghhiiiiiiiiijklllllnnnnnooooooooorrrsssstttuuuuuuuuuuwyyyzzz'), '[\p{M}''\[\]]', '', 'g'), '[^\p{L}\p{Nd}&@#+]+', ' ', 'g')) AS author_key FROM bib_summary WHERE author IS NOT NULL
