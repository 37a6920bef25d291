-- Every bib with its summary title, author, ISBN array and format.
SELECT b.id, s.title, s.author, s.isbn AS summary_isbn, b.attrs['icon_format'] AS format
FROM bib b LEFT JOIN bib_summary s ON s.id = b.id
