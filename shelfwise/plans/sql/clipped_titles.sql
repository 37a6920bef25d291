-- Titles cut to 100 and authors to 50 characters, then tabs deleted.
SELECT id, replace(substring(title, 1, 100), chr(9), '') AS title,
       replace(substring(author, 1, 50), chr(9), '') AS author
FROM bib_summary
