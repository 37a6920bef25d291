-- The icon_format attribute of each bib, NULL when missing.
SELECT id AS bibid, attrs['icon_format'] AS format FROM bib
