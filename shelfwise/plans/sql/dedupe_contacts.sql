-- One contact per e-mail key; the lowest patron id decides the spelling.
WITH k AS (
  SELECT id, email,
    lower(regexp_replace(
      CASE WHEN regexp_matches(email, '<[^>]*>') THEN regexp_extract(email, '<([^>]*)>', 1) ELSE email END,
      '^\s+|\s+$', '', 'g')) AS contact_key
  FROM patron WHERE email IS NOT NULL
)
SELECT contact_key, arg_min(email, id) AS address, min(id) AS first_patron, count(*) AS patrons
FROM k WHERE contact_key <> '' GROUP BY contact_key
