-- The whole address row with the highest id per patron.
SELECT usr, id, street1, street2, city, state, post_code
FROM (SELECT *, row_number() OVER (PARTITION BY usr ORDER BY id DESC) AS rn FROM patron_address)
WHERE rn = 1
