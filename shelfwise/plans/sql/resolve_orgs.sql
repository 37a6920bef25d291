-- Units whose lower-cased shortname is an item of 'LAKE, pines-oak , Hills North,nowhere'
-- after the list is lower-cased and stripped of all whitespace.
SELECT id, shortname
FROM org_unit
WHERE lower(shortname) IN ('lake', 'pines-oak', 'hillsnorth', 'nowhere')
