-- Loans between systems per year, from each side.
WITH RECURSIVE closure_all(ancestor, descendant, distance) AS (
  SELECT id, id, 0 FROM org_unit
  UNION ALL
  SELECT c.ancestor, u.id, c.distance + 1
  FROM closure_all c JOIN org_unit u ON u.parent_ou = c.descendant
  WHERE c.distance < (SELECT count(*) FROM org_unit)
),
depth AS (
  SELECT c.descendant AS unit, min(c.distance) AS depth
  FROM closure_all c JOIN org_unit r ON r.id = c.ancestor AND r.parent_ou IS NULL
  GROUP BY c.descendant
),
sys AS (
  SELECT c.descendant AS id, c.ancestor AS system_id
  FROM closure_all c JOIN depth d ON d.unit = c.ancestor AND d.depth = 1
),
lent AS (
  SELECT year(l.xact_start AT TIME ZONE 'UTC') AS year, o.system_id AS lender, b.system_id AS borrower, count(DISTINCT l.id) AS n
  FROM loan l JOIN asset_copy c ON c.id = l.target_copy JOIN volume v ON v.id = c.call_number
  JOIN sys o ON o.id = v.owning_lib JOIN sys b ON b.id = l.circ_lib
  WHERE o.system_id <> b.system_id
  GROUP BY 1, 2, 3
)
SELECT CAST(coalesce(a.year, b.year) AS INTEGER) AS year, coalesce(a.lender, b.borrower) AS system_id, coalesce(a.borrower, b.lender) AS partner_id,
  coalesce(a.n, 0) AS lent, coalesce(b.n, 0) AS borrowed, coalesce(a.n, 0) - coalesce(b.n, 0) AS balance
FROM lent a FULL JOIN lent b ON a.year = b.year AND a.lender = b.borrower AND a.borrower = b.lender
