-- First match of barred, deleted, active; else inactive.
SELECT id, CASE WHEN barred THEN 'barred' WHEN deleted THEN 'deleted' WHEN active THEN 'active' ELSE 'inactive' END AS status
FROM patron
