-- Open holds of one type per bib and system at 2026-12-01 00:00 UTC.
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
oh AS (
  SELECT h.id, h.hold_type, h.target, s.system_id
  FROM hold h JOIN sys s ON s.id = h.pickup_lib
  WHERE h.cancel_time IS NULL AND h.fulfillment_time IS NULL
    AND (h.expire_time IS NULL OR h.expire_time > TIMESTAMPTZ '2026-12-01 00:00:00+00')
),
mem AS (SELECT DISTINCT metarecord, bibid FROM (SELECT id AS metarecord, unnest(sources) AS bibid FROM metarecord)),
home AS (SELECT bibid, min(metarecord) AS m0 FROM mem GROUP BY bibid),
rel AS (SELECT DISTINCT h.bibid, o.metarecord FROM home h JOIN mem a ON a.metarecord = h.m0 JOIN mem o ON o.bibid = a.bibid),
dm AS (SELECT r.bibid, oh.system_id, oh.id FROM oh JOIN rel r ON r.metarecord = oh.target WHERE oh.hold_type = 'M'),
dp AS (SELECT pr.bibid, oh.system_id, oh.id FROM oh JOIN (SELECT DISTINCT c.part, v.record AS bibid FROM asset_copy c JOIN volume v ON v.id = c.call_number WHERE c.part IS NOT NULL) pr ON pr.part = oh.target WHERE oh.hold_type = 'P'),
dv AS (SELECT v.record AS bibid, oh.system_id, oh.id FROM oh JOIN volume v ON v.id = oh.target WHERE oh.hold_type = 'V'),
dt AS (SELECT b.id AS bibid, oh.system_id, oh.id FROM oh JOIN bib b ON b.id = oh.target WHERE oh.hold_type = 'T'),
dc AS (SELECT v.record AS bibid, oh.system_id, oh.id FROM oh JOIN asset_copy c ON c.id = oh.target JOIN volume v ON v.id = c.call_number WHERE oh.hold_type = 'C'),
demand AS (
  SELECT bibid, system_id, CAST(count(DISTINCT id) AS BIGINT) AS holds
  FROM (SELECT * FROM dm UNION ALL SELECT * FROM dp UNION ALL SELECT * FROM dv UNION ALL SELECT * FROM dt UNION ALL SELECT * FROM dc)
  GROUP BY bibid, system_id
)
SELECT bibid, system_id, CAST(count(DISTINCT id) AS BIGINT) AS holds FROM dc GROUP BY bibid, system_id
