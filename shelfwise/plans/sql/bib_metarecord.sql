-- One metarecord per listed bib: the lowest id listing it.
WITH mem AS (SELECT DISTINCT metarecord, bibid FROM (SELECT id AS metarecord, unnest(sources) AS bibid FROM metarecord)),
home AS (SELECT bibid, min(metarecord) AS m0 FROM mem GROUP BY bibid),
rel AS (SELECT DISTINCT h.bibid, o.metarecord FROM home h JOIN mem a ON a.metarecord = h.m0 JOIN mem o ON o.bibid = a.bibid)
SELECT bibid, min(metarecord) AS metarecord FROM mem GROUP BY bibid
