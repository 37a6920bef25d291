-- Live copies with bib, both branch names, call number parts, status and shelf.
SELECT c.id, v.record, oc.shortname AS circ_branch, oo.shortname AS owning_branch,
  v.prefix, v.label, v.suffix, c.status, c.location
FROM asset_copy c JOIN volume v ON v.id = c.call_number
JOIN org_unit oc ON oc.id = c.circ_lib JOIN org_unit oo ON oo.id = v.owning_lib
WHERE c.deleted = false AND v.deleted = false
