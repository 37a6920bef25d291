"""SQL table functions: current extract rows for any list of ids.

After ``register_functions(spark, root)``, an analyst can write

    SELECT * FROM items(array(1, 2))
    SELECT * FROM patrons(array(97), TIMESTAMP'2026-12-01')

``bibs``, ``items``, ``circs``, ``patrons`` and ``holds`` take the ids of bibs,
copies, loans, patrons and holds, whatever their scope or change time, and
return the columns of that extract. The optional second argument is the time
that "this year" and "open" refer to; it is now by default.

The functions and the views of the source tables that they read (``library_loan``
and so on) are kept as text, so each call looks at the files anew and sees the rows that are there by
then. Registering reads file footers only. The id list is joined to the tables,
so statistics cover the whole history of just the listed keys.

For lists too long for an array, use ``plans.reexport``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.functions.marc import parse_marc
from shelfwise.functions.text import FOLDED_LETTERS
from shelfwise.operators.catalog import AUTHOR_LENGTH, ISBN_MAX_LENGTH, TITLE_LENGTH
from shelfwise.session import pin_utc
from shelfwise.sources.tables import SCHEMAS, SOURCE_TABLES, check_schema, table_path

#: Each unit's system: the one below the root that it lies in.
_SYSTEMS = """
WITH RECURSIVE below(id, system_id) AS (
  SELECT u.id, u.id FROM library_org_unit u JOIN library_org_unit r ON u.parent_ou = r.id WHERE r.parent_ou IS NULL
  UNION ALL
  SELECT u.id, b.system_id FROM below b JOIN library_org_unit u ON u.parent_ou = b.id
)
SELECT id, system_id FROM below
"""

_WANTED = "wanted AS (SELECT DISTINCT id FROM explode(ids) AS t(id))"


def _heading(text: str) -> str:
    letters, bases = "".join(FOLDED_LETTERS), "".join(FOLDED_LETTERS.values())
    folded = f"translate(lower({text}), '{letters}', '{bases}')"
    return rf"""trim(regexp_replace(regexp_replace({folded}, r"[\p{{M}}'\[\]]", ''), r'[^\p{{L}}\p{{Nd}}&@#+]+', ' '))"""


def _list(values: str) -> str:
    return f"""CASE WHEN size({values}) > 0 THEN concat('["', array_join({values}, '","', ''), '"]') END"""


def _headings(values: str) -> str:
    return f"transform({values}, v -> {_heading('v')})"


def _time(column: str) -> str:
    return f"concat(CAST({column} AS STRING), '+00')"


def _marc(tag: str, code: str) -> str:
    return f"transform(filter(fields, f -> f.tags = '{tag}' AND f.codes = '{code}'), f -> f.values)"


def _years(tag: str) -> str:
    return f"filter(transform({_marc(tag, 'c')}, v -> regexp_replace(v, '[^0-9]', '')), v -> v RLIKE '^[0-9]{{4}}$')"


def _publishers(tag: str) -> str:
    return f"filter(transform({_marc(tag, 'b')}, v -> trim(v)), v -> length(v) > 2)"


def _first_filled(first: str, second: str) -> str:
    return f"CASE WHEN size({first}) > 0 THEN {first} ELSE {second} END"


#: Identifiers of the bibs in ``found`` (bibid); needs the CTE of that name.
_IDENTIFIERS = rf"""
candidates AS (
  SELECT record, regexp_extract(value, r'^\s*([^\s():.]*)', 1) AS isbn FROM library_bib_field
  WHERE tag = '020' AND subfield IN ('a', 'z') AND record IN (SELECT bibid FROM found)
),
isbns AS (
  SELECT record, transform(array_sort(collect_list(struct(-length(isbn) AS shorter, isbn))), x -> {_heading('x.isbn')}) AS isbns
  FROM candidates WHERE length(isbn) <= {ISBN_MAX_LENGTH} GROUP BY record
),
parsed AS (
  SELECT id, parse_marc(marc) AS p FROM library_bib WHERE id IN (SELECT bibid FROM found)
),
marc AS (
  SELECT id, arrays_zip(p.tags, p.codes, p.values) AS fields
  FROM parsed WHERE p.well_formed
)"""

_BIBS = f"""
WITH {_WANTED},
found AS (SELECT b.id AS bibid, b.attrs FROM library_bib b JOIN wanted USING (id)),
{_IDENTIFIERS},
mined AS (
  SELECT id, {_headings(_marc('024', 'a'))} AS upcs, {_first_filled(_years('260'), _years('264'))} AS years,
    {_headings(_first_filled(_publishers('260'), _publishers('264')))} AS publishers
  FROM marc
)
SELECT bibid, {_list('isbns')}, {_list('upcs')}, try_element_at(attrs, 'icon_format'),
  translate(substring(title, 1, {TITLE_LENGTH}), '\t', ''), translate(substring(author, 1, {AUTHOR_LENGTH}), '\t', ''),
  {_list('years')}, {_list('publishers')}
FROM found LEFT JOIN isbns ON isbns.record = bibid LEFT JOIN mined ON mined.id = bibid LEFT JOIN library_bib_summary s ON s.id = bibid
"""

#: Copies in service, with their bib.
_LIVE = "library_asset_copy c JOIN library_volume v ON v.id = c.call_number AND NOT c.deleted AND NOT v.deleted"

_ITEMS = rf"""
WITH {_WANTED},
found AS (
  SELECT c.*, v.record AS bibid, o.shortname AS owner, l.shortname AS branch,
    concat(coalesce(v.prefix, ''), ' ', v.label, ' ', coalesce(v.suffix, '')) AS shelf
  FROM {_LIVE} JOIN wanted w ON w.id = c.id
  JOIN library_org_unit o ON o.id = v.owning_lib JOIN library_org_unit l ON l.id = c.circ_lib
),
{_IDENTIFIERS},
uses AS (
  SELECT target_copy, count(DISTINCT l.id) AS loans, count(DISTINCT l.id) FILTER (WHERE recent) AS this_year,
    max(xact_start) AS started, max(xact_finish) AS finished, max(due_date) FILTER (WHERE xact_finish IS NULL) AS due
  FROM (SELECT l.*, year(xact_start) = year(as_of) AS recent FROM library_loan l JOIN wanted w ON w.id = l.target_copy) l GROUP BY target_copy
)
SELECT found.id, barcode, bibid, {_list('isbns')}, {_list(_headings(_marc('024', 'a')))}, location, circ_modifier, branch, owner,
  trim(regexp_replace(shelf, r'^(?s)(.*?)\s{{2,}}', '$1 ')), location, {_time('create_date')}, status,
  {_time('started')}, {_time('finished')}, {_time('due')}, coalesce(this_year, 0), coalesce(loans, 0)
FROM found LEFT JOIN isbns ON isbns.record = bibid LEFT JOIN marc ON marc.id = bibid LEFT JOIN uses ON uses.target_copy = found.id
"""

_CIRCS = f"""
WITH {_WANTED}
SELECT DISTINCT c.id, c.barcode, v.record, {_time('l.xact_start')}, o.shortname, p.id, {_time('l.due_date')}, {_time('l.checkin_time')}
FROM (SELECT DISTINCT l.* FROM library_loan l JOIN wanted USING (id)) l
JOIN ({_LIVE}) ON c.id = l.target_copy
JOIN library_org_unit o ON o.id = l.circ_lib LEFT JOIN library_patron p ON p.id = l.usr
"""

_PATRONS = f"""
WITH {_WANTED},
uses AS (
  SELECT usr, count(DISTINCT l.id) AS loans, count(DISTINCT l.id) FILTER (WHERE recent) AS this_year, max(xact_start) AS started
  FROM (SELECT l.*, year(xact_start) = year(as_of) AS recent FROM library_loan l JOIN wanted w ON w.id = l.usr) l GROUP BY usr
),
seen AS (SELECT usr, max(event_time) AS at FROM library_patron_activity a JOIN wanted w ON w.id = a.usr GROUP BY usr),
homes AS (
  SELECT usr, max_by(struct(street1, street2, city, state, post_code), a.id) AS home
  FROM library_patron_address a JOIN wanted w ON w.id = a.usr GROUP BY usr
)
SELECT p.id, {_time('p.expire_date')}, o.shortname,
  CASE WHEN barred THEN 'barred' WHEN deleted THEN 'deleted' WHEN active THEN 'active' ELSE 'inactive' END,
  coalesce(this_year, 0), coalesce(this_year, 0), coalesce(loans, 0), {_time('seen.at')}, {_time('started')}, {_time('p.create_date')},
  home.street1, home.street2, home.city, home.state, home.post_code
FROM library_patron p JOIN wanted w ON w.id = p.id JOIN library_org_unit o ON o.id = p.home_ou
LEFT JOIN uses ON uses.usr = p.id LEFT JOIN seen ON seen.usr = p.id LEFT JOIN homes ON homes.usr = p.id
"""

_HOLDS = f"""
WITH {_WANTED},
held AS (SELECT h.id, h.hold_type, h.target, h.pickup_lib FROM library_hold h JOIN wanted w ON w.id = h.id),
placed AS (
  SELECT h.id, h.pickup_lib, CASE hold_type WHEN 'T' THEN target WHEN 'C' THEN cv.record WHEN 'V' THEN nvl2(vc.call_number, vv.record, NULL)
    WHEN 'P' THEN p.record WHEN 'M' THEN m.master_record ELSE -1 END AS bibid
  FROM held h
  LEFT JOIN library_asset_copy c ON hold_type = 'C' AND c.id = target LEFT JOIN library_volume cv ON cv.id = c.call_number
  LEFT JOIN library_volume vv ON hold_type = 'V' AND vv.id = target
  LEFT JOIN (SELECT DISTINCT call_number FROM library_asset_copy) vc ON vc.call_number = vv.id
  LEFT JOIN (
    SELECT c.part, min(v.record) AS record FROM library_asset_copy c JOIN library_volume v ON v.id = c.call_number
    WHERE c.part IN (SELECT target FROM held WHERE hold_type = 'P') GROUP BY c.part
  ) p ON hold_type = 'P' AND p.part = target
  LEFT JOIN library_metarecord m ON hold_type = 'M' AND m.id = target
),
titles AS (SELECT DISTINCT bibid FROM placed),
volumes AS (SELECT v.id, bibid FROM library_volume v JOIN titles ON bibid = v.record),
copies AS (SELECT c.id, c.part, bibid FROM library_asset_copy c JOIN volumes v ON v.id = c.call_number),
members AS (SELECT DISTINCT id AS metarecord, source FROM library_metarecord LATERAL VIEW explode(sources) AS source),
own AS (SELECT bibid, min(metarecord) AS metarecord FROM members JOIN titles ON bibid = source GROUP BY bibid),
targets AS (
  SELECT 'T' AS kind, id AS target, bibid FROM library_bib JOIN titles ON bibid = id
  UNION ALL SELECT 'V', id, bibid FROM volumes
  UNION ALL SELECT 'C', id, bibid FROM copies
  UNION ALL SELECT DISTINCT 'P', part, bibid FROM copies WHERE part IS NOT NULL
  UNION ALL SELECT DISTINCT 'M', other.metarecord, bibid FROM own JOIN members USING (metarecord) JOIN members other ON other.source = members.source
),
demand AS (
  SELECT bibid, system_id, count(DISTINCT h.id) AS holds
  FROM library_hold h JOIN targets t ON t.kind = h.hold_type AND t.target = h.target JOIN library_systems s ON s.id = h.pickup_lib
  WHERE cancel_time IS NULL AND fulfillment_time IS NULL AND (expire_time IS NULL OR expire_time > as_of)
  GROUP BY bibid, system_id
)
SELECT placed.bibid, o.shortname, coalesce(holds, 0), {_time('as_of')}
FROM placed LEFT JOIN library_org_unit o ON o.id = pickup_lib LEFT JOIN library_systems s ON s.id = pickup_lib
LEFT JOIN demand d ON d.bibid = placed.bibid AND d.system_id = s.system_id
"""

#: Result columns and body of each function. Columns not marked as numbers are text.
FUNCTIONS = {
    "bibs": ("id#, isbn, upc, mat_type, title, author, publication_date, publisher", _BIBS),
    "items": (
        "copyid#, barcode, bibid#, isbn, upc, collection_code, mat_type, branch_location, owning_branch, call_number, shelf_location, "
        "create_date, status, last_checkout, last_checkin_date, due_date, ytd_circ_count#, circ_count#", _ITEMS,
    ),
    "circs": ("copyid#, barcode, bibid#, checkout_date, checkout_branch, patron_id#, due_date, checkin_date", _CIRCS),
    "patrons": (
        "patronid#, exiration_date, patron_branch, patron_status, patron_circ_ytd#, patron_prev_year_circ_count#, patron_circ_count#, "
        "patron_last_active, patron_last_checkout_date, patron_create_date, street1, street2, city, state, zip", _PATRONS,
    ),
    "holds": ("bibid#, branch, current_request_count#, report_time", _HOLDS),
}


def register_functions(spark: SparkSession, root: str) -> list[str]:
    """Define the five functions, and views of the source tables under ``root``, in this session."""
    pin_utc(spark)
    spark.udf.register("parse_marc", parse_marc)
    for name in SOURCE_TABLES:
        columns = ", ".join(f.name for f in SCHEMAS[name].fields)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW library_{name} AS SELECT {columns} FROM parquet.`{table_path(root, name)}`")
        check_schema(name, spark.table(f"library_{name}").schema, SCHEMAS[name])
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW library_systems AS {_SYSTEMS}")
    for name, (columns, body) in FUNCTIONS.items():
        typed = ", ".join(f"{c.rstrip('#')} {'BIGINT' if c.endswith('#') else 'STRING'}" for c in columns.split(", "))
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ids ARRAY<BIGINT>, as_of TIMESTAMP DEFAULT current_timestamp()) "
            f"RETURNS TABLE ({typed}) RETURN {body}"
        )
    return list(FUNCTIONS)
