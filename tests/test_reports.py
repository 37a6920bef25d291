"""Reports: approximate figures within their error bounds, text lines, holdings."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from shelfwise.plans import extracts, jobs
from tests import brute
from tests.compare import duck, spark_rows

TIME_TEXT = "(rtrim(rtrim(strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00')"


def _within(got: dict, exact: dict, rel: float = 0.05):
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= rel * value, (key, got[key], value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_borrowers_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = dict(duck(root).execute(
        "SELECT v.record, count(DISTINCT l.usr) FROM loan l JOIN asset_copy c ON c.id = l.target_copy "
        "JOIN volume v ON v.id = c.call_number WHERE l.usr IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in spark_rows(jobs.distinct_borrowers_per_bib_approx(spark, root))}
    _within(got, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_patrons_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = dict(duck(root).execute(
        "SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE), count(DISTINCT usr) "
        "FROM patron_activity GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in jobs.active_patrons_monthly_approx(spark, root).collect()}
    _within(got, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loan_duration_quantiles_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = duck(root).execute(
        "WITH l AS (SELECT DISTINCT * FROM loan WHERE checkin_time >= xact_start) "
        "SELECT c.circ_modifier, (epoch_us(l.checkin_time) - epoch_us(l.xact_start)) / 86400000000.0 "
        "FROM l JOIN asset_copy c ON c.id = l.target_copy"
    ).fetchall()
    frame = pd.DataFrame(rows, columns=["m", "d"])
    got = {r["circ_modifier"]: r for r in jobs.loan_duration_quantiles_approx(spark, root).collect()}
    assert len(got) == frame.m.nunique(dropna=False)
    for key, group in frame.groupby("m", dropna=False):
        key = None if pd.isna(key) else key
        values = sorted(group.d)
        row = got[key]
        assert row["loans"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = next(v for i, v in enumerate(values, 1) if i >= q * len(values))
            assert abs(row[col] - exact) <= 0.05 * abs(exact) + 1e-9, (key, col, row[col], exact)


ITEMS_SQL = """
WITH RECURSIVE closure(ancestor, descendant, distance) AS (
  SELECT id, id, 0 FROM org_unit
  UNION ALL
  SELECT c.ancestor, u.id, c.distance + 1 FROM closure c JOIN org_unit u ON u.parent_ou = c.descendant
  WHERE c.distance < (SELECT count(*) FROM org_unit)
),
scope AS (SELECT DISTINCT descendant AS id FROM closure
          WHERE ancestor IN (SELECT id FROM org_unit WHERE lower(shortname) IN ('lake', 'pines-oak'))),
l AS (SELECT DISTINCT * FROM loan),
st AS (SELECT target_copy, count(*) FILTER (WHERE year(xact_start AT TIME ZONE 'UTC') = 2026) AS ytd,
              count(*) AS total, max(xact_start) AS ls, max(xact_finish) AS lf,
              max(due_date) FILTER (WHERE xact_finish IS NULL) AS od
       FROM l GROUP BY target_copy)
SELECT c.id, c.barcode, v.record, c.location, c.circ_modifier, oc.shortname, oo.shortname,
  trim(regexp_replace(coalesce(v.prefix, '') || ' ' || v.label || ' ' || coalesce(v.suffix, ''), '\\s{{2,}}', ' ')),
  c.location, {create}, c.status, {ls}, {lf}, {od}, coalesce(st.ytd, 0), coalesce(st.total, 0)
FROM asset_copy c JOIN volume v ON v.id = c.call_number
JOIN org_unit oc ON oc.id = c.circ_lib JOIN org_unit oo ON oo.id = v.owning_lib
LEFT JOIN st ON st.target_copy = c.id
WHERE c.deleted = false AND v.deleted = false AND v.owning_lib IN (SELECT id FROM scope)
  AND (c.edit_date > TIMESTAMPTZ '2026-11-19 19:00:00+00' OR v.edit_date > TIMESTAMPTZ '2026-11-19 19:00:00+00')
ORDER BY c.id
""".format(
    create=TIME_TEXT.format(c="c.create_date"), ls=TIME_TEXT.format(c="st.ls"),
    lf=TIME_TEXT.format(c="st.lf"), od=TIME_TEXT.format(c="st.od"),
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_items_extract_and_its_text_lines(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    base = duck(root).execute(ITEMS_SQL).fetchall()
    bib = pd.read_parquet(os.path.join(root, "bib.parquet")).set_index("id")
    fields = pd.read_parquet(os.path.join(root, "bib_field.parquet"))
    fields = fields[(fields.tag == "020") & fields.subfield.isin(["a", "z"])]
    expect = []
    for row in base:
        record = row[2]
        isbn = brute.render(brute.isbns(list(fields[fields.record == record].value)))
        parsed = brute.parse(bib.at[record, "marc"]) if record in bib.index else None
        upc = brute.render(brute.upcs(parsed)) if parsed is not None else None
        expect.append((row[0], row[1], row[2], isbn, upc, *row[3:]))
    got = spark_rows(jobs.items_extract(spark, root))
    assert got == [tuple(brute_norm(v) for v in r) for r in expect]

    lines = {r["line_no"]: r["line"] for r in jobs.tsv_lines(spark, root).collect()}
    assert lines[0] == "\t".join(extracts.ITEMS_COLUMNS)
    assert sorted(lines) == list(range(len(got) + 1))
    for i, row in enumerate(got, 1):
        text = ["" if v is None else str(v).replace("\t", " ").replace("\n", " ").replace("\r", " ") for v in row]
        assert lines[i] == "\t".join(text)


def brute_norm(value):
    return int(value) if isinstance(value, float) and value.is_integer() else value
