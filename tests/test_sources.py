"""Declared schemas: reads fail on missing or mistyped columns; views; reports."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans.views import register_views
from shelfwise.sources import SourceSchemaError, load_tables, read_table, source_report, stage_snapshot
from shelfwise.sources.tables import conform


def test_read_fails_on_missing_column(spark, scratch):
    spark.createDataFrame([(1, 2)], "id bigint, usr bigint").write.parquet(os.path.join(scratch, "patron_activity.parquet"))
    with pytest.raises(SourceSchemaError, match="missing column etype"):
        read_table(spark, scratch, "patron_activity")


def test_read_fails_on_mistyped_column(spark, scratch):
    spark.createDataFrame([(1, "2", "login", None)], "id bigint, usr string, etype string, event_time timestamp").write.parquet(
        os.path.join(scratch, "patron_activity.parquet")
    )
    with pytest.raises(SourceSchemaError, match="column usr is string"):
        read_table(spark, scratch, "patron_activity")


def test_staged_snapshot_reports_rows_and_keys(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    staged = stage_snapshot(load_tables(spark, root, ["loan", "org_unit"]), scratch, ["loan", "org_unit"])
    got = {r["table_name"]: (r["rows"], r["distinct_keys"]) for r in source_report(staged, ["loan", "org_unit"]).collect()}
    loan = spark.read.parquet(os.path.join(root, "loan.parquet"))
    assert got["loan"] == (loan.count(), loan.select("id").distinct().count())
    assert got["org_unit"][0] == got["org_unit"][1]
    assert staged.root == scratch


def test_views_answer_sql(spark, data_dir):
    register_views(spark, os.path.join(data_dir, "sf0.001"), ("hold_demand", "org_system"))
    rows = spark.sql(
        "SELECT s.system_id, sum(d.holds) AS holds FROM hold_demand d JOIN org_system s ON s.system_id = d.system_id "
        "GROUP BY s.system_id"
    ).collect()
    assert rows and all(r["holds"] > 0 for r in rows)


def test_database_types_conform(spark):
    """As a database reports them: attributes as text, whole numbers as decimals."""
    rows = spark.sql(
        """SELECT CAST(7 AS DECIMAL(20, 0)) AS id, 'x' AS marc, TIMESTAMP '2026-01-02 03:04:05' AS create_date,
           TIMESTAMP '2026-01-02 03:04:05' AS edit_date, false AS deleted, '"format"=>"a", "audience"=>NULL' AS attrs"""
    )
    row = conform("bib", rows).first()
    assert (row.id, row.attrs) == (7, {"format": "a", "audience": None})
    with pytest.raises(SourceSchemaError, match="deleted is string"):
        conform("bib", rows.withColumn("deleted", rows.marc))
    with pytest.raises(SourceSchemaError, match="missing column marc"):
        conform("bib", rows.drop("marc"))
