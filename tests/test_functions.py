"""Table functions by id list, against the extracts' own rows; current rows; long lists."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import extracts, schedule
from shelfwise.plans.functions import register_functions
from shelfwise.plans.reexport import reexport, rows_by_id
from shelfwise.sources import Tables

KEYS = {"bibs": "bib", "items": "asset_copy", "circs": "loan", "patrons": "patron", "holds": "hold"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("entity", KEYS)
def test_functions_return_the_extracts_columns(spark, data_dir, folder, entity):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    register_functions(spark, root)
    ids = [r.id for r in t[KEYS[entity]].where("id % 29 = 0 OR id < 20").select("id").distinct().limit(2000).collect()] + [1, 1, -5]
    listed = spark.createDataFrame([(i,) for i in ids], "id long")
    expected = rows_by_id(t, entity, listed, schedule.RUN_TIME).drop(extracts.ORDER)
    found = spark.sql(f"SELECT * FROM {entity}(array({','.join(map(str, ids))}), TIMESTAMP'2026-12-01 00:00:00')")
    assert tuple(found.columns) == extracts.COLUMNS[entity]
    assert found.schema.simpleString() == expected.schema.simpleString()
    found, expected = Counter(map(tuple, found.collect())), Counter(map(tuple, expected.collect()))
    assert found and found == expected


def test_calls_see_rows_added_since(spark, data_dir, scratch):
    source = Tables(spark, os.path.join(data_dir, "sf0.001"))
    for name in source:
        if not name.startswith(("src_", "loan_")):
            source[name].write.parquet(f"{scratch}/{name}.parquet")
    register_functions(spark, scratch)
    count = lambda: spark.sql("SELECT * FROM patrons(array(-7))").count()
    assert count() == 0
    source["patron"].limit(1).withColumn("id", F.lit(-7).cast("long")).write.mode("append").parquet(f"{scratch}/patron.parquet")
    assert count() == 1


def test_lists_of_any_length(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    lists = {entity: t[name].select("id").union(t[name].select("id")) for entity, name in KEYS.items()}
    found = reexport(t, lists, schedule.RUN_TIME)
    assert found.count() == found.select("entity", "id").distinct().count()
    assert {r.entity: r["count"] for r in found.groupBy("entity").count().collect()}["bibs"] == t["bib"].count()
