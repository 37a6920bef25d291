"""Write a library database's flattened tables, ready for the export jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import flatten
from shelfwise.sources.tables import SCHEMAS, check_schema, table_path


def flatten_database(t: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Write ``bib``, ``volume``, ``asset_copy`` and ``metarecord`` under ``dest``.

    Returns, per table, the rows written and how many rows refer to something
    that does not exist or cannot be read.
    """
    holding, entry = t["src_holding"], t["src_entry"]
    tables = {
        "bib": flatten.flatten_bibs(t["src_record"]),
        "volume": flatten.flatten_volumes(holding, entry),
        "asset_copy": flatten.flatten_copies(holding, entry),
        "metarecord": flatten.flatten_metarecords(entry),
    }
    report = []
    for name, rows in tables.items():
        faults = rows.filter(flatten.UNRESOLVED) if flatten.UNRESOLVED in rows.columns else flatten.stray_members(entry)
        rows = rows.select(*SCHEMAS[name].names)
        check_schema(name, rows.schema, SCHEMAS[name])
        path = table_path(dest, name)
        rows.write.mode("errorifexists").parquet(path)
        counted = rows.sparkSession.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        report.append(counted.crossJoin(faults.agg(F.count("*").alias("unresolved"))))
    return reduce(DataFrame.unionByName, report)
