"""Export supplied lists of ids again, whatever their scope or change time.

The lists are tables, so they may be of any length. For short lists in SQL, see
``plans.functions``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.changes import live_copies
from shelfwise.plans import extracts
from shelfwise.plans.window import BEGINNING_OF_TIME, RunWindow
from shelfwise.sources.sinks import tsv_line


def rows_by_id(t: Mapping[str, DataFrame], entity: str, ids: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of one extract for the ids in ``ids(id)``, with the id as ``__order``.

    Repeated ids give one row and absent ones none. Items and circulation need a
    live copy; deleted bibs and patrons and closed holds are exported.
    """
    w = RunWindow(names="", descendants=False, since=BEGINNING_OF_TIME, as_of=as_of, job_type="full")
    ids = extracts.pin(ids.select(F.col("id").cast("long").alias("id")).distinct())
    if entity == "items":
        ids = extracts.pin(extracts.restrict(live_copies(t["asset_copy"], t["volume"]), "id", ids).select("id"))
    elif entity == "circs":
        copies = live_copies(t["asset_copy"], t["volume"], copy_columns=("barcode",))
        copies = copies.select(F.col("id").alias("copy_id"), "barcode", F.col("record").alias("bibid"))
        loans = extracts.restrict(t["loan"], "id", ids).dropDuplicates(["id"])
        ids = extracts.pin(loans.join(copies, F.col("target_copy") == F.col("copy_id")))
    return extracts.ENRICHERS[entity](t, ids, w)


def reexport(t: Mapping[str, DataFrame], lists: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """entity, id and the vendor's text line for every listed id; ``lists`` maps entities to tables of ids."""
    parts = [
        rows_by_id(t, entity, ids, as_of).select(
            F.lit(entity).alias("entity"), F.col(extracts.ORDER).alias("id"), tsv_line(extracts.COLUMNS[entity]).alias("line")
        )
        for entity, ids in lists.items()
    ]
    return reduce(DataFrame.unionByName, parts)
