"""Ordering: range-sorted output, page previews and distributed row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ordered(df: DataFrame, key: str) -> DataFrame:
    """``df`` range-partitioned and sorted on ``key``: partitions in key order,
    each sorted, so written parts read back in ascending ``key``."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def page(df: DataFrame, key: str, limit: int = 500, offset: int = 0) -> DataFrame:
    """One page of ``df`` in ascending ``key`` order: skip ``offset``, keep ``limit``.

    Each task keeps at most ``offset + limit`` rows, so a preview never sorts
    the whole input in one place.
    """
    return df.orderBy(key).offset(offset).limit(limit)


def number_rows(df: DataFrame, key: str, column: str = "row_no", start: int = 1) -> DataFrame:
    """Add consecutive numbers in ascending ``key`` order without a global window.

    The input is range-sorted and checkpointed (so its partitions are fixed),
    each row takes its position inside its partition, and a table of one
    count per partition - as many rows as partitions - gives the offsets.
    """
    ordered = df.repartitionByRange(key).sortWithinPartitions(key)
    frozen = ordered.checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    tagged = frozen.withColumn("__mono", mono).select(
        "*",
        F.shiftright(F.col("__mono"), _LOCAL_BITS).alias("__part"),
        (F.col("__mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("__local"),
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    numbered = tagged.join(F.broadcast(offsets), "__part", "inner")
    return numbered.withColumn(column, F.col("__off") + F.col("__local") + F.lit(start)).drop(
        "__mono", "__part", "__local", "__off"
    )
