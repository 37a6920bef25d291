"""Delimited-text sinks for the vendor extracts.

A line is every value as text (integers in decimal), NULL as an empty field,
joined by tabs. Tab, carriage return and line feed inside a value become one
space each so a value can never break a line or shift a column; nothing is
quoted or trimmed, and text is UTF-8. The header is one line, written first
even when there are no rows.

Spark writes a folder of part files. Rows are range-partitioned on the
ordering key and the header sorts before every row, so the parts, read in name
order, are the header followed by the rows in ascending key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import fs


def _field(col: Column) -> Column:
    return F.regexp_replace(col.cast("string"), "[\t\r\n]", " ")


def tsv_line(columns: Sequence[str]) -> Column:
    """One tab-separated line of the named columns (NULL gives an empty field)."""
    return F.array_join(F.array(*[_field(F.col(c)) for c in columns]), "\t", "")


def header_line(columns: Sequence[str]) -> str:
    return "\t".join(columns)


def tsv_rows(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """``(__pos, line)``: the header with ``__pos`` NULL, then one line per row
    keyed by ``order``. Sorting by ``__pos`` with NULLs first gives file order."""
    spark = df.sparkSession
    header = spark.range(1).select(F.lit(None).cast("bigint").alias("__pos"), F.lit(header_line(columns)).alias("line"))
    body = df.select(F.col(order).cast("bigint").alias("__pos"), tsv_line(columns).alias("line"))
    return header.unionByName(body)


def write_lines(rows: DataFrame, path: str, compress: bool = False, files: int | None = None) -> None:
    """Write ``(__pos, line)`` rows as UTF-8 text in ``__pos`` order (header
    first); never overwrites.

    The sort is a range shuffle: each task sorts one key range into one part
    file, and the files' names follow the order. ``files`` asks for at most so
    many files, for a receiver that wants few of them; by default Spark
    chooses their number by size.
    """
    order = F.col("__pos").asc_nulls_first()
    ranged = rows.repartitionByRange(files, order).sortWithinPartitions(order) if files else rows.orderBy(order)
    writer = ranged.select("line").write.mode("errorifexists")
    if compress:
        writer = writer.option("compression", "gzip")
    writer.text(path)


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order: str,
    compress: bool = False,
    files: int | None = None,
) -> None:
    """Write the header and one line per row of ``df``, ascending by ``order``."""
    write_lines(tsv_rows(df, columns, order), path, compress, files)


def next_run_seq(spark: SparkSession, run_dir: str) -> int:
    """The first unused ``seq=N`` under a run-date folder (1 when none exist)."""
    taken = []
    for name in fs.list_names(spark, run_dir):
        if name.startswith("seq="):
            try:
                taken.append(int(name[4:]))
            except ValueError:
                continue
    return max(taken, default=0) + 1


def run_dir(root: str, prefix: str, job_type: str, entity: str, run_date: str) -> str:
    """Folder of one entity's output on one run date: ``prefix/job_type/entity/run_date=``."""
    return f"{root.rstrip('/')}/{prefix}/{job_type}/{entity}/run_date={run_date}"


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written extract, in file order (for checks and previews)."""
    return spark.read.text(path)
