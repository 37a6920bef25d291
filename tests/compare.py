"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every Parquet table of ``root`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else round(float(value), digits)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return int(value) if value.is_integer() else round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return norm(value.tolist(), digits)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in row) for row in rel.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = spark_rows(spark_df)
    if ordered:
        if got != expected:
            for i, (a, b) in enumerate(zip(got, expected)):
                if a != b:
                    return f"row {i}: spark {a} vs sql {b}"
            return f"row counts: spark {len(got)} vs sql {len(expected)}"
        return None
    cg, ce = Counter(got), Counter(expected)
    if cg == ce:
        return None
    only_spark = list((cg - ce).elements())[:5]
    only_sql = list((ce - cg).elements())[:5]
    return (
        f"spark {len(got)} rows, sql {len(expected)} rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
