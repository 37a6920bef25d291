"""Arrow plumbing shared by the text operators.

Every operator that needs Python adds columns to a DataFrame through
``add_columns``: Spark decides the partitions, and each task sees its rows in
slices of bounded size, so one run of very long texts does not fill a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwise.session import checkpoint_root

#: Bytes of text that a Python worker handles at once (one row at least).
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, columns: list[str], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the named text columns hold about ``limit`` bytes per slice."""
    if not batch.num_rows:
        return
    sizes = np.zeros(batch.num_rows, np.int64)
    for name in columns:
        column = batch.column(name)
        if pa.types.is_list(column.type):
            lengths = pc.multiply(pc.list_value_length(column), 8)
        else:
            lengths = pc.binary_length(column)
        lengths = pc.fill_null(lengths, 0)
        sizes += lengths.to_numpy(zero_copy_only=False)
    shares = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.diff(shares, prepend=shares[0] - 1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def add_columns(
    df: DataFrame,
    texts: list[str],
    schema: str,
    compute: Callable[..., list],
    drop: list[str] | None = None,
) -> DataFrame:
    """Append the columns of ``schema``, computed from lists of texts.

    ``compute`` gets one list of strings (or None) per column in ``texts`` and
    returns one list or array per new column. Columns in ``drop`` do not
    return to the JVM. All other columns pass through as they are.
    """
    fields = StructType.fromDDL(schema).fields
    kept = [f for f in df.schema.fields if f.name not in (drop or [])]
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = [f.name for f in kept]
    new_names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, texts):
                found = compute(*(part.column(c).to_pylist() for c in texts))
                arrays = [part.column(c) for c in names]
                arrays += [pa.array(v, type=t) for v, t in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=names + new_names)

    return df.mapInArrow(run, StructType(kept + fields))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first variant of it that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def pinned(df: DataFrame) -> DataFrame:
    """Compute once into the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def read_documents(spark, root: str) -> DataFrame:
    """Ids and whole texts; extra columns stay in the file."""
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def text_key(text) -> F.Column:
    """128 bits that stand for a text where comparing whole texts costs a shuffle of them."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.reverse(text), F.length(text)).alias("b"))
