"""Run state: one append-only table of ``(key, last_run)`` rows.

Each scope has its own key (``operators.scope.scope_key``). A run reads the
latest ``last_run`` of its key and re-reads a 5-hour overlap before it; it
appends ``as_of`` only after every output of the run is written, so a run that
fails part-way leaves the watermark where it was and its rerun selects the
same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.changes import FORCED_FULL_LOAN_YEARS
from shelfwise.plans.window import BEGINNING_OF_TIME, OVERLAP
from shelfwise.sources import fs
from shelfwise.functions.times import ts_lit

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

HISTORY_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType(), False), T.StructField("last_run", T.TimestampType(), False)]
)

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("scope_key", T.StringType()),
        T.StructField("forced_full", T.BooleanType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("loan_since", T.TimestampType()),
    ]
)


def plan_runs(history: DataFrame, requests: DataFrame, as_of: datetime) -> DataFrame:
    """Job type and lower bounds for each request ``(scope_key, forced_full)``.

    A key with state and no force is a ``diff`` from its latest run minus the
    overlap; a forced run or an unseen key is ``full`` from the beginning of
    time. Loans of a forced full load go back three years from ``as_of``.
    """
    latest = history.groupBy(F.col("key").alias("scope_key")).agg(F.max("last_run").alias("__last"))
    joined = requests.join(latest, "scope_key", "left")
    diff = F.col("__last").isNotNull() & ~F.col("forced_full")
    since = F.when(diff, F.col("__last") - F.expr("INTERVAL 5 HOURS")).otherwise(ts_lit(BEGINNING_OF_TIME))
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {FORCED_FULL_LOAN_YEARS} YEARS")
    return joined.select(
        "scope_key",
        "forced_full",
        F.when(diff, F.lit("diff")).otherwise(F.lit("full")).alias("job_type"),
        since.alias("since"),
        F.when(F.col("forced_full"), cutoff).otherwise(since).alias("loan_since"),
    )


@dataclass
class RunState:
    """The state table at ``path`` (a folder of Parquet files, append only)."""

    spark: SparkSession
    path: str
    # Exports may run side by side, but Spark appends to a folder one job at a time.
    _appending: Lock = field(default_factory=Lock, repr=False)

    def history(self) -> DataFrame:
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path)

    def plan(self, key: str, as_of: datetime, forced_full: bool = False) -> tuple[str, datetime]:
        """``(job_type, since)`` for one key: one aggregate row reaches the driver."""
        row = (
            self.history()
            .filter(F.col("key") == key)
            .agg(F.unix_micros(F.max("last_run")).alias("last"))
            .first()
        )
        last = row["last"] if row else None
        if forced_full or last is None:
            return "full", BEGINNING_OF_TIME
        # A number, because a collected timestamp is shown in the driver's own time zone.
        return "diff", EPOCH + timedelta(microseconds=last) - OVERLAP

    def commit(self, key: str, as_of: datetime) -> None:
        """Append ``(key, as_of)``; call only after every write of the run succeeded."""
        row = self.spark.createDataFrame([(key, as_of)], HISTORY_SCHEMA)
        with self._appending:
            row.coalesce(1).write.mode("append").parquet(self.path)
