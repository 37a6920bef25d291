"""Continuous versions of the loan export and two running aggregates.

Sources are folders of Parquet files that grow as new rows arrive, read with
the declared schemas. Every query keeps its progress in a checkpoint folder, so
a stop and restart resumes where it left off. Replayed loan rows (same id)
are removed by streaming de-duplication on the loan id; no watermark is used,
because late rows must be emitted however late they arrive, so the state
holds one entry per selected loan id and lives in the RocksDB state store,
spread over the shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.times import render_timestamp, ts_lit
from shelfwise.operators.changes import scope_copies
from shelfwise.operators.scope import branch_names
from shelfwise.plans.snapshot import SnapshotTable
from shelfwise.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

FEED_COLUMNS = (
    "loan_id", "copyid", "barcode", "bibid", "checkout_date", "checkout_branch", "patron_id",
    "due_date", "checkin_date",
)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def computed_once(apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Keep a micro-batch while ``apply`` uses it, so stateful steps run once per batch."""

    @wraps(apply)
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def read_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one source table's arriving files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def new_loan_feed(loans: DataFrame, t: Mapping[str, DataFrame], scope: DataFrame, since) -> DataFrame:
    """Streaming rows of loans started after ``since`` on live copies owned in
    scope, each loan id once, with the circulation extract's columns."""
    recent = loans.filter(F.col("xact_start") > ts_lit(since))
    copies = scope_copies(t["asset_copy"], t["volume"], scope)
    selected = recent.join(copies, recent.target_copy == copies.copy_id, "inner").dropDuplicates(["id"])
    patrons = t["patron"].select(F.col("id").alias("__patron"))
    out = selected.join(branch_names(t["org_unit"], "circ_lib", "checkout_branch"), "circ_lib", "inner").join(
        patrons, F.col("usr") == F.col("__patron"), "left"
    )
    return out.select(
        F.col("id").alias("loan_id"),
        F.col("copy_id").alias("copyid"),
        "barcode",
        "bibid",
        render_timestamp(F.col("xact_start")).alias("checkout_date"),
        "checkout_branch",
        F.col("__patron").alias("patron_id"),
        render_timestamp(F.col("due_date")).alias("due_date"),
        render_timestamp(F.col("checkin_time")).alias("checkin_date"),
    )


def start_loan_feed(
    spark: SparkSession,
    source: str,
    t: Mapping[str, DataFrame],
    scope: DataFrame,
    since,
    output: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append each micro-batch of new loans to ``output`` (Parquet file sink).

    The file sink and the checkpoint together give exactly-once output: a
    restarted query neither loses nor repeats a loan. ``availableNow`` runs
    until the files present at start are processed, then stops.
    """
    use_rocksdb_state(spark)
    feed = new_loan_feed(read_stream(spark, "loan", source), t, scope, since)
    return (
        feed.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def daily_loan_counts(loans: DataFrame) -> DataFrame:
    """Streaming distinct loans per lending unit and UTC day (late rows included)."""
    day = F.to_date(F.col("xact_start"))
    return (
        loans.dropDuplicates(["id"])
        .groupBy("circ_lib", day.alias("loan_day"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def start_daily_loans(spark: SparkSession, source: str, table: str, checkpoint: str) -> StreamingQuery:
    """Maintain ``(circ_lib, loan_day, loans)`` in a snapshot table.

    Each micro-batch carries the new totals of the days it touched (update
    mode); they replace those rows, so re-running a batch after a failure
    writes the same content.
    """
    use_rocksdb_state(spark)
    counts = daily_loan_counts(read_stream(spark, "loan", source))
    store = SnapshotTable(spark, table)

    @computed_once
    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.exists():
            store.merge(batch, ["circ_lib", "loan_day"])
        else:
            store.write_version(batch)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_last_seen(spark: SparkSession, source: str, table: str, checkpoint: str) -> StreamingQuery:
    """Maintain ``(usr, last_active)`` from the activity stream.

    Each micro-batch is reduced to one latest time per patron and merged with
    the table by taking the later time, so late and replayed events change
    nothing and a re-run batch is harmless. The table itself is the state.
    """
    events = read_stream(spark, "patron_activity", source)
    store = SnapshotTable(spark, table)

    @computed_once
    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("usr").agg(F.max("event_time").alias("last_active"))
        if store.exists():
            merged = (
                store.read().unionByName(latest).groupBy("usr").agg(F.max("last_active").alias("last_active"))
            )
            store.write_version(merged)
        else:
            store.write_version(latest)

    return (
        events.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
