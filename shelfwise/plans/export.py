"""One scheduled export: five extracts since the watermark, a manifest, state.

Order of work: open all sources, so that every later step reads the files that
were there then (or stage them as one copy, for a live database); report
references that dangle; mine catalogue records edited since the last run; resolve
the scope and its state key; plan the run from state
(``diff`` from the last run minus the overlap, or ``full``); build and write
each extract as tab-separated text under
``prefix/job_type/entity/run_date=YYYY-MM-DD/seq=N`` (a rerun on the same day
takes the next ``seq`` and never overwrites); write the manifest; and only then
append ``as_of`` to the state. A run that fails part-way records nothing, so
its rerun selects exactly the same rows.

Only the scope key, the state row and one count per extract reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.reports import dangling_references
from shelfwise.operators.scope import org_scope, org_system, scope_key
from shelfwise.plans import extracts
from shelfwise.plans.mined import MINED, MinedRecords, quarantined
from shelfwise.plans.state import RunState
from shelfwise.plans.usage import ITEM_USAGE, PATRON_USAGE, LoanUsage
from shelfwise.plans.window import STATE_PREFIX, RunWindow
from shelfwise.session import new_work_dir
from shelfwise.sources import SOURCE_TABLES, sinks, stage_snapshot

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("location", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ExportRequest:
    names: str
    descendants: bool
    as_of: datetime
    forced_full: bool = False
    prefix: str = STATE_PREFIX
    compress: bool = False
    stage_sources: bool = False
    #: Keep loan statistics from run to run; needs the log of loan changes.
    keep_usage: bool = False


def write_extract(df: DataFrame, entity: str, path: str, compress: bool) -> int:
    """Write one extract and return its exact number of data rows.

    The count is taken from the written text itself (lines minus the
    header), so it is what the vendor receives even if a task was retried.
    """
    sinks.write_tsv(df, path, extracts.COLUMNS[entity], extracts.ORDER, compress=compress)
    return sinks.read_tsv_lines(df.sparkSession, path).count() - 1


def prepare_sources(t: Mapping[str, DataFrame], request: ExportRequest, out_root: str) -> dict[str, DataFrame]:
    """The sources as they are now, for all exports of a run, with the mined catalogue fields.

    Writes, beside the exports: counts of dangling references, and the catalogue
    records that could not be parsed. Mined fields are kept from run to run, and
    so are loan statistics if the request says so.
    """
    spark = t["org_unit"].sparkSession
    run_date = request.as_of.strftime("%Y-%m-%d")

    def new_folder(entity: str) -> str:
        folder = sinks.run_dir(out_root, request.prefix, "sources", entity, run_date)
        return f"{folder}/seq={sinks.next_run_seq(spark, folder)}"

    log = t["loan_change"] if request.keep_usage else None
    if request.stage_sources:
        # One consistent copy (a live database changes while a run reads it).
        t = stage_snapshot(t, new_folder("snapshot"))
    # An opened table keeps its list of files, whatever is added later.
    opened = {name: t[name] for name in SOURCE_TABLES}
    dangling = dangling_references(*(opened[n] for n in ("loan", "asset_copy", "volume", "bib", "patron", "patron_address", "hold", "org_unit")))
    dangling.coalesce(1).write.parquet(new_folder("dangling_references"))
    mined = MinedRecords(spark, f"{out_root.rstrip('/')}/{request.prefix}/{MINED}").refresh(opened["bib"])
    quarantined(mined).write.parquet(new_folder("marc_quarantine"))
    opened[MINED] = mined
    if log is not None:
        usage = LoanUsage(spark, f"{out_root.rstrip('/')}/{request.prefix}/usage")
        usage.refresh(opened["loan"], log, request.as_of)
        opened |= {ITEM_USAGE: usage.items(request.as_of), PATRON_USAGE: usage.patrons(request.as_of)}
    return opened


def run_export(
    t: Mapping[str, DataFrame],
    request: ExportRequest,
    state: RunState,
    out_root: str,
    entities: tuple[str, ...] = extracts.ENTITIES,
    after_write: Callable[[str], None] | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Run one export and return its manifest.

    ``scope`` holds the unit ids to cover in place of the units that the request names.
    ``t`` may be what ``prepare_sources`` returned; otherwise that is done first.

    ``after_write`` is called with each entity name once its files are
    written; an exception from it (or from any write) stops the run before the
    watermark moves.
    """
    if MINED not in t:
        t = prepare_sources(t, request, out_root)
    scope = org_scope(t["org_unit"], request.names, request.descendants) if scope is None else scope
    key, w = plan_window(request, state, scope)

    def extract(entity: str) -> tuple[int, DataFrame]:
        picked = extracts.selection(t, entity, w, scope)
        return picked.count(), extracts.ENRICHERS[entity](t, picked, w)

    return write_export(request, state, out_root, key, w, extract, entities, after_write)


def plan_window(request: ExportRequest, state: RunState, scope: DataFrame) -> tuple[str, RunWindow]:
    """The state key of a scope, and the window that its next run covers."""
    key = scope_key(scope, request.prefix).first()["scope_key"]
    job_type, since = state.plan(key, request.as_of, request.forced_full)
    return key, RunWindow(
        names=request.names, descendants=request.descendants, since=since, as_of=request.as_of,
        forced_full=request.forced_full, job_type=job_type,
    )


def write_export(
    request: ExportRequest,
    state: RunState,
    out_root: str,
    key: str,
    w: RunWindow,
    extract: Callable[[str], tuple[int, DataFrame]],
    entities: tuple[str, ...] = extracts.ENTITIES,
    after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Write the extracts of one scope, then the manifest, then the watermark; return the manifest.

    ``extract`` gives the number of selected rows of an entity, and its rows.
    """
    spark = state.spark
    run_date = request.as_of.strftime("%Y-%m-%d")
    rows = []
    for entity in entities:
        folder = sinks.run_dir(out_root, request.prefix, w.job_type, entity, run_date)
        path = f"{folder}/seq={sinks.next_run_seq(spark, folder)}"
        selected, enriched = extract(entity)
        written = write_extract(enriched, entity, path, request.compress)
        rows.append((entity, w.job_type, w.since, written, max(selected - written, 0), path))
        if after_write is not None:
            after_write(entity)
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    folder = sinks.run_dir(out_root, request.prefix, w.job_type, "manifest", run_date)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/seq={sinks.next_run_seq(spark, folder)}")
    state.commit(key, request.as_of)
    return manifest


class SharedExtracts:
    """Extracts of all systems whose runs cover the same window.

    Each is selected and enriched once for all these systems, when the first of
    them asks for it, and stored by system, so that the source tables are not read
    again for every system.
    """

    def __init__(self, t: Mapping[str, DataFrame], w: RunWindow, units: DataFrame):
        self.t, self.w, self.units = t, w, units
        self._made: dict[str, tuple[dict[int, int], DataFrame]] = {}
        self._making = {entity: Lock() for entity in extracts.ENTITIES}

    def of(self, system: int, entity: str) -> tuple[int, DataFrame]:
        """The number of rows selected for a system, and its rows."""
        with self._making[entity]:
            if entity not in self._made:
                self._made[entity] = self._make(entity)
        selected, rows = self._made[entity]
        return selected.get(system, 0), rows.filter(F.col("system_id") == system).drop("system_id")

    def _make(self, entity: str) -> tuple[dict[int, int], DataFrame]:
        picked = extracts.selection(self.t, entity, self.w, self.units)
        selected = {row.system_id: row["count"] for row in picked.groupBy("system_id").count().collect()}
        rows = extracts.rows_by_system(self.t, entity, picked, self.w)
        path = f"{new_work_dir(rows.sparkSession, 'systems')}/{entity}"
        rows.write.partitionBy("system_id").parquet(path)
        return selected, rows.sparkSession.read.schema(rows.schema).parquet(path)


class SystemsFailed(RuntimeError):
    """Some systems' exports failed; ``causes`` maps their ids to the errors."""

    def __init__(self, causes: dict[int, BaseException]):
        super().__init__(f"exports failed for systems {sorted(causes)}")
        self.causes = causes


def system_units(org_unit: DataFrame) -> DataFrame:
    """``(id, system_id)`` of every unit that is in a library system."""
    return org_system(org_unit).filter(F.col("system_id").isNotNull()).distinct()


def system_scopes(org_unit: DataFrame) -> dict[int, DataFrame]:
    """The unit ids of every library system, by system id."""
    units = system_units(org_unit)
    systems = [row.system_id for row in units.select("system_id").distinct().orderBy("system_id").collect()]
    return {system: units.filter(F.col("system_id") == system).select("id") for system in systems}


def export_systems(
    t: Mapping[str, DataFrame],
    request: ExportRequest,
    state: RunState,
    out_root: str,
    after_write: Callable[[int, str], None] | None = None,
    at_once: int = 4,
) -> DataFrame:
    """Export every library system as a scope of its own and return their manifests.

    Each system has its own folder under ``out_root`` and its own watermark. One
    that fails keeps its old watermark and does not stop the others; the errors
    are raised together at the end. ``at_once`` systems run side by side, so that
    the cluster has work while a small one plans its next step. The sources are
    opened, checked and mined once for all of them, and systems whose runs cover the
    same window share the work of each extract.
    """
    t = prepare_sources(t, request, out_root)
    planned = {system: plan_window(request, state, scope) for system, scope in system_scopes(t["org_unit"]).items()}
    together: dict[RunWindow, list[int]] = {}
    for system, (_, w) in planned.items():
        together.setdefault(w, []).append(system)
    units = system_units(t["org_unit"])
    shared = {w: SharedExtracts(t, w, units.filter(F.col("system_id").isin(systems))) for w, systems in together.items()}

    def export(system: int) -> DataFrame:
        key, w = planned[system]
        done = (lambda entity: after_write(system, entity)) if after_write else None
        extract = lambda entity: shared[w].of(system, entity)
        manifest = write_export(request, state, f"{out_root}/system={system}", key, w, extract, after_write=done)
        return manifest.select(F.lit(system).alias("system_id"), "*")

    with ThreadPoolExecutor(at_once) as pool:
        runs = {system: pool.submit(export, system) for system in planned}
    causes = {system: run.exception() for system, run in runs.items() if run.exception()}
    if causes:
        raise SystemsFailed(causes)
    none = t["org_unit"].sparkSession.createDataFrame([], T.StructType([T.StructField("system_id", T.IntegerType()), *MANIFEST_SCHEMA]))
    return reduce(DataFrame.unionByName, [run.result() for run in runs.values()], none)
