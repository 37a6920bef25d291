"""Declared schemas of the source tables and validated reads.

Types are never inferred: every table is read with the schema below, and a
file that lacks a declared column, or stores one with another type, fails the
read before any rows are produced. ``stage_snapshot`` copies a set of tables to
one folder so that every extract of a run reads the same data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.attributes import attribute_map

L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "org_unit": _schema(
        ("id", I), ("parent_ou", I), ("ou_type", I), ("shortname", S), ("name", S)
    ),
    "bib": _schema(
        ("id", L), ("marc", S), ("create_date", TS), ("edit_date", TS), ("deleted", B),
        ("attrs", T.MapType(S, S)),
    ),
    "bib_field": _schema(("record", L), ("tag", S), ("subfield", S), ("value", S)),
    "bib_summary": _schema(("id", L), ("title", S), ("author", S), ("isbn", T.ArrayType(S))),
    "metarecord": _schema(("id", L), ("master_record", L), ("sources", T.ArrayType(L))),
    "volume": _schema(
        ("id", L), ("record", L), ("owning_lib", I), ("label", S), ("prefix", S), ("suffix", S),
        ("deleted", B), ("create_date", TS), ("edit_date", TS),
    ),
    "asset_copy": _schema(
        ("id", L), ("barcode", S), ("call_number", L), ("circ_lib", I), ("location", S),
        ("status", S), ("circ_modifier", S), ("part", L), ("deleted", B),
        ("create_date", TS), ("edit_date", TS),
    ),
    "patron": _schema(
        ("id", L), ("home_ou", I), ("profile", S), ("email", S), ("barred", B), ("deleted", B),
        ("active", B), ("create_date", TS), ("expire_date", TS), ("last_update_time", TS),
    ),
    "patron_address": _schema(
        ("id", L), ("usr", L), ("address_type", S), ("street1", S), ("street2", S),
        ("city", S), ("state", S), ("post_code", S),
    ),
    "loan": _schema(
        ("id", L), ("usr", L), ("target_copy", L), ("circ_lib", I), ("xact_start", TS),
        ("due_date", TS), ("checkin_time", TS), ("xact_finish", TS), ("renewal_remaining", I),
    ),
    "hold": _schema(
        ("id", L), ("usr", L), ("hold_type", S), ("target", L), ("pickup_lib", I),
        ("request_time", TS), ("fulfillment_time", TS), ("cancel_time", TS),
        ("expire_time", TS), ("frozen", B),
    ),
    "patron_activity": _schema(("id", L), ("usr", L), ("etype", S), ("event_time", TS)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Read by single jobs only: the log of loan changes, and the catalogue and
# holdings of a library database that is still to be flattened.
SCHEMAS |= {
    "loan_change": _schema(("id", L), ("loan", L), ("change_time", TS), ("change", S)),
    "src_record": _schema(
        ("id", L), ("marc", S), ("attrs", S), ("deleted", B), ("create_date", TS), ("edit_date", TS)
    ),
    "src_holding": _schema(
        ("id", L), ("kind", S), ("record", L), ("owning_lib", I), ("label", S), ("prefix", L), ("suffix", L),
        ("barcode", S), ("call_number", L), ("circ_lib", I), ("location", L), ("status", L), ("circ_modifier", S),
        ("deleted", B), ("create_date", TS), ("edit_date", TS),
    ),
    "src_entry": _schema(
        ("id", L), ("kind", S), ("name", S), ("part", L), ("target_copy", L), ("master_record", L),
        ("metarecord", L), ("source", L),
    ),
}


class SourceSchemaError(ValueError):
    """A source file does not hold the declared columns and types."""


def _bare(dtype: T.DataType) -> T.DataType:
    """The type with every nullability flag cleared, for comparison."""
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_bare(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_bare(dtype.keyType), _bare(dtype.valueType), True)
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _bare(f.dataType), True) for f in dtype.fields])
    return dtype


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise if a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif _bare(have[field.name]) != _bare(field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema, after checking the file.

    The check reads only the Parquet footer; the data is then read with the
    declared schema so that column pruning and filter pushdown still apply.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Tables(Mapping[str, DataFrame]):
    """Lazily read source tables of one folder, each read at most once.

    One instance serves one run: the lookups derived from its tables (the
    organisation tree) are computed once for it. A new run makes a new instance,
    which lists the files anew.
    """

    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def load_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> Tables:
    """Validate and open the named tables (all twelve by default)."""
    tables = Tables(spark, root)
    for name in names if names is not None else SOURCE_TABLES:
        tables[name]
    return tables


def stage_snapshot(tables: Tables, dest: str, names: Iterable[str] | None = None) -> Tables:
    """Copy tables to ``dest`` once, so every later query reads one snapshot.

    For a live database source this is the only consistent read; for files it
    protects a run from a concurrent rewrite of its inputs. Each table is
    written in parallel by its own partitions; nothing passes the driver.
    """
    staged = {}
    for name in names if names is not None else SOURCE_TABLES:
        path = table_path(dest, name)
        tables[name].write.mode("errorifexists").parquet(path)
        staged[name] = tables.spark.read.schema(SCHEMAS[name]).parquet(path)
    return Tables(tables.spark, dest, staged)


def source_report(tables: Tables, names: Iterable[str] | None = None) -> DataFrame:
    """Per table: rows read (repeats included) and distinct non-NULL first-column values."""
    parts = []
    for name in names if names is not None else SOURCE_TABLES:
        key = SCHEMAS[name].fields[0].name
        parts.append(
            tables[name].agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conform(name: str, df: DataFrame) -> DataFrame:
    """``df`` with the declared columns and types of table ``name``.

    A database reports its own types: whole numbers of another width are cast,
    and a map arrives as text. Any other difference raises.
    """
    reported, columns = {f.name: f.dataType for f in df.schema.fields}, []
    for field in SCHEMAS[name].fields:
        column, found = F.col(field.name), reported.get(field.name)
        if isinstance(field.dataType, T.MapType) and found == S:
            column = attribute_map(column).alias(field.name)
        elif _whole(found) and _whole(field.dataType) and found != field.dataType:
            column = column.cast(field.dataType).alias(field.name)
        if found is not None:
            columns.append(column)
    out = df.select(*columns)
    check_schema(name, out.schema, SCHEMAS[name])
    return out


def _whole(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, T.IntegralType) or (isinstance(dtype, T.DecimalType) and dtype.scale == 0)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    relation: str,
    properties: Mapping[str, str] | None = None,
    partition: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Read one source table from a database and give it its declared types.

    ``relation`` is the database's table (or a parenthesised query);
    ``partition`` is ``(column, lower, upper, partitions)``, which splits the
    read into that many parallel range queries on a numeric column, as a
    large table such as loans needs.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", relation)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition is not None:
        column, lower, upper, parts = partition
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", parts)
        )
    return conform(name, reader.load())


def load_jdbc_tables(
    spark: SparkSession,
    url: str,
    relations: Mapping[str, str],
    properties: Mapping[str, str] | None = None,
    partitions: Mapping[str, tuple[str, int, int, int]] | None = None,
) -> Tables:
    """Open source tables from a database; stage them with ``stage_snapshot``
    before a run so that every extract reads one consistent copy."""
    frames = {
        name: read_jdbc_table(spark, url, name, relation, properties, (partitions or {}).get(name))
        for name, relation in relations.items()
    }
    return Tables(spark, f"jdbc:{url}", frames)
