"""Reading the consortium's tables and writing extracts."""

from shelfwise.sources.tables import (
    SCHEMAS,
    SOURCE_TABLES,
    SourceSchemaError,
    load_jdbc_tables,
    read_jdbc_table,
    Tables,
    load_tables,
    read_table,
    source_report,
    stage_snapshot,
)

__all__ = [
    "SCHEMAS",
    "SOURCE_TABLES",
    "SourceSchemaError",
    "load_jdbc_tables",
    "read_jdbc_table",
    "Tables",
    "load_tables",
    "read_table",
    "source_report",
    "stage_snapshot",
]
