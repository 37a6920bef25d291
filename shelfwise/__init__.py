"""Library catalogue and circulation analytics on Spark.

The package turns a library consortium's catalogue, holdings, circulation,
patron and hold tables into the vendor extracts and reports a data team runs
every night: scope the branch hierarchy, select what changed since the last
run, mine identifiers from MARC records, compute usage and hold demand, and
write delimited text with a manifest and run state.

Layout:

* ``sources``   - declared table schemas, validated reads, snapshots, sinks.
* ``functions`` - column expressions (text normalising, MARC parsing, times).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - the five extracts, the export run and its state, reports.
* ``streaming`` - Structured Streaming feeds of loans and patron activity.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
