"""Spark-native lakehouse for dated, per-country health measurements.

Two raw feeds (daily cases and deaths per reporting unit, and cumulative
vaccination snapshots per country) flow through Bronze, Silver and Gold zones
into a star schema, and on into reports, quality checks, gap-filled series,
incremental tables and streaming jobs.  Every step is a DataFrame operator, so
Spark plans, partitions and shuffles the work.

Sub-packages:

* ``functions`` - column expressions (strict date parsing, calendar
  attributes, guarded ratios, labels).
* ``sources``   - declared feed schemas, feed readers, zone tables, CSV export
  and a versioned snapshot store for merges.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - the named jobs, each a function of ``(spark, source_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and upkeep jobs.
"""

__version__ = "0.1.0"
