"""Zone tables (``<root>/<zone>/<name>``), CSV export and table statistics.

A zone table is always replaced whole, so a rerun never duplicates rows.  A
Parquet overwrite is not atomic: overwriting a path that the same plan reads
would delete its own input, so ``write_table`` refuses that case, and each
stage reads the stored zone before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType

from epilake.sources.feeds import csv_scan

ZONES = ("bronze", "silver", "gold")


def table_path(root: str, zone: str, name: str) -> str:
    if zone not in ZONES:
        raise ValueError(f"unknown zone {zone!r}; expected one of {ZONES}")
    return f"{root.rstrip('/')}/{zone}/{name}"


def _located(spark: SparkSession, path: str) -> tuple:
    """The path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system and, if it was relative, the folder it starts from."""
    path, system = _located(spark, path)
    return system.makeQualified(path).toUri().toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    path, system = _located(spark, path)
    return system.exists(path)


def write_table(
    df: DataFrame,
    root: str,
    zone: str,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> int:
    """Replace the zone table ``<root>/<zone>/<name>`` with ``df``; returns the
    number of rows written.  For Parquet they are counted from the new files'
    footers, for other formats while they are written, which saves a second read.

    Fails if ``df`` reads the very table it would replace.
    """
    path = table_path(root, zone, name)
    target = _qualified(df.sparkSession, path).replace("file:///", "file:/") + "/"
    if any(f.replace("file:///", "file:/").startswith(target) for f in df.inputFiles()):
        raise ValueError(f"refusing to overwrite {path}: the same plan reads it")
    if partition_by:
        # Few partition folders per task; adaptive execution splits large ones.
        df = df.hint("rebalance", *partition_by)
    # Parquet does without: after its first Observation, a session logs an error
    # for every later read that fails, also where the failure is expected.
    written = None if fmt == "parquet" else Observation()
    if written:
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if written:
        return written.get["rows"]
    return read_table(df.sparkSession, root, zone, name, fmt).count()


def read_table(spark: SparkSession, root: str, zone: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored zone table; fails if it is missing."""
    return spark.read.format(fmt).load(table_path(root, zone, name))


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace a CSV folder with ``df``: one header line per part file, empty
    field for NULL, fields with commas or quotes quoted, text written with its
    leading and trailing spaces, timestamps to the microsecond.

    ``single_file`` funnels all rows through one task; use it only for small
    tables.  Otherwise files stay moderate, as text with line breaks in it is
    read one file a task.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", 0 if single_file else 1_000_000)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``csv_export`` with the given schema."""
    return csv_scan(spark, path, schema)


def column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, data_type, row_count and
    null_count (NaN is a value, not NULL), from one aggregate over the table."""
    counts = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(df.columns)
    ]
    agg = df.agg(*counts)
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"_c{i}")).alias("null_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))


def _exact_text(field: StructField) -> Column:
    """A text for each value of a plain column, the same for equal values only."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value = value + F.lit(0.0)  # 0.0 and -0.0 are equal
    elif isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``column_stats`` and the exact number of distinct values of each column.

    NULL is no value and NaN is one.  The table is read once: its values are
    counted per column before any of them is shuffled, so a frequent one costs
    no more than a rare one.
    """
    fields = df.schema.fields
    cells = [F.struct(F.lit(i).alias("column"), _exact_text(f).alias("value")) for i, f in enumerate(fields)]
    values = df.select(F.inline(F.array(*cells))).groupBy("column", "value").agg(F.count("*").alias("rows"))
    counts = values.groupBy("column").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    names = [F.struct(F.lit(i).alias("column"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type")) for i, f in enumerate(fields)]
    found = df.sparkSession.range(1).select(F.inline(F.array(*names))).join(counts, "column", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return found.select(F.lit(table_name).alias("table_name"), "column_name", "data_type", *numbers)


def describe_tables(
    spark: SparkSession, tables: dict[str, str], fmt: str = "parquet", distinct: bool = False
) -> DataFrame:
    """``column_stats`` of stored tables, or ``column_profile`` if ``distinct``,
    read back from storage by path.

    ``tables`` maps the reported table name to its path; a missing table fails.
    """
    describe = column_profile if distinct else column_stats
    frames = [describe(spark.read.format(fmt).load(path), name) for name, path in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
