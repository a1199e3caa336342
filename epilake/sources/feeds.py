"""Readers for the raw feeds, always with a declared schema.

A feed is addressed by a source folder holding ``<name>.parquet`` (a file or a
folder of part files), or by an explicit path.  CSV feeds are read with a
header, quoted fields kept whole and empty fields as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from epilake.sources.schemas import FEEDS


def feed_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(
    spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet", line_breaks: bool = True
) -> DataFrame:
    """Read one raw feed (``daily_reports``, ``vaccination_reports``,
    ``country_population`` or ``population_by_year``) from ``source_dir`` with
    its declared schema.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``
    with a header row).  Columns that a CSV feed lacks, such as the arrival
    time in files as published, are NULL.  Without ``line_breaks`` in quoted
    fields, Spark splits large CSV files.
    """
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}")
    if fmt == "csv":
        return _csv_feed(spark, feed_path(source_dir, name, "csv"), FEEDS[name], line_breaks)
    if fmt != "parquet":
        raise ValueError(f"unknown feed format {fmt!r}")
    return spark.read.schema(FEEDS[name]).parquet(feed_path(source_dir, name))


def daily_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "daily_reports")


def vaccination_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "vaccination_reports")


def country_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "country_population")


def population_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "population_by_year")


def _csv_feed(spark: SparkSession, path: str, schema: StructType, line_breaks: bool) -> DataFrame:
    """The feed's declared columns, found by the names in the header row."""
    declared = {field.name: field for field in schema}
    header = spark.read.option("header", True).csv(path).columns
    columns = StructType([declared.get(c, StructField(c, StringType())) for c in header])
    found = csv_scan(spark, path, columns, line_breaks)
    return found.select(
        [F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV feed with a header row.

    Quoted fields may hold line breaks.  Spark then reads each file in one
    task; without ``line_breaks`` it splits large files.

    With ``schema`` the file is read once with those types; without it Spark
    infers types in an extra pass.  Quoted commas stay inside one field; an
    unquoted empty field is NULL and a quoted empty field (``""``) an empty
    string (Spark turns any field equal to ``nullValue`` into NULL after
    parsing, so ``nullValue`` is set to a NUL character that never occurs).
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("multiLine", line_breaks)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
