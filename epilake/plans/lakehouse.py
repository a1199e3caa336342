"""The lakehouse build: both feeds through Bronze, Silver and Gold into eleven
stored tables, with restart detection.

Each stage reads the stored zone before it, never the table it replaces.
Every successful table write appends one entry to ``<root>/_manifest``: the
table, its row count, a fresh token, and the tokens (or, for a raw feed, a
digest of its files' paths, sizes and modification times) it was built from.  A restarted build skips a table only
when its entry matches its current inputs and the stored row count matches
the entry; anything missing, empty, partly written or built from older
inputs is rewritten, together with everything downstream.  So a rerun after
a failure leaves exactly the tables of one clean run, and a rerun after a
success rewrites nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from epilake.config import run_root
from epilake.operators import reports
from epilake.operators.cleaning import silver_deaths, silver_vaccinations
from epilake.operators.star import dim_country, dim_date, dim_date_enriched, enrich_fact, gold_fact
from epilake.plans.sql_fragments import (
    DATE_DIMENSION_CTE,
    ENRICHED_FACT_CTE,
    FACT_CTE,
    SILVER_DEATHS_CTE,
    SILVER_VACCINATIONS_CTE,
    with_ctes,
)
from epilake.plans.vaccination import fact_preview_rows
from epilake.sources.feeds import feed_path, read_feed
from epilake.sources.tables import (
    csv_export,
    csv_read_back,
    describe_tables,
    path_exists,
    read_table,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

MANIFEST = "_manifest"
# Tables built at the same time when their inputs are ready.
BUILD_THREADS = 4
MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("token", StringType(), False),
        StructField("upstream", StringType(), False),
        StructField("written_at", TimestampType(), True),
    ]
)


@dataclass(frozen=True)
class Step:
    zone: str
    name: str
    # The stored table it is built from; none for a raw feed.
    inputs: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame] | None
    feed: str | None = None
    # Column to lay the table out by when a build asks for dated partitions.
    date_partition: str | None = None

    @property
    def table(self) -> str:
        return f"{self.zone}/{self.name}"


STEPS = (
    Step("bronze", "vaccination_data", (), None, feed="vaccination_reports"),
    Step("silver", "vaccination_data_cleaned", ("bronze/vaccination_data",),
         silver_vaccinations),
    Step("gold", "fact_covid_vaccinations", ("silver/vaccination_data_cleaned",),
         gold_fact),
    Step("gold", "dimension_country", ("silver/vaccination_data_cleaned",),
         dim_country),
    Step("gold", "dimension_date", ("silver/vaccination_data_cleaned",),
         dim_date),
    Step("gold", "fact_covid_vaccinations_enriched", ("gold/fact_covid_vaccinations",),
         enrich_fact),
    Step("gold", "region_aggregation", ("gold/fact_covid_vaccinations",),
         reports.total_by_region),
    Step("gold", "daily_avg_vaccinations", ("gold/fact_covid_vaccinations",),
         reports.avg_by_country),
    Step("gold", "enriched_dimension_date", ("gold/dimension_date",),
         dim_date_enriched),
    Step("bronze", "who_covid_daily_cases", (), None, feed="daily_reports"),
    Step("silver", "who_covid_daily_deaths_cleaned", ("bronze/who_covid_daily_cases",),
         silver_deaths,
         date_partition="date_updated"),
)
STEP_BY_TABLE = {s.table: s for s in STEPS}
DAILY_TABLES = ("bronze/who_covid_daily_cases", "silver/who_covid_daily_deaths_cleaned")
GOLD_CHECK_TABLES = ("gold/fact_covid_vaccinations", "gold/dimension_country", "gold/dimension_date")


def _missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_manifest(spark: SparkSession, root: str) -> dict[str, dict]:
    """Latest manifest entry per table (empty before the first write)."""
    if not path_exists(spark, f"{root}/{MANIFEST}"):
        return {}
    try:
        entries = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}/*")
        latest = entries.groupBy("table_name").agg(
            F.max_by(F.struct("rows", "token", "upstream"), "written_at").alias("e")
        )
        return {r["table_name"]: r["e"].asDict() for r in latest.collect()}
    except AnalysisException as err:
        if _missing(err):
            return {}
        raise


def _record(spark: SparkSession, root: str, table: str, rows: int, token: str, upstream: str) -> None:
    """Append one manifest entry, in a folder of its own so that concurrent
    table builds never share a commit directory."""
    entry = spark.range(1).select(
        F.lit(table).alias("table_name"),
        F.lit(rows).cast("long").alias("rows"),
        F.lit(token).alias("token"),
        F.lit(upstream).alias("upstream"),
        F.current_timestamp().alias("written_at"),
    )
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{MANIFEST}/{token}")


def _stored_rows(spark: SparkSession, root: str, step: Step, fmt: str) -> int | None:
    try:
        return read_table(spark, root, step.zone, step.name, fmt).count()
    except AnalysisException as err:
        if _missing(err):
            return None
        raise


def feed_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the feed's files: each file's path, size and modification
    time.  Spark's ``binaryFile`` source lists them without reading content,
    so a rewritten feed is noticed even when its row count is unchanged."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    entry = F.concat_ws("|", "path", F.col("length").cast("string"), F.col("modificationTime").cast("string"))
    one = F.xxhash64(entry)
    total = F.sum(one.cast("decimal(20,0)")).cast("string")
    digest = files.agg(F.concat_ws("-", F.count(F.lit(1)).cast("string"), total, F.bit_xor(one).cast("string")))
    return f"{path}#{digest.first()[0]}"


def feed_available(spark: SparkSession, source_dir: str, feed: str, fmt: str = "parquet") -> bool:
    try:
        read_feed(spark, source_dir, feed, fmt)
        return True
    except AnalysisException as err:
        if _missing(err):
            return False
        raise


def build_lakehouse(
    spark: SparkSession,
    source_dir: str,
    root: str,
    tables: Iterable[str] | None = None,
    include_daily: bool = True,
    resume: bool = True,
    feed_format: str = "parquet",
    partition_dates: bool = False,
    table_format: str = "parquet",
    line_breaks: bool = True,
) -> list[str]:
    """Build the stored tables under ``root``; returns the tables written or kept.

    ``tables`` limits the build to some ``zone/name`` tables (their inputs
    must then be stored and complete).  The vaccination feed is required for
    its tables; the daily feed is optional: when it is absent its two tables
    are skipped with a warning.  Any other error stops the build.  ``feed_format`` is
    ``parquet`` or ``csv`` (header row, declared schema); without ``line_breaks``
    in quoted fields, large CSV files are read by several tasks.  ``table_format`` is
    the format of the stored tables, such as ``parquet`` or ``orc``; a root
    keeps the one it was first built with.

    With ``partition_dates`` the Silver deaths table is stored in one folder
    per report date, so readers that filter on dates skip whole folders; this
    suits large feeds (many rows per day) and only adds small files on small
    ones.
    """
    wanted = set(tables) if tables is not None else set(STEP_BY_TABLE)
    unknown = wanted - set(STEP_BY_TABLE)
    if unknown:
        raise ValueError(f"unknown tables {sorted(unknown)}")
    feeds = {STEP_BY_TABLE[table].feed for table in wanted}
    if "vaccination_reports" in feeds and not feed_available(spark, source_dir, "vaccination_reports", feed_format):
        raise FileNotFoundError(f"vaccination feed missing: {feed_path(source_dir, 'vaccination_reports', feed_format)}")
    include_daily = include_daily and not wanted.isdisjoint(DAILY_TABLES)
    daily_ok = include_daily and ("daily_reports" not in feeds or feed_available(spark, source_dir, "daily_reports", feed_format))
    if include_daily and not daily_ok:
        log.warning(
            "daily feed missing at %s; skipping %s", feed_path(source_dir, "daily_reports", feed_format), DAILY_TABLES
        )

    manifest = read_manifest(spark, root) if resume else {}
    planned = [
        step for step in STEPS
        if step.table in wanted and not (step.table in DAILY_TABLES and not daily_ok)
    ]
    planned_tables = {step.table for step in planned}
    tokens: dict[str, str] = {}

    def run(step: Step) -> str:
        if step.feed is not None:
            feed = read_feed(spark, source_dir, step.feed, feed_format, line_breaks)
            upstream = feed_fingerprint(spark, feed_path(source_dir, step.feed, feed_format))
        else:
            upstream = ",".join(tokens.get(dep) or _need(manifest, dep) for dep in step.inputs)
        entry = manifest.get(step.table)
        if entry and entry["upstream"] == upstream and _stored_rows(spark, root, step, table_format) == entry["rows"]:
            return entry["token"]
        df = feed if step.feed is not None else step.build(read_table(spark, root, *step.inputs[0].split("/"), table_format))
        layout = [step.date_partition] if partition_dates and step.date_partition else None
        rows = write_table(df, root, step.zone, step.name, table_format, layout)
        token = uuid.uuid4().hex
        _record(spark, root, step.table, rows, token, upstream)
        return token

    # Tables whose inputs are ready are built concurrently (the two feeds'
    # chains, and the tables derived from the same parent); Spark schedules
    # their jobs side by side.
    pending = list(planned)
    running = {}
    with ThreadPoolExecutor(max_workers=BUILD_THREADS) as pool:
        while pending or running:
            for step in [s for s in pending if all(d in tokens or d not in planned_tables for d in s.inputs)]:
                pending.remove(step)
                running[pool.submit(run, step)] = step
            finished, _ = wait(running, return_when=FIRST_COMPLETED)
            for future in finished:
                step = running.pop(future)
                tokens[step.table] = future.result()
    return [step.table for step in planned]


def _need(manifest: dict[str, dict], table: str) -> str:
    entry = manifest.get(table)
    if entry is None:
        raise RuntimeError(f"{table} is neither built in this run nor stored complete")
    return entry["token"]


def describe_lakehouse(
    spark: SparkSession,
    root: str,
    tables: Iterable[str],
    short_names: bool = False,
    table_format: str = "parquet",
    distinct: bool = False,
) -> DataFrame:
    """Column types, row counts and NULL counts of stored tables, read back from
    the format they were built in; with ``distinct`` also the exact number of
    distinct values."""
    paths = {}
    for t in tables:
        zone, name = t.split("/", 1)
        paths[name if short_names else t] = table_path(root, zone, name)
    return describe_tables(spark, paths, table_format, distinct)


# --- jobs --------------------------------------------------------------------


def _built(spark: SparkSession, source_dir: str, job: str, table: str, root: str | None) -> DataFrame:
    """Build ``table`` and everything it needs under a root, and read it back."""
    root = root or run_root(spark, job)
    needed = _with_inputs(table)
    build_lakehouse(spark, source_dir, root, tables=needed)
    zone, name = table.split("/", 1)
    return read_table(spark, root, zone, name)


def _with_inputs(table: str) -> list[str]:
    out, todo = [], [table]
    while todo:
        t = todo.pop()
        if t not in out:
            out.append(t)
            todo.extend(STEP_BY_TABLE[t].inputs)
    return out


def vaccination_bronze_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the raw vaccination feed unchanged as Bronze ``vaccination_data``."""
    return _built(spark, source_dir, "vaccination_bronze_load", "bronze/vaccination_data", root)


VACCINATION_BRONZE_LOAD_SQL = "SELECT * FROM vaccination_reports"


def vaccination_silver_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean stored Bronze vaccinations into Silver ``vaccination_data_cleaned``."""
    return _built(spark, source_dir, "vaccination_silver_clean", "silver/vaccination_data_cleaned", root)


VACCINATION_SILVER_CLEAN_SQL = with_ctes(SILVER_VACCINATIONS_CTE) + "SELECT * FROM silver"


def vaccination_fact_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the Gold fact ``fact_covid_vaccinations`` from stored Silver."""
    return _built(spark, source_dir, "vaccination_fact_build", "gold/fact_covid_vaccinations", root)


VACCINATION_FACT_BUILD_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + "SELECT * FROM fact"


def country_dimension_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the Gold country dimension from stored Silver."""
    return _built(spark, source_dir, "country_dimension_build", "gold/dimension_country", root)


COUNTRY_DIMENSION_BUILD_SQL = with_ctes(SILVER_VACCINATIONS_CTE) + (
    "SELECT DISTINCT country, iso3, who_region FROM silver"
)


def date_dimension_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the Gold date dimension from stored Silver."""
    return _built(spark, source_dir, "date_dimension_build", "gold/dimension_date", root)


DATE_DIMENSION_BUILD_SQL = with_ctes(SILVER_VACCINATIONS_CTE, DATE_DIMENSION_CTE) + "SELECT * FROM dim_date"


def vaccination_fact_enrich(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build ``fact_covid_vaccinations_enriched`` from the stored Gold fact."""
    return _built(spark, source_dir, "vaccination_fact_enrich", "gold/fact_covid_vaccinations_enriched", root)


VACCINATION_FACT_ENRICH_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE, ENRICHED_FACT_CTE) + (
    "SELECT * FROM fact_enriched"
)


def date_dimension_enrich(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build ``enriched_dimension_date`` from the stored date dimension."""
    return _built(spark, source_dir, "date_dimension_enrich", "gold/enriched_dimension_date", root)


DATE_DIMENSION_ENRICH_SQL = with_ctes(SILVER_VACCINATIONS_CTE, DATE_DIMENSION_CTE) + (
    "SELECT * FROM dim_date_enriched"
)


def region_totals_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store total doses per WHO region as ``region_aggregation``."""
    return _built(spark, source_dir, "region_totals_table", "gold/region_aggregation", root)


REGION_TOTALS_TABLE_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + """
SELECT who_region, sum(total_vaccinations) AS total_vaccinations_sum FROM fact GROUP BY who_region"""


def country_average_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store each country's mean cumulative total as ``daily_avg_vaccinations``."""
    return _built(spark, source_dir, "country_average_table", "gold/daily_avg_vaccinations", root)


COUNTRY_AVERAGE_TABLE_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + """
SELECT country, avg(total_vaccinations) AS avg_total_vaccinations FROM fact GROUP BY country"""


def daily_bronze_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the raw daily feed unchanged as Bronze ``who_covid_daily_cases``."""
    return _built(spark, source_dir, "daily_bronze_load", "bronze/who_covid_daily_cases", root)


DAILY_BRONZE_LOAD_SQL = "SELECT * FROM daily_reports"


def deaths_silver_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean stored Bronze daily rows into Silver ``who_covid_daily_deaths_cleaned``."""
    return _built(spark, source_dir, "deaths_silver_clean", "silver/who_covid_daily_deaths_cleaned", root)


DEATHS_SILVER_CLEAN_SQL = with_ctes(SILVER_DEATHS_CTE) + (
    "SELECT country, who_region, new_deaths, date_updated FROM deaths"
)


def fact_preview(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The first five rows of the stored Gold fact in a fixed order."""
    fact = _built(spark, source_dir, "fact_preview", "gold/fact_covid_vaccinations", root)
    return fact_preview_rows(fact)


def gold_tables_check(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the Gold fact and dimensions, read them back and report each
    column's type, row count and NULL count."""
    root = root or run_root(spark, "gold_tables_check")
    needed = sorted({t for g in GOLD_CHECK_TABLES for t in _with_inputs(g)})
    build_lakehouse(spark, source_dir, root, tables=needed)
    return describe_lakehouse(spark, root, GOLD_CHECK_TABLES, short_names=True)


def lakehouse_full_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole build and report every stored table's columns."""
    root = root or run_root(spark, "lakehouse_full_build")
    built = build_lakehouse(spark, source_dir, root)
    return describe_lakehouse(spark, root, built)


def csv_lakehouse_build(
    spark: SparkSession, source_dir: str, root: str | None = None, table_format: str = "parquet"
) -> DataFrame:
    """Run the whole build from CSV files as published, ``daily_reports.csv`` and
    ``vaccination_reports.csv``, and report every column that they fill.

    These files have neither an arrival time nor an area; both columns are NULL
    in the stored tables and left out of the report.
    """
    root = root or run_root(spark, "csv_lakehouse_build")
    built = build_lakehouse(spark, source_dir, root, feed_format="csv", table_format=table_format)
    report = describe_lakehouse(spark, root, built, table_format=table_format, distinct=True)
    return report.where(~F.col("column_name").isin("ingested_at", "Admin_area"))


def rebuild_after_failure(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Resume a build that stopped partway under ``root``; incomplete tables
    are detected and rewritten, complete ones kept."""
    built = build_lakehouse(spark, source_dir, root, resume=True)
    return describe_lakehouse(spark, root, built)


def _describe_sql() -> str:
    """Reference SQL of the full-build report: every column of every table."""
    tables = {
        "bronze/vaccination_data": "SELECT * FROM vaccination_reports",
        "silver/vaccination_data_cleaned": "SELECT * FROM silver",
        "gold/fact_covid_vaccinations": "SELECT * FROM fact",
        "gold/dimension_country": "SELECT DISTINCT country, iso3, who_region FROM silver",
        "gold/dimension_date": "SELECT * FROM dim_date",
        "gold/fact_covid_vaccinations_enriched": "SELECT * FROM fact_enriched",
        "gold/region_aggregation": (
            "SELECT who_region, sum(total_vaccinations) AS total_vaccinations_sum FROM fact GROUP BY 1"
        ),
        "gold/daily_avg_vaccinations": (
            "SELECT country, avg(total_vaccinations) AS avg_total_vaccinations FROM fact GROUP BY 1"
        ),
        "gold/enriched_dimension_date": "SELECT * FROM dim_date_enriched",
        "bronze/who_covid_daily_cases": "SELECT * FROM daily_reports",
        "silver/who_covid_daily_deaths_cleaned": (
            "SELECT country, who_region, new_deaths, date_updated FROM deaths"
        ),
    }
    parts = [
        f"SELECT '{name}' AS table_name, column_name, count_star() AS row_count, "
        f"count_star() - count(value) AS null_count "
        f"FROM (FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({query})) "
        f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name"
        for name, query in tables.items()
    ]
    return with_ctes(
        SILVER_VACCINATIONS_CTE, FACT_CTE, ENRICHED_FACT_CTE, DATE_DIMENSION_CTE, SILVER_DEATHS_CTE
    ) + "\nUNION ALL\n".join(parts)


# The report without the data_type column (types are checked by the tests).
LAKEHOUSE_FULL_BUILD_COUNTS_SQL = _describe_sql()


# --- CSV export --------------------------------------------------------------

EXPORTED = (
    ("fact_covid_vaccinations_enriched", "gold/fact_covid_vaccinations_enriched"),
    ("dimension_country", "gold/dimension_country"),
    ("dimension_date", "gold/enriched_dimension_date"),
)


def export_star(spark: SparkSession, root: str, out_dir: str, table_format: str = "parquet") -> DataFrame:
    """Export the enriched fact and both dimensions (the date one enriched) as
    CSV folders, written in parallel by the executors, and report the data
    lines written per table by reading each folder back."""
    counts = []
    for export_name, table in EXPORTED:
        zone, name = table.split("/", 1)
        df = read_table(spark, root, zone, name, table_format)
        path = f"{out_dir.rstrip('/')}/{export_name}"
        csv_export(df, path)
        back = csv_read_back(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(export_name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def star_csv_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the star tables and export them as CSV folders with a header."""
    root = root or run_root(spark, "star_csv_export")
    needed = sorted({t for _, table in EXPORTED for t in _with_inputs(table)})
    build_lakehouse(spark, source_dir, root, tables=needed)
    return export_star(spark, root, f"{root}/exports")


STAR_CSV_EXPORT_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE, DATE_DIMENSION_CTE) + """
SELECT 'fact_covid_vaccinations_enriched' AS table_name, count(*) AS rows FROM fact
UNION ALL SELECT 'dimension_country', count(*) FROM (SELECT DISTINCT country, iso3, who_region FROM silver)
UNION ALL SELECT 'dimension_date', count(*) FROM dim_date"""
