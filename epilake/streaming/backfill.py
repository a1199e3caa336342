"""The streaming jobs run as backfills over a source folder.

Each function streams one feed file of ``source_dir`` through its job with
``trigger(availableNow=True)``, waits until everything available is
processed, and returns the stored result.  Rerunning against the same
checkpoint resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.config import run_root
from epilake.operators.upsert import DAILY_CURRENT_COLUMNS
from epilake.plans.deaths import DEATHS_BY_MONTH_SQL
from epilake.plans.lakehouse import DAILY_BRONZE_LOAD_SQL, VACCINATION_BRONZE_LOAD_SQL
from epilake.plans.quality import DAILY_REPORTS_QUARANTINE_SQL
from epilake.plans.sql_fragments import DATED_DAILY_CTE, VACCINATION_CURRENT_CTE, with_ctes
from epilake.plans.upkeep import DAILY_REPORTS_UPSERT_SQL
from epilake.sources.snapshots import read_snapshot
from epilake.streaming import jobs


def _feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """The feed as a stream, whether it is one file or a folder of part files:
    a pattern is accepted where a single file is not."""
    return jobs.feed_stream(spark, f"{source_dir}/{feed}.parque[t]", feed, glob="*.parquet")


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_daily_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the daily feed into the append-only Bronze table."""
    root = root or run_root(spark, "stream_daily_bronze")
    table = f"{root}/bronze/who_covid_daily_cases_stream"
    _await(jobs.append_to_table(_feed(spark, source_dir, "daily_reports"), table, f"{root}/_checkpoints/bronze"))
    return spark.read.parquet(table)


STREAM_DAILY_BRONZE_SQL = DAILY_BRONZE_LOAD_SQL


def stream_vaccination_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream vaccination snapshots into the append-only Bronze table."""
    root = root or run_root(spark, "stream_vaccination_bronze")
    table = f"{root}/bronze/vaccination_data_stream"
    stream = _feed(spark, source_dir, "vaccination_reports")
    _await(jobs.append_to_table(stream, table, f"{root}/_checkpoints/bronze"))
    return spark.read.parquet(table)


STREAM_VACCINATION_BRONZE_SQL = VACCINATION_BRONZE_LOAD_SQL


def stream_daily_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Divert failing streamed daily rows to a quarantine table with reasons."""
    root = root or run_root(spark, "stream_daily_quarantine")
    quarantine = f"{root}/bronze/daily_reports_quarantine"
    clean = f"{root}/silver/daily_reports_valid"
    _await(*jobs.quarantine_daily(_feed(spark, source_dir, "daily_reports"), quarantine, clean, f"{root}/_checkpoints"))
    return spark.read.parquet(quarantine)


STREAM_DAILY_QUARANTINE_SQL = DAILY_REPORTS_QUARANTINE_SQL


def stream_monthly_deaths(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Worldwide monthly deaths kept current from the daily stream."""
    root = root or run_root(spark, "stream_monthly_deaths")
    table = f"{root}/gold/monthly_deaths_stream"
    _await(jobs.monthly_deaths(_feed(spark, source_dir, "daily_reports"), table, f"{root}/_checkpoints/monthly"))
    return read_snapshot(spark, table)


STREAM_MONTHLY_DEATHS_SQL = DEATHS_BY_MONTH_SQL


def stream_daily_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The current-row Silver daily table maintained from the stream."""
    root = root or run_root(spark, "stream_daily_upsert")
    table = f"{root}/silver/daily_reports_current"
    _await(jobs.daily_upsert(_feed(spark, source_dir, "daily_reports"), table, f"{root}/_checkpoints/upsert"))
    return read_snapshot(spark, table).select(*DAILY_CURRENT_COLUMNS)


STREAM_DAILY_UPSERT_SQL = DAILY_REPORTS_UPSERT_SQL


def stream_country_deaths_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Running rows and deaths per country from the daily stream."""
    root = root or run_root(spark, "stream_country_deaths_totals")
    table = f"{root}/gold/country_deaths_totals_stream"
    stream = _feed(spark, source_dir, "daily_reports")
    _await(jobs.country_deaths_totals(stream, table, f"{root}/_checkpoints/totals"))
    return read_snapshot(spark, table)


STREAM_COUNTRY_DEATHS_TOTALS_SQL = with_ctes(DATED_DAILY_CTE) + """
SELECT Country AS country, count(*) AS rows, CAST(sum(New_deaths) AS BIGINT) AS total_new_deaths
FROM dated GROUP BY 1"""


def stream_vaccination_latest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Each country's latest current vaccination report, kept from the stream."""
    root = root or run_root(spark, "stream_vaccination_latest")
    table = f"{root}/gold/vaccination_latest_stream"
    stream = _feed(spark, source_dir, "vaccination_reports")
    _await(jobs.vaccination_latest(stream, table, f"{root}/_checkpoints/latest"))
    return read_snapshot(spark, table).select(
        "country", "date_updated", "total_vaccinations", "persons_vaccinated_1plus_dose", "ingested_at"
    )


STREAM_VACCINATION_LATEST_SQL = with_ctes(VACCINATION_CURRENT_CTE) + """
SELECT country, date_updated, total_vaccinations, persons_vaccinated_1plus_dose, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY date_updated DESC) AS rn FROM vacc_current)
WHERE rn = 1"""


def stream_weekly_deaths_watermarked(
    spark: SparkSession, source_dir: str, root: str | None = None, lateness: str = jobs.DEFAULT_LATENESS
) -> DataFrame:
    """Weekly deaths per region from the stream, weeks closed by the watermark."""
    root = root or run_root(spark, "stream_weekly_deaths_watermarked")
    table = f"{root}/gold/weekly_deaths_stream"
    stream = _feed(spark, source_dir, "daily_reports")
    _await(jobs.weekly_deaths_watermarked(stream, table, f"{root}/_checkpoints/weekly", lateness))
    return spark.read.parquet(table).orderBy("week_start", F.col("who_region").asc_nulls_first())
