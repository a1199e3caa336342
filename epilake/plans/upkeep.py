"""Jobs that keep stored tables current: key-based merges and an incremental
monthly aggregate, all on versioned snapshot tables (see
``epilake.sources.snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.config import run_root
from epilake.operators.cleaning import silver_deaths
from epilake.operators.history import merge_history, versions
from epilake.operators.upsert import (
    DAILY_CURRENT_COLUMNS,
    VACCINATION_CURRENT_COLUMNS,
    daily_current,
    daily_current_candidates,
    merge_current,
    vaccination_current,
    vaccination_current_candidates,
)
from epilake.plans.deaths import DEATHS_BY_MONTH_SQL
from epilake.plans.sql_fragments import DAILY_CURRENT_CTE, DATED_DAILY_CTE, VACCINATION_CURRENT_CTE, with_ctes
from epilake.sources.feeds import daily_reports, vaccination_reports
from epilake.sources.snapshots import commit_snapshot, merge_partitioned, read_snapshot

DAILY_CURRENT_TABLE = "silver/daily_reports_current"
DAILY_HISTORY_TABLE = "silver/daily_reports_history"
VACCINATION_CURRENT_TABLE = "silver/vaccination_reports_current"
MONTHLY_DEATHS_TABLE = "gold/monthly_deaths_incremental"


def report_month(column: str):
    """Partition of a current-row table: the ``yyyy-MM`` month of a date column.

    Late rows and corrections touch few months, so a merge rewrites only
    those months of the table.
    """
    return lambda df: F.date_format(F.col(column), "yyyy-MM")


def merge_daily(spark: SparkSession, batch: DataFrame, path: str, batch_id: int | None = None) -> int:
    """Merge raw daily rows into the current-row table at ``path``, rewriting
    only the report months the batch touches."""
    return merge_partitioned(
        daily_current_candidates(batch),
        path,
        report_month("date_reported"),
        lambda existing, incoming: merge_current(existing, incoming, daily_current),
        batch_id,
    )


def merge_vaccinations(spark: SparkSession, batch: DataFrame, path: str, batch_id: int | None = None) -> int:
    """Merge raw vaccination snapshots into the current-report table at
    ``path``, rewriting only the report months the batch touches."""
    return merge_partitioned(
        vaccination_current_candidates(batch),
        path,
        report_month("date_updated"),
        lambda existing, incoming: merge_current(existing, incoming, vaccination_current),
        batch_id,
    )


def daily_reports_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the daily feed into the Silver current-row table; return it."""
    path = f"{root or run_root(spark, 'daily_reports_upsert')}/{DAILY_CURRENT_TABLE}"
    merge_daily(spark, daily_reports(spark, source_dir), path)
    return read_snapshot(spark, path).select(*DAILY_CURRENT_COLUMNS)


DAILY_REPORTS_UPSERT_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE) + "SELECT * FROM daily_current"


def vaccination_reports_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge vaccination snapshots into the Silver current-report table; return it."""
    path = f"{root or run_root(spark, 'vaccination_reports_upsert')}/{VACCINATION_CURRENT_TABLE}"
    merge_vaccinations(spark, vaccination_reports(spark, source_dir), path)
    return read_snapshot(spark, path).select(*VACCINATION_CURRENT_COLUMNS)


VACCINATION_REPORTS_UPSERT_SQL = with_ctes(VACCINATION_CURRENT_CTE) + "SELECT * FROM vacc_current"


def merge_daily_history(spark: SparkSession, batch: DataFrame, path: str, batch_id: int | None = None) -> int:
    """Add raw daily rows to the stored history of all versions at ``path``.

    Batches may come in any order and more than once.  Only the report months
    that a batch touches are read and rewritten.
    """
    return merge_partitioned(
        daily_current_candidates(batch), path, report_month("date_reported"), merge_history, batch_id
    )


def daily_reports_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Add the daily feed to the stored history; return every version of every
    report with the period in which it was current."""
    path = f"{root or run_root(spark, 'daily_reports_history')}/{DAILY_HISTORY_TABLE}"
    merge_daily_history(spark, daily_reports(spark, source_dir), path)
    return versions(read_snapshot(spark, path))


DAILY_REPORTS_HISTORY_SQL = with_ctes(DATED_DAILY_CTE) + """
, arrivals AS (
  SELECT Country AS country, Admin_area AS admin_area, report_date AS date_reported, Country_code AS country_code,
         WHO_region AS who_region, New_cases AS new_cases, Cumulative_cases AS cumulative_cases,
         New_deaths AS new_deaths, Cumulative_deaths AS cumulative_deaths, ingested_at
  FROM dated
  QUALIFY row_number() OVER (
    PARTITION BY Country, Admin_area, report_date, ingested_at
    ORDER BY New_cases DESC NULLS LAST, New_deaths DESC NULLS LAST, Cumulative_cases DESC NULLS LAST,
             Cumulative_deaths DESC NULLS LAST, WHO_region DESC NULLS LAST, Country_code DESC NULLS LAST) = 1),
opened AS (
  SELECT * FROM arrivals
  WINDOW unit AS (PARTITION BY country, admin_area, date_reported ORDER BY ingested_at)
  QUALIFY row_number() OVER unit = 1
       OR country_code IS DISTINCT FROM lag(country_code) OVER unit
       OR who_region IS DISTINCT FROM lag(who_region) OVER unit
       OR new_cases IS DISTINCT FROM lag(new_cases) OVER unit
       OR cumulative_cases IS DISTINCT FROM lag(cumulative_cases) OVER unit
       OR new_deaths IS DISTINCT FROM lag(new_deaths) OVER unit
       OR cumulative_deaths IS DISTINCT FROM lag(cumulative_deaths) OVER unit)
SELECT country, admin_area, date_reported, CAST(row_number() OVER unit AS INTEGER) AS version, country_code, who_region,
       new_cases, cumulative_cases, new_deaths, cumulative_deaths,
       ingested_at AS valid_from, lead(ingested_at) OVER unit AS valid_to
FROM opened WINDOW unit AS (PARTITION BY country, admin_area, date_reported ORDER BY ingested_at)"""


def _monthly_state(silver: DataFrame) -> DataFrame:
    """Monthly sums with the count of non-NULL values, so NULL-only months stay NULL."""
    d = F.col("date_updated")
    return silver.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("new_deaths").alias("monthly_new_deaths"),
        F.count("new_deaths").alias("values_counted"),
    )


def refresh_monthly_deaths(spark: SparkSession, daily: DataFrame, path: str) -> int:
    """Fold daily rows that arrived after the last processed arrival time into
    the stored monthly deaths table; returns the committed version.

    The table stores, on every row, the latest arrival time it covers, and
    the new version is committed in one step, so a run that stops midway
    leaves the previous version (and its arrival mark) current and counts no
    row twice when rerun.  The arrival filter is pushed down to the scan.
    """
    previous = read_snapshot(spark, path)
    mark = None
    if previous is not None:
        # Carried as epoch microseconds, so no time zone touches the mark.
        mark = previous.agg(F.max(F.unix_micros("processed_through"))).first()[0]
    mark_ts = F.timestamp_micros(F.lit(mark))
    fresh = daily if mark is None else daily.filter(F.col("ingested_at") > mark_ts)
    new_mark = fresh.select(F.max("ingested_at")).scalar()
    delta = _monthly_state(silver_deaths(fresh))
    if previous is None:
        merged = delta
    else:
        old = previous.select(
            "year", "month",
            F.col("monthly_new_deaths").alias("_old_sum"),
            F.col("values_counted").alias("_old_n"),
        )
        new = delta.select(
            "year", "month",
            F.col("monthly_new_deaths").alias("_new_sum"),
            F.col("values_counted").alias("_new_n"),
        )
        both = old.join(new, ["year", "month"], "full_outer")
        any_value = F.col("_old_sum").isNotNull() | F.col("_new_sum").isNotNull()
        merged = both.select(
            "year",
            "month",
            F.when(any_value, F.coalesce("_old_sum", F.lit(0)) + F.coalesce("_new_sum", F.lit(0))).alias(
                "monthly_new_deaths"
            ),
            (F.coalesce("_old_n", F.lit(0)) + F.coalesce("_new_n", F.lit(0))).alias("values_counted"),
        )
    mark_col = F.coalesce(new_mark, mark_ts)
    return commit_snapshot(merged.withColumn("processed_through", mark_col), path)


def incremental_monthly_deaths(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored monthly deaths table up to date with newly arrived rows."""
    path = f"{root or run_root(spark, 'incremental_monthly_deaths')}/{MONTHLY_DEATHS_TABLE}"
    refresh_monthly_deaths(spark, daily_reports(spark, source_dir), path)
    return read_snapshot(spark, path).select("year", "month", "monthly_new_deaths")


def monthly_deaths_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored monthly deaths table, or None before its first run."""
    table = read_snapshot(spark, path)
    return None if table is None else table.select("year", "month", "monthly_new_deaths")


# After any sequence of runs that together saw every row, the table equals the
# monthly deaths over the whole feed.
INCREMENTAL_MONTHLY_DEATHS_SQL = DEATHS_BY_MONTH_SQL
