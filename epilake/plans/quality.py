"""Validation and data-quality jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake.config import run_root
from epilake.operators import quality
from epilake.operators.cleaning import daily_checks, split_quarantine, vaccination_checks
from epilake.operators.upsert import daily_current, daily_current_candidates
from epilake.plans import inputs
from epilake.plans.sql_fragments import DAILY_CURRENT_CTE, DATED_DAILY_CTE, WHITE_SPACE_SQL, strict_date_sql, with_ctes
from epilake.sources.feeds import daily_reports, vaccination_reports
from epilake.sources.tables import read_table, write_table


def quarantine_feed(
    feed: DataFrame, checks, root: str, quarantine_name: str, clean_name: str
) -> DataFrame:
    """Write failing rows (with reasons) to a Bronze quarantine table and the
    passing rows to a Silver table; returns the stored quarantine."""
    failed, clean = split_quarantine(feed, checks)
    write_table(failed, root, "bronze", quarantine_name)
    write_table(clean, root, "silver", clean_name)
    return read_table(feed.sparkSession, root, "bronze", quarantine_name)


def daily_reports_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Set aside unusable daily rows with their reasons; clean rows go on."""
    root = root or run_root(spark, "daily_reports_quarantine")
    return quarantine_feed(
        daily_reports(spark, source_dir), daily_checks(), root, "daily_reports_quarantine", "daily_reports_valid"
    )


DAILY_REPORTS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN {strict_date_sql('Date_reported')} IS NULL THEN 'bad_date' END,
      CASE WHEN trim(coalesce(Country, ''), {WHITE_SPACE_SQL}) = '' THEN 'blank_country' END,
      CASE WHEN coalesce(Cumulative_cases < 0, false) OR coalesce(Cumulative_deaths < 0, false)
           THEN 'negative_cumulative' END], lambda x: x IS NOT NULL) AS reasons
  FROM daily_reports)
WHERE len(reasons) > 0"""


def vaccination_reports_quarantine(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Set aside vaccination rows the Gold tables cannot use, with reasons."""
    root = root or run_root(spark, "vaccination_reports_quarantine")
    return quarantine_feed(
        vaccination_reports(spark, source_dir),
        vaccination_checks(),
        root,
        "vaccination_reports_quarantine",
        "vaccination_reports_valid",
    )


VACCINATION_REPORTS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN {strict_date_sql('DATE_UPDATED')} IS NULL THEN 'bad_date' END,
      CASE WHEN TOTAL_VACCINATIONS IS NULL THEN 'missing_total' END,
      CASE WHEN PERSONS_VACCINATED_1PLUS_DOSE <= 0 THEN 'bad_first_dose' END,
      CASE WHEN NOT isfinite(TOTAL_VACCINATIONS) OR NOT isfinite(PERSONS_VACCINATED_1PLUS_DOSE)
             OR NOT isfinite(PERSONS_LAST_DOSE) OR NOT isfinite(PERSONS_BOOSTER_ADD_DOSE)
           THEN 'non_finite' END], lambda x: x IS NOT NULL) AS reasons
  FROM vaccination_reports)
WHERE len(reasons) > 0"""


def repeated_daily_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rows that arrived more than once, identical in every column."""
    return quality.repeated_rows(daily_reports(spark, source_dir))


REPEATED_DAILY_ROWS_SQL = """
SELECT *, count(*) AS copies FROM daily_reports GROUP BY ALL HAVING count(*) > 1"""


def late_daily_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, rows that arrived more than a week after their date."""
    return quality.late_arrivals(inputs.dated_daily(spark, source_dir))


LATE_DAILY_ARRIVALS_SQL = with_ctes(DATED_DAILY_CTE) + """
, delays AS (SELECT Country AS country,
                    CAST(timezone('UTC', ingested_at) AS DATE) - report_date AS delay_days FROM dated)
SELECT country, count(*) AS dated_rows, count(*) FILTER (WHERE delay_days > 7) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM delays GROUP BY country"""


def country_name_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily country names without an exact vaccination match, and the match
    found after trimming and ignoring case."""
    return quality.name_reconciliation(daily_reports(spark, source_dir), vaccination_reports(spark, source_dir))


COUNTRY_NAME_RECONCILIATION_SQL = f"""
WITH names AS (SELECT Country AS daily_country, count(*) AS rows FROM daily_reports GROUP BY 1),
vacc AS (SELECT DISTINCT COUNTRY AS v FROM vaccination_reports),
folded AS (SELECT lower(trim(v, {WHITE_SPACE_SQL})) AS k, min(v) AS vaccination_country FROM vacc GROUP BY 1)
SELECT n.daily_country, f.vaccination_country, n.rows
FROM names n LEFT JOIN folded f ON lower(trim(n.daily_country, {WHITE_SPACE_SQL})) = f.k
WHERE NOT EXISTS (SELECT 1 FROM vacc WHERE vacc.v = n.daily_country)"""


def cumulative_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current daily rows whose cumulative deaths break the running sum."""
    current = daily_current(daily_current_candidates(daily_reports(spark, source_dir)))
    return quality.cumulative_mismatches(current)


CUMULATIVE_CONSISTENCY_CHECK_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE) + """
, framed AS (
  SELECT country, admin_area, date_reported, new_deaths, cumulative_deaths,
         lag(cumulative_deaths) OVER (PARTITION BY country, admin_area ORDER BY date_reported)
           AS previous_cumulative
  FROM daily_current)
SELECT country, admin_area, date_reported, new_deaths, previous_cumulative, cumulative_deaths
FROM framed
WHERE new_deaths IS NOT NULL AND previous_cumulative IS NOT NULL AND cumulative_deaths IS NOT NULL
  AND previous_cumulative + new_deaths <> cumulative_deaths"""
