"""Deaths reports over the Silver deaths table, plus the cross-feed analyses.

Silver deaths are the daily rows whose report date is exactly ``yyyy-MM-dd``
naming a real day; repeated, revised and sub-national rows all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from epilake.operators import reports, stats
from epilake.operators.cleaning import silver_deaths
from epilake.plans import inputs
from epilake.plans.sql_fragments import (
    DATED_DAILY_CTE,
    FACT_CTE,
    OBSERVATIONS_CTE,
    SILVER_DEATHS_CTE,
    SILVER_VACCINATIONS_CTE,
    VACCINATION_CURRENT_CTE,
    with_ctes,
)
from epilake.plans.vaccination import latest_status
from epilake.sources.feeds import daily_reports, vaccination_reports

_DEATHS = with_ctes(SILVER_DEATHS_CTE)


def deaths_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worldwide new deaths for every month present in Silver deaths."""
    return reports.deaths_by_month(inputs.silver_death_rows(spark, source_dir))


DEATHS_BY_MONTH_SQL = _DEATHS + """
SELECT CAST(year(date_updated) AS INTEGER) AS year, CAST(month(date_updated) AS INTEGER) AS month,
       CAST(sum(new_deaths) AS BIGINT) AS monthly_new_deaths
FROM deaths GROUP BY 1, 2"""


def monthly_deaths_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """New deaths per WHO region (NULL its own group) and calendar month."""
    return reports.deaths_by_month(inputs.silver_death_rows(spark, source_dir), by_region=True)


MONTHLY_DEATHS_BY_REGION_SQL = _DEATHS + """
SELECT who_region, CAST(year(date_updated) AS INTEGER) AS year, CAST(month(date_updated) AS INTEGER) AS month,
       CAST(sum(new_deaths) AS BIGINT) AS monthly_new_deaths
FROM deaths GROUP BY 1, 2, 3"""


def monthly_deaths_report(spark: SparkSession, source_dir: str, months=reports.DEFAULT_MONTHS) -> DataFrame:
    """Worldwide deaths of the chosen months, labelled, for the monthly chart.

    The raw report-date text is range-filtered first, which Spark pushes to
    the Parquet scan; strict parsing still decides which rows are dated.
    """
    lo, hi = reports.report_text_range(months)
    text = F.col("Date_reported")
    raw = daily_reports(spark, source_dir).filter((text >= lo) & (text < hi))
    return reports.monthly_deaths_report(silver_deaths(raw), months)


MONTHLY_DEATHS_REPORT_SQL = _DEATHS + """
SELECT * FROM (
  SELECT CAST(year(date_updated) AS INTEGER) AS year, CAST(month(date_updated) AS INTEGER) AS month,
         strftime(min(date_updated), '%Y-%m') AS year_month,
         CAST(sum(new_deaths) AS BIGINT) AS monthly_new_deaths
  FROM deaths GROUP BY 1, 2)
WHERE year_month IN ('2022-07', '2022-09', '2022-11', '2023-01', '2023-03', '2023-05', '2023-07',
                     '2023-09', '2023-11', '2024-01')
ORDER BY year, month"""


def deaths_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's daily deaths and the change since its previous date."""
    return reports.deaths_progression(inputs.silver_death_rows(spark, source_dir))


DEATHS_PROGRESSION_SQL = _DEATHS + """
, daily AS (SELECT country, date_updated, CAST(sum(new_deaths) AS BIGINT) AS daily_new_deaths
            FROM deaths GROUP BY 1, 2)
SELECT *, daily_new_deaths - lag(daily_new_deaths) OVER (PARTITION BY country ORDER BY date_updated)
          AS change_from_previous
FROM daily"""


def cumulative_deaths_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of reported deaths per country by report date."""
    return reports.cumulative_deaths(inputs.silver_death_rows(spark, source_dir), "country")


CUMULATIVE_DEATHS_BY_COUNTRY_SQL = _DEATHS + """
, daily AS (SELECT country, date_updated, CAST(sum(new_deaths) AS BIGINT) AS daily_new_deaths
            FROM deaths GROUP BY 1, 2)
SELECT *, CAST(sum(daily_new_deaths) OVER (PARTITION BY country ORDER BY date_updated
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
          AS cumulative_deaths
FROM daily"""


def cumulative_deaths_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of reported deaths per WHO region by report date."""
    return reports.cumulative_deaths(inputs.silver_death_rows(spark, source_dir), "who_region")


CUMULATIVE_DEATHS_BY_REGION_SQL = _DEATHS + """
, daily AS (SELECT who_region, date_updated, CAST(sum(new_deaths) AS BIGINT) AS daily_new_deaths
            FROM deaths GROUP BY 1, 2)
SELECT *, CAST(sum(daily_new_deaths) OVER (PARTITION BY who_region ORDER BY date_updated
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
          AS cumulative_deaths
FROM daily"""


def deaths_per_100k_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total reported deaths per 100,000 residents for each country code."""
    return reports.deaths_per_100k(inputs.dated_daily(spark, source_dir), inputs.population(spark, source_dir))


DEATHS_PER_100K_BY_COUNTRY_SQL = with_ctes(DATED_DAILY_CTE) + """
, d AS (SELECT Country_code AS country_code, CAST(sum(New_deaths) AS BIGINT) AS total_new_deaths
        FROM dated GROUP BY 1),
p AS (SELECT iso2, CAST(sum(population) AS BIGINT) AS population FROM country_population GROUP BY 1)
SELECT d.country_code, d.total_new_deaths, p.population,
       CASE WHEN d.total_new_deaths IS NOT NULL AND p.population > 0
            THEN 100000.0 * d.total_new_deaths / p.population END AS deaths_per_100k
FROM d LEFT JOIN p ON d.country_code = p.iso2"""


def vaccination_vs_mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's latest observed total beside its total reported deaths."""
    return reports.vaccination_vs_mortality(
        inputs.observation_rows(spark, source_dir), inputs.silver_death_rows(spark, source_dir)
    )


VACCINATION_VS_MORTALITY_SQL = with_ctes(
    SILVER_VACCINATIONS_CTE, FACT_CTE, OBSERVATIONS_CTE, SILVER_DEATHS_CTE
) + """
, latest AS (SELECT country, max(date_updated) AS latest_date,
                    arg_max(total_vaccinations_sum, date_updated) AS latest_total_vaccinations
             FROM obs GROUP BY country),
d AS (SELECT country, CAST(sum(new_deaths) AS BIGINT) AS total_new_deaths FROM deaths GROUP BY country)
SELECT l.*, d.total_new_deaths FROM latest l LEFT JOIN d ON l.country = d.country"""


def approx_reporting_countries_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct reporting countries per month (HyperLogLog++)."""
    return stats.reporting_countries_by_month(inputs.dated_daily(spark, source_dir))


def approx_daily_deaths_quantiles_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row deaths by region."""
    return stats.deaths_quantiles_by_region(inputs.dated_daily(spark, source_dir))


def mortality_vaccination_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of deaths per 100,000 on doses per 100 across countries."""
    population = inputs.population(spark, source_dir)
    status = latest_status(vaccination_reports(spark, source_dir), population)
    per_100k = reports.deaths_per_100k(inputs.dated_daily(spark, source_dir), population)
    points = stats.mortality_vs_vaccination_points(population, status, per_100k)
    return stats.least_squares(points, "x", "y")


MORTALITY_VACCINATION_REGRESSION_SQL = with_ctes(VACCINATION_CURRENT_CTE, DATED_DAILY_CTE) + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY date_updated DESC) AS rn FROM vacc_current)
  WHERE rn = 1),
xs AS (SELECT l.iso3, 100.0 * l.total_vaccinations / p.population AS x
       FROM latest l JOIN country_population p ON l.iso3 = p.iso3
       WHERE p.population > 0 AND isfinite(l.total_vaccinations)
       QUALIFY row_number() OVER (PARTITION BY l.iso3 ORDER BY l.date_updated DESC, l.total_vaccinations DESC) = 1),
d AS (SELECT Country_code AS code, sum(New_deaths) AS deaths FROM dated GROUP BY 1),
pp AS (SELECT iso2, sum(population) AS population FROM country_population GROUP BY 1),
ys AS (SELECT d.code, CASE WHEN d.deaths IS NOT NULL AND pp.population > 0
                           THEN 100000.0 * d.deaths / pp.population END AS y
       FROM d LEFT JOIN pp ON d.code = pp.iso2),
pts AS (SELECT xs.x, ys.y FROM country_population p
        LEFT JOIN xs ON p.iso3 = xs.iso3 LEFT JOIN ys ON p.iso2 = ys.code
        WHERE isfinite(xs.x) AND isfinite(ys.y))
SELECT count(*) AS countries,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r_squared
FROM pts"""


def deaths_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily deaths forecast per country for the four weeks after the feed's last date."""
    daily = reports.deaths_by_day(inputs.silver_death_rows(spark, source_dir), "country")
    return stats.forecast_deaths(daily)


def case_fatality_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per 100 reported cases per WHO region and calendar month."""
    return reports.case_fatality(inputs.dated_daily(spark, source_dir))


CASE_FATALITY_BY_REGION_SQL = with_ctes(DATED_DAILY_CTE) + """
, monthly AS (
  SELECT WHO_region AS who_region, CAST(year(report_date) AS INTEGER) AS year,
         CAST(month(report_date) AS INTEGER) AS month,
         CAST(sum(New_cases) AS BIGINT) AS new_cases, CAST(sum(New_deaths) AS BIGINT) AS new_deaths
  FROM dated GROUP BY 1, 2, 3)
SELECT *, CASE WHEN new_cases > 0 THEN 100.0 * new_deaths / new_cases END AS deaths_per_100_cases
FROM monthly"""


def weekly_cases_and_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and deaths per country and Monday-to-Sunday week of report date."""
    return reports.weekly_totals(inputs.dated_daily(spark, source_dir))


WEEKLY_CASES_AND_DEATHS_SQL = with_ctes(DATED_DAILY_CTE) + """
SELECT Country AS country, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       CAST(sum(New_cases) AS BIGINT) AS new_cases, CAST(sum(New_deaths) AS BIGINT) AS new_deaths,
       count(*) AS rows
FROM dated GROUP BY 1, 2"""
