"""Per-country vaccination series on the shared calendar.

Observations are the Gold fact summed per (country, report date), with
undated pairs and NULL or NaN sums dropped; the calendar spans the earliest
to the latest observation over all countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions import parse_year_month
from epilake.operators import timeseries as ts
from epilake.plans import inputs
from epilake.plans.sql_fragments import FACT_CTE, OBSERVATIONS_CTE, SILVER_VACCINATIONS_CTE, with_ctes

_OBS = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE, OBSERVATIONS_CTE)

# One row per country and calendar day, each carrying the latest observation on
# or before the day (prev) and the next one (next), for the gap-filling SQL.
_GRID_SQL = """
, bounds AS (SELECT min(date_updated) AS lo, max(date_updated) AS hi FROM obs),
{entities},
grid AS (
  SELECT country, CAST(unnest(generate_series((SELECT lo FROM bounds), (SELECT hi FROM bounds), INTERVAL 1 DAY))
                          AS DATE) AS date_updated
  FROM entities),
framed AS (
  SELECT g.country, g.date_updated, o.total_vaccinations_sum AS observed,
         max(o.date_updated) OVER (PARTITION BY g.country ORDER BY g.date_updated
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_day,
         min(o.date_updated) OVER (PARTITION BY g.country ORDER BY g.date_updated
                                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_day
  FROM grid g LEFT JOIN obs o ON g.country = o.country AND g.date_updated = o.date_updated
),
filled AS (
  SELECT f.country, f.date_updated,
         CASE WHEN f.prev_day IS NULL THEN NULL
              WHEN f.observed IS NOT NULL THEN f.observed
              WHEN f.next_day IS NULL THEN p.total_vaccinations_sum
              ELSE (n.total_vaccinations_sum - p.total_vaccinations_sum)
                   / CAST(f.next_day - f.prev_day AS DOUBLE)
                   * CAST(f.date_updated - f.prev_day AS DOUBLE) + p.total_vaccinations_sum
         END AS total_vaccinations_sum
  FROM framed f
  LEFT JOIN obs p ON f.country = p.country AND f.prev_day = p.date_updated
  LEFT JOIN obs n ON f.country = n.country AND f.next_day = n.date_updated
)
SELECT country, date_updated, total_vaccinations_sum,
       CASE WHEN total_vaccinations_sum IS NOT NULL THEN
         sum(total_vaccinations_sum) OVER (PARTITION BY country ORDER BY date_updated
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
         AS cumulative_vaccinations
FROM filled"""


def running_vaccination_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running sum of each country's observed totals over its report dates."""
    obs = inputs.observation_rows(spark, source_dir)
    return ts.running_total(obs, "country", "date_updated", "total_vaccinations_sum", "running_total")


RUNNING_VACCINATION_TOTALS_SQL = _OBS + """
SELECT country, date_updated, total_vaccinations_sum,
       sum(total_vaccinations_sum) OVER (PARTITION BY country ORDER BY date_updated
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM obs"""


def progress(obs: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Interpolated daily totals and their running sum (dose-days) per country.

    ``chosen`` (a short list, such as a top-n) restricts the output to some
    countries with a left-semi join, while the calendar still spans every
    country's observations.
    """
    # ``chosen`` is a top-n list, so broadcasting it is bounded by n.
    series_obs = obs if chosen is None else obs.join(F.broadcast(chosen.select("country")), "country", "left_semi")
    filled = ts.interpolate_linear(series_obs, calendar_source=obs)
    return ts.running_total(
        filled, "country", "date_updated", "total_vaccinations_sum", "cumulative_vaccinations"
    )


def country_progress_report(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Gap-filled totals and running sums for the ``n`` earliest-reporting
    countries, on the calendar of all countries."""
    obs = inputs.observation_rows(spark, source_dir)
    return progress(obs, ts.earliest_entities(obs, n))


COUNTRY_PROGRESS_REPORT_SQL = _OBS + _GRID_SQL.format(
    entities="""entities AS (
  SELECT country FROM (SELECT country, min(date_updated) AS first_date FROM obs GROUP BY country)
  ORDER BY first_date, country LIMIT 5)"""
)


def country_progress_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-filled totals and running sums for every observed country."""
    return progress(inputs.observation_rows(spark, source_dir))


COUNTRY_PROGRESS_ALL_SQL = _OBS + _GRID_SQL.format(
    entities="entities AS (SELECT DISTINCT country FROM obs)"
)


def month_start(month: str) -> Column:
    """First day of a month given as text such as ``2022-07``."""
    parts = parse_year_month(F.lit(month))
    return F.make_date(parts["year"], parts["month"], F.lit(1))


def single_country_progress(
    spark: SparkSession, source_dir: str, country: str | None = None, first_month: str = "2022-01", last_month: str = "2022-12"
) -> DataFrame:
    """One country's gap-filled totals and running sums from the first to the last
    of the months, on the calendar of all countries.

    Without a name it is the country with the greatest total; of several, the last
    by name.  The running sum starts with the calendar and not with the first month.
    """
    obs = inputs.observation_rows(spark, source_dir)
    greatest = F.max(F.struct("total_vaccinations_sum", "country")).getField("country")
    chosen = F.lit(country) if country is not None else obs.select(greatest).scalar()
    filled = ts.interpolate_linear(obs.filter(F.col("country") == chosen), calendar_source=obs)
    course = ts.running_total(filled, "country", "date_updated", "total_vaccinations_sum", "cumulative_vaccinations")
    day = F.col("date_updated")
    return course.filter((day >= month_start(first_month)) & (day <= F.last_day(month_start(last_month))))


SINGLE_COUNTRY_PROGRESS_SQL = "SELECT * FROM (" + _OBS + _GRID_SQL.format(
    entities="entities AS (SELECT country FROM obs ORDER BY total_vaccinations_sum DESC, country DESC LIMIT 1)"
) + ") WHERE year(date_updated) = 2022"


def dense_country_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per observed country and calendar day, NULL where unobserved."""
    return ts.densify(inputs.observation_rows(spark, source_dir))


DENSE_COUNTRY_CALENDAR_SQL = _OBS + """
, bounds AS (SELECT min(date_updated) AS lo, max(date_updated) AS hi FROM obs),
grid AS (
  SELECT country, CAST(unnest(generate_series((SELECT lo FROM bounds), (SELECT hi FROM bounds), INTERVAL 1 DAY))
                          AS DATE) AS date_updated
  FROM (SELECT DISTINCT country FROM obs))
SELECT g.country, g.date_updated, o.total_vaccinations_sum
FROM grid g LEFT JOIN obs o ON g.country = o.country AND g.date_updated = o.date_updated"""


def daily_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day between the earliest and latest observation, inclusive."""
    return ts.calendar(inputs.observation_rows(spark, source_dir))


DAILY_CALENDAR_SQL = _OBS + """
, bounds AS (SELECT min(date_updated) AS lo, max(date_updated) AS hi FROM obs)
SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_updated
FROM bounds WHERE lo IS NOT NULL"""


def vaccination_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest observed report date: exactly one row."""
    return ts.date_bounds(inputs.observation_rows(spark, source_dir))


VACCINATION_DATE_BOUNDS_SQL = _OBS + """
SELECT min(date_updated) AS first_date, max(date_updated) AS last_date FROM obs"""


def countries_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observed country with its first date and order of appearance."""
    return ts.rank_first_seen(inputs.observation_rows(spark, source_dir))


COUNTRIES_FIRST_SEEN_SQL = _OBS + """
SELECT country, first_date, CAST(row_number() OVER (ORDER BY first_date, country) AS INTEGER) AS position
FROM (SELECT country, min(date_updated) AS first_date FROM obs GROUP BY country)"""


def earliest_reporting_countries(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` countries whose first observation is earliest."""
    return ts.earliest_entities(inputs.observation_rows(spark, source_dir), n)


EARLIEST_REPORTING_COUNTRIES_SQL = _OBS + """
SELECT country, first_date, CAST(row_number() OVER (ORDER BY first_date, country) AS INTEGER) AS position
FROM (SELECT country, min(date_updated) AS first_date FROM obs GROUP BY country)
ORDER BY first_date, country LIMIT 5"""


def first_reports_per_country(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` observations of each country in date order."""
    obs = inputs.observation_rows(spark, source_dir)
    return ts.head_per_entity(obs, n).select(
        "country", "date_updated", "total_vaccinations_sum", F.col("position").cast("int")
    )


FIRST_REPORTS_PER_COUNTRY_SQL = _OBS + """
SELECT country, date_updated, total_vaccinations_sum, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY date_updated) AS position FROM obs)
WHERE position <= 10"""
