"""Reference SQL building blocks (DuckDB dialect) shared by the jobs' SQL.

Each job module states, next to its Spark plan, one SQL query over the raw
feeds registered as views ``daily_reports``, ``vaccination_reports`` and
``country_population``.  The tests run that SQL in DuckDB and compare it
with the Spark result, as an independent statement of what the job returns.
"""

from __future__ import annotations

# White space trimmed from names: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def strict_date_sql(col: str) -> str:
    """Text exactly yyyy-MM-dd naming a real day, as a DATE; else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


SILVER_VACCINATIONS_CTE = f"""
silver AS (
  SELECT COUNTRY AS country, ISO3 AS iso3, coalesce(WHO_REGION, 'Unknown') AS who_region,
         {strict_date_sql('DATE_UPDATED')} AS date_updated,
         TOTAL_VACCINATIONS AS total_vaccinations,
         PERSONS_VACCINATED_1PLUS_DOSE AS persons_vaccinated_1plus_dose,
         TOTAL_VACCINATIONS_PER100 AS total_vaccinations_per100,
         PERSONS_VACCINATED_1PLUS_DOSE_PER100 AS persons_vaccinated_1plus_dose_per100,
         PERSONS_LAST_DOSE AS persons_last_dose,
         PERSONS_LAST_DOSE_PER100 AS persons_last_dose_per100,
         {strict_date_sql('FIRST_VACCINE_DATE')} AS first_vaccine_date,
         PERSONS_BOOSTER_ADD_DOSE AS persons_booster_add_dose,
         PERSONS_BOOSTER_ADD_DOSE_PER100 AS persons_booster_add_dose_per100,
         ingested_at
  FROM vaccination_reports
  WHERE TOTAL_VACCINATIONS IS NOT NULL
)"""

FACT_CTE = """
fact AS (
  SELECT country, who_region, date_updated, total_vaccinations,
         persons_vaccinated_1plus_dose, persons_last_dose, persons_booster_add_dose
  FROM silver
)"""

OBSERVATIONS_CTE = """
obs AS (
  SELECT country, date_updated, total_vaccinations_sum FROM (
    SELECT country, date_updated, sum(total_vaccinations) AS total_vaccinations_sum
    FROM fact WHERE date_updated IS NOT NULL GROUP BY country, date_updated)
  WHERE total_vaccinations_sum IS NOT NULL AND NOT isnan(total_vaccinations_sum)
)"""

DATE_DIMENSION_CTE = """
dim_date AS (
  SELECT date_updated,
         CAST(year(date_updated) AS INTEGER) AS year,
         CAST(month(date_updated) AS INTEGER) AS month,
         CAST(day(date_updated) AS INTEGER) AS day
  FROM (SELECT DISTINCT date_updated FROM silver)
),
dim_date_enriched AS (
  SELECT *,
         CASE WHEN month BETWEEN 3 AND 5 THEN 'Spring'
              WHEN month BETWEEN 6 AND 8 THEN 'Summer'
              WHEN month BETWEEN 9 AND 11 THEN 'Fall'
              ELSE 'Winter' END AS season,
         coalesce(day_of_week IN (1, 7), false) AS is_weekend
  FROM (SELECT *, CAST(dayofweek(date_updated) + 1 AS INTEGER) AS day_of_week FROM dim_date)
)"""

ENRICHED_FACT_CTE = """
fact_enriched AS (
  SELECT country, who_region, date_updated, total_vaccinations,
         persons_vaccinated_1plus_dose, persons_last_dose, persons_booster_add_dose,
         total_vaccinations - lag(total_vaccinations) OVER (
           PARTITION BY country
           ORDER BY date_updated ASC NULLS FIRST, total_vaccinations ASC NULLS FIRST,
                    persons_vaccinated_1plus_dose ASC NULLS FIRST, persons_last_dose ASC NULLS FIRST,
                    persons_booster_add_dose ASC NULLS FIRST, who_region ASC NULLS FIRST
         ) AS progression_vaccinations,
         CASE WHEN persons_vaccinated_1plus_dose > 0
              THEN total_vaccinations / persons_vaccinated_1plus_dose END AS vaccination_ratio
  FROM fact
)"""

SILVER_DEATHS_CTE = f"""
deaths AS (
  SELECT * FROM (
    SELECT Country AS country, WHO_region AS who_region, New_deaths AS new_deaths,
           {strict_date_sql('Date_reported')} AS date_updated
    FROM daily_reports)
  WHERE date_updated IS NOT NULL
)"""

DATED_DAILY_CTE = f"""
dated AS (
  SELECT * FROM (SELECT *, {strict_date_sql('Date_reported')} AS report_date FROM daily_reports)
  WHERE report_date IS NOT NULL
)"""

DAILY_CURRENT_CTE = """
daily_current AS (
  SELECT country, admin_area, date_reported, country_code, who_region, new_cases,
         cumulative_cases, new_deaths, cumulative_deaths, ingested_at
  FROM (
    SELECT Country AS country, Admin_area AS admin_area, report_date AS date_reported,
           Country_code AS country_code, WHO_region AS who_region, New_cases AS new_cases,
           Cumulative_cases AS cumulative_cases, New_deaths AS new_deaths,
           Cumulative_deaths AS cumulative_deaths, ingested_at,
           row_number() OVER (
             PARTITION BY Country, Admin_area, report_date
             ORDER BY ingested_at DESC NULLS LAST, New_cases DESC NULLS LAST,
                      New_deaths DESC NULLS LAST, Cumulative_cases DESC NULLS LAST,
                      Cumulative_deaths DESC NULLS LAST, WHO_region DESC NULLS LAST,
                      Country_code DESC NULLS LAST) AS rn
    FROM dated)
  WHERE rn = 1
)"""

VACCINATION_CURRENT_CTE = f"""
vacc_current AS (
  SELECT country, date_updated, iso3, who_region, total_vaccinations,
         persons_vaccinated_1plus_dose, persons_last_dose, persons_booster_add_dose, ingested_at
  FROM (
    SELECT COUNTRY AS country, d AS date_updated, ISO3 AS iso3,
           coalesce(WHO_REGION, 'Unknown') AS who_region,
           TOTAL_VACCINATIONS AS total_vaccinations,
           PERSONS_VACCINATED_1PLUS_DOSE AS persons_vaccinated_1plus_dose,
           PERSONS_LAST_DOSE AS persons_last_dose,
           PERSONS_BOOSTER_ADD_DOSE AS persons_booster_add_dose, ingested_at,
           row_number() OVER (
             PARTITION BY COUNTRY, d
             ORDER BY ingested_at DESC NULLS LAST, TOTAL_VACCINATIONS DESC NULLS LAST,
                      PERSONS_VACCINATED_1PLUS_DOSE DESC NULLS LAST, PERSONS_LAST_DOSE DESC NULLS LAST,
                      PERSONS_BOOSTER_ADD_DOSE DESC NULLS LAST, ISO3 DESC NULLS LAST,
                      WHO_REGION DESC NULLS LAST) AS rn
    FROM (SELECT *, {strict_date_sql('DATE_UPDATED')} AS d FROM vaccination_reports)
    WHERE TOTAL_VACCINATIONS IS NOT NULL AND d IS NOT NULL)
  WHERE rn = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
