"""The star schema that both feeds share, stored under ``gold/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake.config import run_root
from epilake.operators.shared_star import DOSES, check_references, shared_countries, shared_dates, shared_facts
from epilake.operators.upsert import (
    daily_current,
    daily_current_candidates,
    vaccination_current,
    vaccination_current_candidates,
)
from epilake.plans.sql_fragments import DAILY_CURRENT_CTE, DATED_DAILY_CTE, VACCINATION_CURRENT_CTE, WHITE_SPACE_SQL, with_ctes
from epilake.sources.feeds import country_population, daily_reports, vaccination_reports
from epilake.sources.tables import read_table, write_table

FACTS, COUNTRIES, DATES = "shared_fact", "shared_dim_country", "shared_dim_date"


def build_shared_star(daily: DataFrame, vaccinations: DataFrame, population: DataFrame, root: str) -> None:
    """Replace the three stored tables with those of both raw feeds, and check that
    every fact finds its country and its date exactly once."""
    spark = daily.sparkSession
    reports = vaccination_current(vaccination_current_candidates(vaccinations))
    current = daily_current(daily_current_candidates(daily))
    write_table(shared_facts(current, reports, population), root, "gold", FACTS)
    facts = read_table(spark, root, "gold", FACTS)
    write_table(shared_countries(facts, reports, population), root, "gold", COUNTRIES)
    write_table(shared_dates(facts), root, "gold", DATES)
    check_references(facts, read_table(spark, root, "gold", COUNTRIES), "iso3")
    check_references(facts, read_table(spark, root, "gold", DATES), "date")


def shared_star_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the shared star; return cases, deaths and doses by country, region and date."""
    root = root or run_root(spark, "shared_star_build")
    build_shared_star(
        daily_reports(spark, source_dir), vaccination_reports(spark, source_dir), country_population(spark, source_dir), root
    )
    regions = read_table(spark, root, "gold", COUNTRIES).select("iso3", "who_region")
    return (
        read_table(spark, root, "gold", FACTS)
        .join(regions, "iso3")
        .select("iso3", "date", "who_region", "new_cases", "new_deaths", *DOSES)
    )


SHARED_STAR_BUILD_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE, VACCINATION_CURRENT_CTE) + f"""
, named AS (SELECT trim(country, {WHITE_SPACE_SQL}) AS name, min(iso3) AS iso3 FROM vacc_current GROUP BY 1),
coded AS (SELECT iso2, min(iso3) AS iso3 FROM country_population GROUP BY 1),
daily AS (
  SELECT coalesce(c.iso3, n.iso3, 'Unknown') AS iso3, d.date_reported AS date,
         CAST(sum(d.new_cases) AS BIGINT) AS new_cases, CAST(sum(d.new_deaths) AS BIGINT) AS new_deaths
  FROM daily_current d LEFT JOIN coded c ON d.country_code = c.iso2
  LEFT JOIN named n ON trim(d.country, {WHITE_SPACE_SQL}) = n.name GROUP BY 1, 2),
doses AS (
  SELECT iso3, date_updated AS date, total_vaccinations, persons_vaccinated_1plus_dose, persons_last_dose,
         persons_booster_add_dose
  FROM vacc_current
  QUALIFY row_number() OVER (
    PARTITION BY iso3, date_updated
    ORDER BY total_vaccinations DESC NULLS LAST, persons_vaccinated_1plus_dose DESC NULLS LAST,
             persons_last_dose DESC NULLS LAST, persons_booster_add_dose DESC NULLS LAST) = 1),
regions AS (SELECT iso3, min(who_region) AS region FROM vacc_current WHERE who_region <> 'Unknown' GROUP BY 1)
SELECT iso3, date, coalesce(p.who_region, region, 'Unknown') AS who_region, new_cases, new_deaths,
       total_vaccinations, persons_vaccinated_1plus_dose, persons_last_dose, persons_booster_add_dose
FROM daily FULL JOIN doses USING (iso3, date)
LEFT JOIN country_population p USING (iso3) LEFT JOIN regions USING (iso3)"""
