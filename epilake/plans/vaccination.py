"""Vaccination reports over the Gold fact and star schema.

Each job is a function of ``(spark, source_dir)`` returning a lazy DataFrame;
the constant beside it states the same result in SQL over the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions import per_population
from epilake.functions.measures import is_finite
from epilake.operators import reports, star
from epilake.operators.reports import with_population
from epilake.operators.upsert import (
    latest_report_per_country,
    vaccination_current,
    vaccination_current_candidates,
)
from epilake.plans import inputs
from epilake.plans.sql_fragments import (
    DATE_DIMENSION_CTE,
    ENRICHED_FACT_CTE,
    FACT_CTE,
    SILVER_VACCINATIONS_CTE,
    VACCINATION_CURRENT_CTE,
    with_ctes,
)
from epilake.sources.feeds import country_population, vaccination_reports


def country_date_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of reported totals per country and report date (NULL date kept)."""
    return reports.total_by_country_date(inputs.fact_rows(spark, source_dir))


COUNTRY_DATE_TOTALS_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + """
SELECT country, date_updated, sum(total_vaccinations) AS total_vaccinations_sum
FROM fact GROUP BY country, date_updated"""


def yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of reported totals per report year, undated rows as a NULL year."""
    return reports.total_by_year(inputs.fact_rows(spark, source_dir))


YEARLY_TOTALS_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + """
SELECT CAST(year(date_updated) AS INTEGER) AS year, sum(total_vaccinations) AS total_vaccinations_sum
FROM fact GROUP BY 1"""


def region_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region totals for the region bar chart, largest first, labelled."""
    return reports.region_report(inputs.fact_rows(spark, source_dir))


REGION_REPORT_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + """
, totals AS (SELECT who_region, sum(total_vaccinations) AS total_vaccinations_sum FROM fact GROUP BY who_region)
SELECT who_region, total_vaccinations_sum,
       CAST(row_number() OVER (ORDER BY isnan(total_vaccinations_sum), total_vaccinations_sum DESC,
                               who_region) AS INTEGER) AS position,
       CASE WHEN isfinite(total_vaccinations_sum)
            THEN format('{:,}', CAST(trunc(total_vaccinations_sum) AS BIGINT)) END AS label
FROM totals"""


def yearly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly totals for the yearly chart: no NULL year, finite sums, labelled."""
    return reports.yearly_report(inputs.fact_rows(spark, source_dir))


YEARLY_REPORT_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + """
, totals AS (SELECT CAST(year(date_updated) AS INTEGER) AS year, sum(total_vaccinations) AS total_vaccinations_sum
             FROM fact GROUP BY 1)
SELECT year, total_vaccinations_sum,
       format('{:,}', CAST(round_even(total_vaccinations_sum, 0) AS BIGINT)) AS label
FROM totals WHERE year IS NOT NULL AND isfinite(total_vaccinations_sum)"""


def cumulative_yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total across years of the yearly report's sums."""
    return reports.cumulative_by_year(yearly_report(spark, source_dir).drop("label"))


CUMULATIVE_YEARLY_TOTALS_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + """
, totals AS (SELECT CAST(year(date_updated) AS INTEGER) AS year, sum(total_vaccinations) AS total_vaccinations_sum
             FROM fact GROUP BY 1)
SELECT year, total_vaccinations_sum,
       sum(total_vaccinations_sum) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_total
FROM totals WHERE year IS NOT NULL AND isfinite(total_vaccinations_sum)"""


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every enriched fact row with iso3 and calendar attributes attached."""
    return star.star_join(
        inputs.enriched_fact_rows(spark, source_dir),
        inputs.country_dimension(spark, source_dir),
        inputs.enriched_date_dimension(spark, source_dir),
    )


STAR_JOIN_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE, ENRICHED_FACT_CTE, DATE_DIMENSION_CTE) + """
, codes AS (SELECT country, who_region, min(iso3) AS iso3
            FROM (SELECT DISTINCT country, iso3, who_region FROM silver) GROUP BY country, who_region)
SELECT f.*, c.iso3, d.year, d.month, d.day, d.day_of_week, d.season, d.is_weekend
FROM fact_enriched f
LEFT JOIN codes c ON f.country IS NOT DISTINCT FROM c.country AND f.who_region IS NOT DISTINCT FROM c.who_region
LEFT JOIN dim_date_enriched d ON f.date_updated IS NOT DISTINCT FROM d.date_updated"""


def season_weekend_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report counts and dose sums by season and weekend flag."""
    return reports.season_weekend_totals(
        inputs.fact_rows(spark, source_dir), inputs.enriched_date_dimension(spark, source_dir)
    )


SEASON_WEEKEND_TOTALS_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE, DATE_DIMENSION_CTE) + """
SELECT d.season, d.is_weekend, count(*) AS reports, sum(f.total_vaccinations) AS total_vaccinations_sum
FROM fact f LEFT JOIN dim_date_enriched d ON f.date_updated IS NOT DISTINCT FROM d.date_updated
GROUP BY d.season, d.is_weekend"""


def vaccination_per_100(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses per 100 residents for each Silver vaccination row."""
    return reports.doses_per_100(
        inputs.silver_vaccination_rows(spark, source_dir), inputs.population(spark, source_dir)
    )


VACCINATION_PER_100_SQL = with_ctes(SILVER_VACCINATIONS_CTE) + """
SELECT s.country, s.iso3, s.date_updated, s.total_vaccinations, p.population,
       CASE WHEN p.population > 0 THEN 100.0 * s.total_vaccinations / p.population END AS doses_per_100
FROM silver s LEFT JOIN country_population p ON s.iso3 = p.iso3"""


def latest_status(reports_df: DataFrame, population: DataFrame) -> DataFrame:
    """Each country's latest current report with doses per 100 residents."""
    current = vaccination_current(vaccination_current_candidates(reports_df))
    latest = latest_report_per_country(current).select(
        "country",
        "iso3",
        "date_updated",
        "total_vaccinations",
        "persons_vaccinated_1plus_dose",
        "persons_booster_add_dose",
    )
    joined = with_population(latest, population, "iso3", "iso3")
    return joined.withColumn("doses_per_100", per_population("total_vaccinations", "population", 100))


def latest_vaccination_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's most recent current report with doses per 100 residents."""
    return latest_status(vaccination_reports(spark, source_dir), inputs.population(spark, source_dir))


LATEST_VACCINATION_STATUS_SQL = with_ctes(VACCINATION_CURRENT_CTE) + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY date_updated DESC) AS rn FROM vacc_current)
  WHERE rn = 1)
SELECT l.country, l.iso3, l.date_updated, l.total_vaccinations, l.persons_vaccinated_1plus_dose,
       l.persons_booster_add_dose, p.population,
       CASE WHEN p.population > 0 THEN 100.0 * l.total_vaccinations / p.population END AS doses_per_100
FROM latest l LEFT JOIN country_population p ON l.iso3 = p.iso3"""


def fact_preview_rows(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in a fixed order (a distributed top-k)."""
    order = [F.col("country").asc()] + [
        F.col(c).asc_nulls_first()
        for c in (
            "date_updated",
            "total_vaccinations",
            "persons_vaccinated_1plus_dose",
            "persons_last_dose",
            "persons_booster_add_dose",
        )
    ] + [F.col("who_region").asc()]
    return fact.orderBy(*order).limit(n)


# Identical rows may tie; any of them is a correct fifth row.
FACT_PREVIEW_SQL = with_ctes(SILVER_VACCINATIONS_CTE, FACT_CTE) + """
SELECT * FROM fact
ORDER BY country, date_updated NULLS FIRST, total_vaccinations NULLS FIRST,
         persons_vaccinated_1plus_dose NULLS FIRST, persons_last_dose NULLS FIRST,
         persons_booster_add_dose NULLS FIRST, who_region
LIMIT 5"""


# Doses per 100 residents below which a country is reported as a coverage gap.
COVERAGE_THRESHOLD_PER_100 = 100.0


def vaccination_coverage_gap(
    spark: SparkSession, source_dir: str, threshold: float = COVERAGE_THRESHOLD_PER_100
) -> DataFrame:
    """Countries whose latest current report gives fewer than ``threshold``
    doses per 100 residents, with the shortfall per 100 residents."""
    status = latest_vaccination_status(spark, source_dir)
    gap = status.filter(F.col("doses_per_100") < threshold)
    return gap.select(
        "country",
        "iso3",
        "date_updated",
        "doses_per_100",
        (F.lit(threshold) - F.col("doses_per_100")).alias("gap_per_100"),
    )


VACCINATION_COVERAGE_GAP_SQL = f"""
SELECT country, iso3, date_updated, doses_per_100, 100.0 - doses_per_100 AS gap_per_100
FROM ({LATEST_VACCINATION_STATUS_SQL})
WHERE doses_per_100 < 100.0"""


def target_dates(reports_df: DataFrame, population: DataFrame, targets: tuple[int, ...] = (10, 40, 70)) -> DataFrame:
    """When each populated country reached each percentage of residents with a
    complete primary series; a later, lower report does not undo it."""
    current = vaccination_current(vaccination_current_candidates(reports_df))
    reports_df = current.select("iso3", "date_updated", "persons_last_dose")
    countries = population.where("population > 0").select("iso3", "country", "who_region", "population")
    coverage = F.when(is_finite(F.col("persons_last_dose")), 100 * F.col("persons_last_dose") / F.col("population"))
    reached = [F.min(F.when(coverage >= t, F.col("date_updated"))).alias(f"reached_{t}") for t in targets]
    dates = (
        countries.join(reports_df, "iso3", "left")
        .groupBy("iso3", "country", "who_region")
        .agg(F.min("date_updated").alias("first_report"), *reached)
    )
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"reached_{t}").alias("reached_date")) for t in targets])
    return dates.select("iso3", "country", "who_region", "first_report", F.inline(rows)).select(
        "iso3", "target", "country", "who_region", "reached_date",
        F.date_diff("reached_date", "first_report").alias("days_needed"),
    )


def coverage_target_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each country reached 10, 40 and 70 percent complete coverage."""
    return target_dates(vaccination_reports(spark, source_dir), country_population(spark, source_dir))


COVERAGE_TARGET_DATES_SQL = with_ctes(VACCINATION_CURRENT_CTE) + """
, dates AS (
  SELECT p.iso3, t.target, p.country, p.who_region, min(v.date_updated) AS first_report,
         min(CASE WHEN isfinite(v.persons_last_dose) AND 100.0 * v.persons_last_dose / p.population >= t.target
                  THEN v.date_updated END) AS reached_date
  FROM country_population p CROSS JOIN (VALUES (10), (40), (70)) t(target)
  LEFT JOIN vacc_current v ON v.iso3 = p.iso3
  WHERE p.population > 0 GROUP BY ALL)
SELECT iso3, target, country, who_region, reached_date, CAST(reached_date - first_report AS INTEGER) AS days_needed
FROM dates"""
