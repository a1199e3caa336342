"""Jobs that compare the course of the epidemic between countries: daily curves,
waves, groups of similar countries, and mortality beside vaccination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions import is_finite, per_population
from epilake.operators import coverage, curves
from epilake.operators.grouping import group_profiles
from epilake.operators.history import versions, with_periods
from epilake.operators.nowcast import estimate_final, reported_by_month_end
from epilake.operators.panel import two_way_slopes
from epilake.operators.peers import compare_with_peers
from epilake.operators.stats import latest_doses_per_100
from epilake.operators.upsert import (
    daily_current,
    daily_current_candidates,
    vaccination_current,
    vaccination_current_candidates,
)
from epilake.plans.sql_fragments import DAILY_CURRENT_CTE, DATED_DAILY_CTE, VACCINATION_CURRENT_CTE, with_ctes
from epilake.plans.vaccination import latest_status
from epilake.sources.feeds import country_population, daily_reports, population_by_year, vaccination_reports

#: Rows of the daily feed for each task that sorts days by country.
ROWS_PER_TASK = 125_000


def _current_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_current(daily_current_candidates(daily_reports(spark, source_dir)))


def _tasks(feed: DataFrame) -> int:
    """How many tasks share the days of a feed's countries."""
    return max(feed.sparkSession.sparkContext.defaultParallelism, feed.count() // ROWS_PER_TASK)


def _current_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return vaccination_current(vaccination_current_candidates(vaccination_reports(spark, source_dir)))


def comparable_daily_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per country code and day, whatever the rhythm of its reports, with
    a seven-day average."""
    return curves.comparable_days(_current_daily(spark, source_dir), tasks=_tasks(daily_reports(spark, source_dir)))


# Every report spread over its days, then every country over its own calendar.
COMPARABLE_DAYS_CTE = """
reports AS (
  SELECT country_code, admin_area, date_reported, CAST(sum(new_deaths) AS DOUBLE) AS deaths
  FROM daily_current WHERE new_deaths IS NOT NULL GROUP BY ALL),
covered AS (
  SELECT *, coalesce(lag(date_reported) OVER (PARTITION BY country_code, admin_area ORDER BY date_reported) + 1,
                     date_reported) AS first_day FROM reports),
shares AS (
  SELECT country_code, CAST(unnest(generate_series(first_day, date_reported, INTERVAL 1 DAY)) AS DATE) AS date,
         deaths / (date_reported - first_day + 1) AS deaths FROM covered),
calendar AS (
  SELECT country_code, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM shares GROUP BY country_code),
days AS (
  SELECT country_code, date, coalesce(sum(deaths), 0) AS new_deaths
  FROM calendar LEFT JOIN shares USING (country_code, date) GROUP BY ALL),
comparable AS (
  SELECT *, avg(new_deaths) OVER (PARTITION BY country_code ORDER BY date ROWS 6 PRECEDING) AS average_7d FROM days)"""

COMPARABLE_DAILY_DEATHS_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE, COMPARABLE_DAYS_CTE) + "SELECT * FROM comparable"


def death_waves(spark: SparkSession, source_dir: str, factor: float = 2.0, min_days: int = 28) -> DataFrame:
    """Each country's waves of deaths with start, peak, end and number of deaths."""
    return curves.waves(comparable_daily_deaths(spark, source_dir), factor, min_days)


DEATH_WAVES_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE, COMPARABLE_DAYS_CTE) + """
, marked AS (
  SELECT *, 2 * avg(new_deaths) OVER (PARTITION BY country_code) AS mark,
         1e-12 * max(abs(new_deaths)) OVER (PARTITION BY country_code) AS nothing FROM comparable),
high AS (
  SELECT *, average_7d > nothing AND average_7d - mark >= 1e-9 * greatest(abs(average_7d), abs(mark)) AS high FROM marked),
runs AS (
  SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY country_code ORDER BY date) AS run FROM high),
peaks AS (
  SELECT *, max(average_7d) OVER (PARTITION BY country_code, run) AS peak FROM runs WHERE high),
waves AS (
  SELECT country_code, min(date) AS start_date,
         min(date) FILTER (peak - average_7d < 1e-9 * peak) AS peak_date, max(date) AS end_date,
         max(average_7d) AS peak_average, sum(new_deaths) AS new_deaths
  FROM peaks GROUP BY country_code, run HAVING count(*) >= 28)
SELECT country_code, CAST(row_number() OVER (PARTITION BY country_code ORDER BY start_date) AS INTEGER) AS wave,
       start_date, peak_date, end_date, peak_average, new_deaths
FROM waves"""


def case_death_delay(spark: SparkSession, source_dir: str, max_delay: int = 42) -> DataFrame:
    """By how many days deaths follow cases in each country, and how many deaths
    100 cases led to."""
    current = _current_daily(spark, source_dir)
    both = curves.comparable_days(current, ["new_deaths", "new_cases"], _tasks(daily_reports(spark, source_dir)))
    return curves.best_delays(both, max_delay=max_delay)


CASE_DEATH_DELAY_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE, COMPARABLE_DAYS_CTE) + f"""
, cases AS (WITH {COMPARABLE_DAYS_CTE.replace("new_deaths", "new_cases")} SELECT * FROM comparable),
spans AS (SELECT country_code, min(date) AS first_day FROM cases GROUP BY country_code),
usable AS (
  SELECT d.* FROM comparable d JOIN spans s USING (country_code) JOIN cases c USING (country_code, date)
  WHERE d.date - 42 >= s.first_day),
delayed AS (
  SELECT country_code, CAST(unnest(generate_series(date, date + 42, INTERVAL 1 DAY)) AS DATE) AS date, date AS case_date,
         new_cases, average_7d AS cases_7d FROM cases),
fits AS (
  SELECT country_code, CAST(date - case_date AS INTEGER) AS delay, count(*) AS days,
         CASE WHEN stddev_pop(average_7d) > 1e-9 * max(abs(average_7d))
               AND stddev_pop(cases_7d) > 1e-9 * max(abs(cases_7d)) THEN corr(average_7d, cases_7d) END AS fit,
         CASE WHEN sum(new_cases) > 0 THEN 100 * sum(new_deaths) / sum(new_cases) END AS per_100
  FROM usable JOIN delayed USING (country_code, date) GROUP BY ALL),
best AS (SELECT country_code, max(days) AS days, max(fit) AS correlation FROM fits GROUP BY country_code),
chosen AS (
  SELECT country_code, min(delay) AS delay FROM fits JOIN best USING (country_code) WHERE fit >= correlation - 1e-6 GROUP BY ALL)
SELECT country_code, CAST(coalesce(b.days, 0) AS INTEGER) AS days, c.delay AS delay_days, correlation,
       per_100 AS deaths_per_100_cases
FROM (SELECT DISTINCT country_code FROM comparable) LEFT JOIN best b USING (country_code)
LEFT JOIN chosen c USING (country_code) LEFT JOIN fits f USING (country_code, delay)"""


def country_trajectory_groups(spark: SparkSession, source_dir: str, groups: int = 5) -> DataFrame:
    """Countries in groups whose deaths were spread over the quarters in a similar way."""
    return group_profiles(curves.quarterly_profiles(comparable_daily_deaths(spark, source_dir)), "country_code", groups).select(
        "country_code", "group", "distance", "profile"
    )


def mortality_by_vaccination_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Death rates by year and share of residents with a first dose."""
    candidates = daily_current_candidates(daily_reports(spark, source_dir))
    span = candidates.select(F.struct(F.min("date_reported").alias("first"), F.max("date_reported").alias("last"))).scalar()
    return coverage.mortality_by_coverage(
        daily_current(candidates), _current_reports(spark, source_dir), country_population(spark, source_dir), span
    )


# States the rule day by day: every country's latest report on every day.
MORTALITY_BY_VACCINATION_COVERAGE_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE, VACCINATION_CURRENT_CTE) + """
, calendar AS (
  SELECT CAST(unnest(generate_series(min(date_reported), max(date_reported), INTERVAL 1 DAY)) AS DATE) AS date
  FROM daily_current),
countries AS (SELECT iso3, iso2, population FROM country_population WHERE population > 0),
counted AS (
  SELECT iso3, date_updated AS date, max(persons_vaccinated_1plus_dose) AS persons FROM vacc_current
  WHERE isfinite(persons_vaccinated_1plus_dose) AND persons_vaccinated_1plus_dose > 0 GROUP BY ALL),
days AS (SELECT * FROM countries CROSS JOIN calendar),
covered AS (SELECT d.*, c.persons FROM days d ASOF LEFT JOIN counted c ON d.iso3 = c.iso3 AND d.date >= c.date),
deaths AS (
  SELECT country_code, date_reported AS date, sum(new_deaths) AS deaths FROM daily_current GROUP BY ALL),
banded AS (
  SELECT *, CAST(10 * least(10, floor(coalesce(10 * persons, 0) / population)) AS INTEGER) AS band
  FROM covered LEFT JOIN deaths ON iso2 = country_code AND covered.date = deaths.date)
SELECT CAST(year(date) AS INTEGER) AS year, band, count(*) AS country_days, CAST(sum(population) AS BIGINT) AS person_days,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS new_deaths,
       1000000.0 * coalesce(sum(deaths), 0) / sum(population) AS deaths_per_million_person_days
FROM banded GROUP BY 1, 2"""


def monthly_doses_given(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses given per country and month, and per day of the month."""
    return coverage.monthly_doses(_current_reports(spark, source_dir))


# States the rule day by day: a total for every day, then those of month ends.
MONTHLY_DOSES_GIVEN_SQL = with_ctes(VACCINATION_CURRENT_CTE) + """
, totals AS (
  SELECT country, who_region, date_updated AS date, total_vaccinations AS total,
         lead(date_updated) OVER w AS next_date, lead(total_vaccinations) OVER w AS next_total
  FROM vacc_current WHERE isfinite(total_vaccinations) WINDOW w AS (PARTITION BY country ORDER BY date_updated)),
regions AS (SELECT country, arg_max(who_region, date) AS who_region FROM totals GROUP BY country),
days AS (
  SELECT *, CAST(unnest(generate_series(date, coalesce(next_date - 1, last_day(date)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM totals),
levels AS (
  SELECT country, day, total + coalesce((next_total - total) * (day - date) / (next_date - date), 0) AS level
  FROM days WHERE day = last_day(day)),
given AS (
  SELECT country, day, level - lag(level, 1, 0) OVER (PARTITION BY country ORDER BY day) AS doses FROM levels)
SELECT country, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, who_region,
       doses AS doses_given, doses / day(day) AS doses_per_day
FROM given JOIN regions USING (country)"""


def yearly_population_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per 100,000 and doses per 100 residents of the same year."""
    return coverage.yearly_rates(
        _current_daily(spark, source_dir),
        _current_reports(spark, source_dir),
        country_population(spark, source_dir),
        population_by_year(spark, source_dir),
    )


YEARLY_POPULATION_RATES_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE, VACCINATION_CURRENT_CTE) + """
, years AS (SELECT year(date_reported) AS year FROM daily_current UNION SELECT year(date_updated) FROM vacc_current),
residents AS (SELECT iso3, year, max(population) AS population FROM population_by_year GROUP BY ALL),
deaths AS (
  SELECT country_code, year(date_reported) AS year, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM daily_current GROUP BY ALL),
doses AS (
  SELECT iso3, year(date_updated) AS year, total_vaccinations FROM vacc_current WHERE isfinite(total_vaccinations)
  QUALIFY row_number() OVER (
    PARTITION BY iso3, year(date_updated) ORDER BY date_updated DESC, total_vaccinations DESC) = 1)
SELECT p.iso3, CAST(y.year AS INTEGER) AS year, p.country, r.population, d.new_deaths,
       CASE WHEN r.population > 0 THEN 100000.0 * d.new_deaths / r.population END AS deaths_per_100k,
       v.total_vaccinations,
       CASE WHEN r.population > 0 THEN 100.0 * v.total_vaccinations / r.population END AS doses_per_100
FROM country_population p CROSS JOIN years y
LEFT JOIN residents r ON r.iso3 = p.iso3 AND r.year = y.year
LEFT JOIN deaths d ON d.country_code = p.iso2 AND d.year = y.year
LEFT JOIN doses v ON v.iso3 = p.iso3 AND v.year = y.year"""


def monthly_deaths_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per month as reported at each month end, with the final number
    estimated at that time."""
    feed = daily_reports(spark, source_dir)
    history = versions(with_periods(daily_current_candidates(feed)))
    return estimate_final(reported_by_month_end(history, feed.select(F.max("ingested_at")).scalar()))


# Builds the state of the feed anew for every month end.
MONTHLY_DEATHS_NOWCAST_SQL = with_ctes(DATED_DAILY_CTE) + """
, arrived AS (
  SELECT *, year(report_date) * 12 + month(report_date) - 1 AS m, year(ingested_at) * 12 + month(ingested_at) - 1 AS a
  FROM dated),
ends AS (
  SELECT unnest(generate_series((SELECT min(m) FROM arrived),
                                (SELECT max(year(ingested_at) * 12 + month(ingested_at) - 1) FROM daily_reports))) AS t),
state AS (
  SELECT t, m, New_deaths FROM ends JOIN arrived ON a <= t AND m <= t
  QUALIFY row_number() OVER (
    PARTITION BY t, Country, Admin_area, report_date
    ORDER BY ingested_at DESC, New_cases DESC NULLS LAST, New_deaths DESC NULLS LAST, Cumulative_cases DESC NULLS LAST,
             Cumulative_deaths DESC NULLS LAST, WHO_region DESC NULLS LAST, Country_code DESC NULLS LAST) = 1),
r AS (
  SELECT m, t, t - m AS k, CAST(coalesce(sum(New_deaths), 0) AS BIGINT) AS deaths
  FROM (SELECT DISTINCT m FROM arrived) JOIN ends ON t >= m LEFT JOIN state USING (m, t) GROUP BY ALL),
growth AS (
  SELECT ends.t, x.k AS j, CASE WHEN sum(x.deaths) > 0 THEN sum(y.deaths) / sum(x.deaths) ELSE 1 END AS g
  FROM ends JOIN r y ON y.t <= ends.t JOIN r x ON x.m = y.m AND x.k = y.k - 1 GROUP BY ends.t, x.k),
to_come AS (
  SELECT r.m, r.t, coalesce(product(g), 1) AS times FROM r LEFT JOIN growth ON growth.t = r.t AND j >= k GROUP BY r.m, r.t)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, CAST(k AS INTEGER) AS age, deaths AS reported_deaths,
       deaths * times AS estimated_deaths, last_value(deaths) OVER (
         PARTITION BY m ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_deaths
FROM r JOIN to_come USING (m, t)"""



def vaccination_effect_by_delay(spark: SparkSession, source_dir: str, delays: range = range(1, 7)) -> DataFrame:
    """By how much monthly death rates differ per percent of residents with a first
    dose one to six months before, apart from lasting differences between countries
    and from waves common to all."""
    panel = coverage.monthly_panel(
        _current_daily(spark, source_dir), _current_reports(spark, source_dir), country_population(spark, source_dir), delays
    )
    month = (12 * F.year("month") + F.month("month")).alias("month")
    columns = [f"coverage_{d}" for d in delays]
    points, slopes = two_way_slopes(panel.select("iso3", month, "rate", *columns), "iso3", "month", "rate", columns)
    rows = [(d, points, slope) for d, slope in zip(delays, slopes, strict=True)]
    return spark.createDataFrame(rows, "delay_months int, points long, slope double")


def peer_country_comparison(spark: SparkSession, source_dir: str, peers: int = 10) -> DataFrame:
    """Each country's deaths and doses per resident beside those of the countries
    most like it in population and density."""
    population = country_population(spark, source_dir)
    countries = population.where(is_finite("land_area_km2") & (F.col("land_area_km2") > 0) & (F.col("population") > 0))
    deaths = _current_daily(spark, source_dir).groupBy(F.col("country_code").alias("iso2")).agg(F.sum("new_deaths").alias("new_deaths"))
    doses = latest_doses_per_100(latest_status(vaccination_reports(spark, source_dir), population))
    measured = (
        countries.join(deaths, "iso2", "left")
        .join(doses, "iso3", "left")
        .select(
            "iso3", "population", (F.col("population") / F.col("land_area_km2")).alias("density"),
            per_population("new_deaths", "population", 100_000).alias("deaths_per_100k"), "doses_per_100",
        )
    )
    return compare_with_peers(measured, ["deaths_per_100k", "doses_per_100"], peers)


# Compares every country with every other.
PEER_COUNTRY_COMPARISON_SQL = with_ctes(DATED_DAILY_CTE, DAILY_CURRENT_CTE, VACCINATION_CURRENT_CTE) + """
, deaths AS (SELECT country_code, sum(new_deaths) AS new_deaths FROM daily_current GROUP BY 1),
latest AS (SELECT * FROM vacc_current QUALIFY row_number() OVER (PARTITION BY country ORDER BY date_updated DESC) = 1),
doses AS (
  SELECT iso3, 100.0 * total_vaccinations / population AS doses_per_100
  FROM latest JOIN country_population USING (iso3) WHERE population > 0 AND isfinite(total_vaccinations)
  QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY date_updated DESC, total_vaccinations DESC) = 1),
measured AS (
  SELECT iso3, population / land_area_km2 AS density, log10(population) AS x, log10(population / land_area_km2) AS y,
         100000.0 * new_deaths / population AS deaths_per_100k, doses_per_100
  FROM country_population LEFT JOIN deaths ON iso2 = country_code LEFT JOIN doses USING (iso3)
  WHERE population > 0 AND land_area_km2 > 0 AND isfinite(land_area_km2)),
pairs AS (
  SELECT a.iso3, b.iso3 AS peer, b.deaths_per_100k, b.doses_per_100, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
  FROM measured a JOIN measured b ON a.iso3 <> b.iso3),
nearest AS (
  SELECT *, row_number() OVER (PARTITION BY iso3 ORDER BY round(distance, 9), peer) AS rank FROM pairs QUALIFY rank <= 10),
peers AS (
  SELECT iso3, list(peer ORDER BY rank) AS peers, median(deaths_per_100k) AS peer_deaths_per_100k,
         median(doses_per_100) AS peer_doses_per_100
  FROM nearest GROUP BY iso3)
SELECT iso3, density, deaths_per_100k, doses_per_100, coalesce(peers, []) AS peers, peer_deaths_per_100k, peer_doses_per_100
FROM measured LEFT JOIN peers USING (iso3)"""
