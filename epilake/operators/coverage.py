"""Vaccination coverage over time, and measures that depend on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import is_finite, per_population
from epilake.operators.asof import join_as_of


def coverage_steps(countries: DataFrame, reports: DataFrame) -> DataFrame:
    """``iso3``, ``population``, ``date`` and ``persons``: from each date on, so
    many residents had a first dose, until the country's next row.

    A row with a NULL date and nobody stands for the time before the first
    report.  Counts that are not finite and above 0 are ignored; of several on
    a date, the greatest holds.
    """
    persons = F.col("persons_vaccinated_1plus_dose")
    counted = reports.where(is_finite(persons) & (persons > 0)).groupBy("iso3", F.col("date_updated").alias("date"))
    before = countries.select("iso3", "population", F.lit(None).cast("date").alias("date"), F.lit(0.0).alias("persons"))
    reported = counted.agg(F.max(persons).alias("persons")).join(countries.select("iso3", "population"), "iso3")
    return before.unionByName(reported)


def _band(persons: str, population: str) -> Column:
    """Residents with a first dose in percent, rounded down to tens, at most 100."""
    tens = F.floor(10 * F.col(persons) / F.col(population))
    return (10 * F.least(tens, F.lit(10))).cast("int")


def mortality_by_coverage(current: DataFrame, reports: DataFrame, population: DataFrame, span: Column) -> DataFrame:
    """Deaths per million person-days by calendar year and band of coverage.

    ``current`` and ``reports`` are the current daily rows and vaccination
    reports, ``span`` a struct with the ``first`` and ``last`` day to count.
    Days without a report count with the coverage last reported.
    """
    countries = population.where("population > 0").select("iso3", "iso2", "population")
    steps = coverage_steps(countries, reports)

    # Days of a country under the same report are counted, not listed.
    following = F.lead("date").over(Window.partitionBy("iso3").orderBy(F.col("date").asc_nulls_first()))
    periods = steps.select(
        "population",
        _band("persons", "population").alias("band"),
        F.greatest("date", span.getField("first")).alias("start"),
        F.least(F.date_sub(following, 1), span.getField("last")).alias("end"),
    ).where("start <= end")
    years = periods.withColumn("year", F.explode(F.sequence(F.year("start"), F.year("end"))))
    start, end = F.greatest("start", F.make_date("year", F.lit(1), F.lit(1))), F.least("end", F.make_date("year", F.lit(12), F.lit(31)))
    days = years.withColumn("days", (F.date_diff(end, start) + 1).cast("long"))
    exposed = days.groupBy("year", "band").agg(
        F.sum("days").alias("country_days"), F.sum(F.col("days") * F.col("population")).alias("person_days")
    )

    deaths = current.groupBy("country_code", F.col("date_reported").alias("date")).agg(F.sum("new_deaths").alias("deaths"))
    by_country = deaths.join(countries, deaths.country_code == countries.iso2).select("iso3", "population", "date", "deaths")
    covered = join_as_of(by_country, steps, "iso3", "date", "persons")
    died = covered.groupBy(F.year("date").alias("year"), _band("persons", "population").alias("band")).agg(
        F.sum("deaths").alias("deaths")
    )
    return exposed.join(died, ["year", "band"], "left").select(
        "year", "band", "country_days", "person_days",
        F.coalesce("deaths", F.lit(0)).alias("new_deaths"),
        (1_000_000.0 * F.coalesce("deaths", F.lit(0)) / F.col("person_days")).alias("deaths_per_million_person_days"),
    )


def monthly_panel(current: DataFrame, reports: DataFrame, population: DataFrame, delays: range) -> DataFrame:
    """Deaths per million residents and day for each country and ``month`` with any
    count, as ``rate``, and for each delay the coverage in percent so many months
    before, on the last day of that month, as ``coverage_<delay>``."""
    countries = population.where("population > 0").select("iso3", "iso2", "population")
    deaths = current.groupBy("country_code", F.trunc("date_reported", "month").alias("month")).agg(F.sum("new_deaths").alias("deaths"))
    counted = deaths.where("deaths IS NOT NULL").join(countries, deaths.country_code == countries.iso2)
    rate = 1_000_000.0 * F.col("deaths") / (F.col("population") * F.dayofmonth(F.last_day("month")))
    before = counted.select(
        "iso3", "population", "month", rate.alias("rate"), F.explode(F.array(*map(F.lit, delays))).alias("delay")
    ).withColumn("date", F.last_day(F.add_months("month", -F.col("delay"))))
    covered = join_as_of(before, coverage_steps(countries, reports), "iso3", "date", "persons")
    percent = 100.0 * F.col("persons") / F.col("population")
    return covered.groupBy("iso3", "month").agg(
        F.first("rate").alias("rate"), *[F.max(F.when(F.col("delay") == d, percent)).alias(f"coverage_{d}") for d in delays]
    )


def monthly_doses(reports: DataFrame) -> DataFrame:
    """Doses given per country and month, from running totals at irregular dates.

    A total between two reports lies on the line between them.  Only the ends of
    months are worked out: each report gives those before the next report.
    """
    by_date = Window.partitionBy("country").orderBy("date_updated")
    finite = reports.where(is_finite("total_vaccinations"))
    nexts = finite.select(
        "country", "who_region", F.col("date_updated").alias("date"), F.col("total_vaccinations").alias("total"),
        F.lead("date_updated").over(by_date).alias("next_date"),
        F.lead("total_vaccinations").over(by_date).alias("next_total"),
    )
    first, last = F.trunc("date", "month"), F.coalesce(F.add_months(F.trunc("next_date", "month"), -1), F.trunc("date", "month"))
    ends = (
        nexts.withColumns({"_first": first, "_last": last})
        .where("_first <= _last")
        .withColumn("month", F.explode(F.expr("sequence(_first, _last, interval 1 month)")))
    )
    days = F.date_diff(F.last_day("month"), "date")
    slope = (F.col("next_total") - F.col("total")) / F.date_diff("next_date", "date")
    level = F.when(F.col("next_date").isNull(), F.col("total")).otherwise(F.col("total") + slope * days)
    by_month = Window.partitionBy("country").orderBy("month")
    given = F.col("level") - F.lag("level", 1, 0.0).over(by_month)
    region = F.max_by("who_region", "date").over(Window.partitionBy("country"))
    return (
        ends.withColumn("level", level)
        .select(
            "country", F.year("month").alias("year"), F.month("month").alias("month"),
            region.alias("who_region"), given.alias("doses_given"), F.dayofmonth(F.last_day("month")).alias("_days"),
        )
        .withColumn("doses_per_day", F.col("doses_given") / F.col("_days"))
        .drop("_days")
    )


def yearly_rates(current: DataFrame, reports: DataFrame, countries: DataFrame, yearly: DataFrame) -> DataFrame:
    """Deaths and doses per resident for every country and year with any report,
    by the population of that year (``yearly``)."""
    deaths = current.groupBy("country_code", F.year("date_reported").alias("year")).agg(F.sum("new_deaths").alias("new_deaths"))
    dated = reports.select("iso3", "date_updated", F.year("date_updated").alias("year"), "total_vaccinations")
    latest = F.max(F.struct("date_updated", "total_vaccinations")).getField("total_vaccinations")
    doses = dated.where(is_finite("total_vaccinations")).groupBy("iso3", "year").agg(latest.alias("total_vaccinations"))
    residents = yearly.groupBy("iso3", "year").agg(F.max("population").alias("population"))
    years = deaths.select("year").union(dated.select("year")).select(F.collect_set("year")).scalar()
    grid = countries.select("iso3", "iso2", "country").withColumn("year", F.explode(years))
    return (
        grid.join(residents, ["iso3", "year"], "left")
        .join(deaths.withColumnRenamed("country_code", "iso2"), ["iso2", "year"], "left")
        .join(doses, ["iso3", "year"], "left")
        .select(
            "iso3", "year", "country", "population", "new_deaths",
            per_population("new_deaths", "population", 100_000).alias("deaths_per_100k"),
            "total_vaccinations",
            per_population("total_vaccinations", "population", 100).alias("doses_per_100"),
        )
    )
