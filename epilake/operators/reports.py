"""Aggregates and reports over the Gold fact and the Silver deaths table.

Every report is one lazy plan ending in a small, ordered DataFrame; the caller
chooses the action.  Grouped sums run as partial aggregates before the
shuffle, so hot keys are combined map-side.  Windows without ``partitionBy``
only appear over already-aggregated tables bounded by a category count
(regions, years).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import is_finite, per_population, whole_label, year_month_label
from epilake.operators.timeseries import progression

# Months of the monthly deaths chart: every second month from 2022-07 to 2024-01.
DEFAULT_MONTHS = (
    "2022-07",
    "2022-09",
    "2022-11",
    "2023-01",
    "2023-03",
    "2023-05",
    "2023-07",
    "2023-09",
    "2023-11",
    "2024-01",
)


# --- vaccination fact --------------------------------------------------------


def total_by_region(fact: DataFrame) -> DataFrame:
    """``total_vaccinations_sum`` per region (``Unknown`` is an ordinary value)."""
    return fact.groupBy("who_region").agg(F.sum("total_vaccinations").alias("total_vaccinations_sum"))


def avg_by_country(fact: DataFrame) -> DataFrame:
    """Plain mean of each country's cumulative total over its fact rows."""
    return fact.groupBy("country").agg(F.avg("total_vaccinations").alias("avg_total_vaccinations"))


def total_by_country_date(fact: DataFrame) -> DataFrame:
    """Sum of totals per (country, date), NULL dates kept as their own pair."""
    return fact.groupBy("country", "date_updated").agg(
        F.sum("total_vaccinations").alias("total_vaccinations_sum")
    )


def total_by_year(fact: DataFrame) -> DataFrame:
    """Sum of totals per report year, with a NULL-year group for undated rows."""
    return fact.groupBy(F.year("date_updated").alias("year")).agg(
        F.sum("total_vaccinations").alias("total_vaccinations_sum")
    )


def region_report(fact: DataFrame) -> DataFrame:
    """Region totals, largest first (NaN after every number, ties by region),
    with a thousands-separated label truncated toward zero."""
    totals = total_by_region(fact)
    s = F.col("total_vaccinations_sum")
    w = Window.orderBy(F.isnan(s).asc(), s.desc_nulls_last(), F.col("who_region").asc_nulls_last())
    return totals.select(
        "who_region",
        "total_vaccinations_sum",
        F.row_number().over(w).alias("position"),
        whole_label(s, "truncate").alias("label"),
    ).orderBy("position")


def yearly_report(fact: DataFrame) -> DataFrame:
    """Yearly totals without the NULL year or non-finite sums, labelled with
    the sum rounded half to even, in year order."""
    totals = total_by_year(fact)
    s = F.col("total_vaccinations_sum")
    return (
        totals.filter(F.col("year").isNotNull() & is_finite(s))
        .select("year", "total_vaccinations_sum", whole_label(s, "half_even").alias("label"))
        .orderBy("year")
    )


def cumulative_by_year(yearly: DataFrame) -> DataFrame:
    """Running total of the yearly sums across years (input: ``yearly_report``)."""
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select(
        "year",
        "total_vaccinations_sum",
        F.sum("total_vaccinations_sum").over(w).alias("cumulative_total"),
    ).orderBy("year")


def season_weekend_totals(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Report counts and dose sums per (season, is_weekend) through the date
    dimension.

    The fact is first reduced to one row per date (a partial aggregate), so
    the join with the date dimension only sees one row per observed date.
    """
    per_date = fact.groupBy("date_updated").agg(
        F.count(F.lit(1)).alias("_reports"), F.sum("total_vaccinations").alias("_total")
    )
    cal = dates.select(F.col("date_updated").alias("_d"), "season", "is_weekend")
    joined = per_date.join(cal, per_date["date_updated"].eqNullSafe(cal["_d"]), "left")
    return joined.groupBy("season", "is_weekend").agg(
        F.sum("_reports").alias("reports"), F.sum("_total").alias("total_vaccinations_sum")
    )


def with_population(rows: DataFrame, population: DataFrame, code: str, pop_code: str) -> DataFrame:
    """Left-join ``population`` (a table of unique codes) on an exact code.

    The population table grows with the number of countries, so no broadcast
    is forced: Spark broadcasts it when its measured size allows, and uses a
    sort-merge join otherwise.
    """
    pop = population.select(F.col(pop_code).alias("_pop_code"), "population")
    return rows.join(pop, rows[code] == pop["_pop_code"], "left").drop("_pop_code")


def doses_per_100(silver: DataFrame, population: DataFrame) -> DataFrame:
    """Doses per 100 residents for each Silver row, population looked up by iso3."""
    rows = silver.select("country", "iso3", "date_updated", "total_vaccinations")
    joined = with_population(rows, population, "iso3", "iso3")
    return joined.withColumn(
        "doses_per_100", per_population("total_vaccinations", "population", 100)
    )


# --- deaths ------------------------------------------------------------------


def deaths_by_day(silver: DataFrame, key: str | None) -> DataFrame:
    """Deaths per (key, date); a NULL sum where every value is NULL."""
    keys = ([key] if key else []) + ["date_updated"]
    return silver.groupBy(*keys).agg(F.sum("new_deaths").alias("daily_new_deaths"))


def deaths_by_month(silver: DataFrame, by_region: bool = False) -> DataFrame:
    """Worldwide (or per-region) deaths per calendar month."""
    keys = (["who_region"] if by_region else []) + [
        F.year("date_updated").alias("year"),
        F.month("date_updated").alias("month"),
    ]
    return silver.groupBy(*keys).agg(F.sum("new_deaths").alias("monthly_new_deaths"))


def month_keys(months) -> list[tuple[int, int]]:
    """Sorted distinct (year, month) pairs of ``yyyy-MM`` texts."""
    keys = sorted({(int(m[:4]), int(m[5:7])) for m in months})
    if not keys:
        raise ValueError("months must name at least one yyyy-MM month")
    return keys


def report_text_range(months) -> tuple[str, str]:
    """Half-open text range ``[first day, day after the last month)`` of the
    months.  Valid ``yyyy-MM-dd`` texts sort like their dates, so this range
    can prefilter raw report dates at the Parquet scan before parsing."""
    keys = month_keys(months)
    (y0, m0), (y1, m1) = keys[0], keys[-1]
    y_after, m_after = (y1 + 1, 1) if m1 == 12 else (y1, m1 + 1)
    return f"{y0:04d}-{m0:02d}-01", f"{y_after:04d}-{m_after:02d}-01"


def monthly_deaths_report(silver: DataFrame, months=DEFAULT_MONTHS) -> DataFrame:
    """Deaths of the chosen ``yyyy-MM`` months, labelled and in month order.

    Months without rows give no row.  The month list is a literal ``isin``
    predicate; a date range around it is applied first, so when Silver is a
    stored table, Parquet row groups outside the range are skipped.
    """
    keys = month_keys(months)
    first = F.make_date(F.lit(keys[0][0]), F.lit(keys[0][1]), F.lit(1))
    last_y, last_m = keys[-1]
    after = F.add_months(F.make_date(F.lit(last_y), F.lit(last_m), F.lit(1)), 1)
    d = F.col("date_updated")
    in_range = silver.filter((d >= first) & (d < after))
    codes = [y * 100 + m for y, m in keys]
    monthly = deaths_by_month(in_range).filter((F.col("year") * 100 + F.col("month")).isin(codes))
    return monthly.select(
        "year",
        "month",
        year_month_label("year", "month").alias("year_month"),
        "monthly_new_deaths",
    ).orderBy("year", "month")


def cumulative_deaths(silver: DataFrame, key: str) -> DataFrame:
    """Daily deaths and their running total per ``key`` by report date.

    The running sum skips NULL days and stays NULL until a first non-NULL
    value; negative corrections lower it.
    """
    daily = deaths_by_day(silver, key)
    w = Window.partitionBy(key).orderBy("date_updated").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_deaths", F.sum("daily_new_deaths").over(w))


def deaths_progression(silver: DataFrame) -> DataFrame:
    """Daily deaths per country and the change since its previous reported date."""
    daily = deaths_by_day(silver, "country")
    return progression(daily, "country", "date_updated", "daily_new_deaths", "change_from_previous")


def deaths_per_100k(dated_daily: DataFrame, population: DataFrame) -> DataFrame:
    """Total deaths per 100,000 residents for each country code.

    Both sides are aggregated to one row per code before the join.
    """
    deaths = dated_daily.groupBy(F.col("Country_code").alias("country_code")).agg(
        F.sum("New_deaths").alias("total_new_deaths")
    )
    pop = population.groupBy(F.col("iso2").alias("_code")).agg(F.sum("population").alias("population"))
    joined = deaths.join(pop, deaths["country_code"] == pop["_code"], "left").drop("_code")
    both = F.col("total_new_deaths").isNotNull() & F.col("population").isNotNull()
    return joined.withColumn(
        "deaths_per_100k",
        F.when(both, per_population("total_new_deaths", "population", 100000)),
    )


def vaccination_vs_mortality(obs: DataFrame, silver_deaths_rows: DataFrame) -> DataFrame:
    """Each country's latest observed total beside its total deaths (exact name).

    Both sides are reduced to one row per country before the join; countries
    only in the deaths feed give no row.
    """
    latest = obs.groupBy("country").agg(
        F.max("date_updated").alias("latest_date"),
        F.max_by("total_vaccinations_sum", "date_updated").alias("latest_total_vaccinations"),
    )
    deaths = silver_deaths_rows.groupBy(F.col("country").alias("_dc")).agg(
        F.sum("new_deaths").alias("total_new_deaths")
    )
    return latest.join(deaths, latest["country"] == deaths["_dc"], "left").drop("_dc")


def case_fatality(dated_daily: DataFrame) -> DataFrame:
    """Cases, deaths and deaths per 100 cases per region and calendar month.

    Input: daily rows with a valid ``report_date``; NULL counts are skipped,
    and the ratio is NULL unless the month's cases are positive.
    """
    d = F.col("report_date")
    monthly = dated_daily.groupBy(
        F.col("WHO_region").alias("who_region"), F.year(d).alias("year"), F.month(d).alias("month")
    ).agg(F.sum("New_cases").alias("new_cases"), F.sum("New_deaths").alias("new_deaths"))
    return monthly.withColumn(
        "deaths_per_100_cases", per_population("new_deaths", "new_cases", 100)
    )


def weekly_totals(dated_daily: DataFrame) -> DataFrame:
    """Cases, deaths and row counts per country and Monday-to-Sunday week."""
    week_start = F.date_trunc("week", F.col("report_date")).cast("date")
    return dated_daily.groupBy(F.col("Country").alias("country"), week_start.alias("week_start")).agg(
        F.sum("New_cases").alias("new_cases"),
        F.sum("New_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("rows"),
    )
