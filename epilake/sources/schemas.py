"""Declared schemas of the raw feeds, so no read pays for schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DAILY_REPORTS = StructType(
    [
        StructField("Date_reported", StringType()),
        StructField("Country_code", StringType()),
        StructField("Country", StringType()),
        StructField("WHO_region", StringType()),
        StructField("New_cases", LongType()),
        StructField("Cumulative_cases", LongType()),
        StructField("New_deaths", LongType()),
        StructField("Cumulative_deaths", LongType()),
        StructField("Admin_area", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

VACCINATION_REPORTS = StructType(
    [
        StructField("COUNTRY", StringType()),
        StructField("ISO3", StringType()),
        StructField("WHO_REGION", StringType()),
        StructField("DATA_SOURCE", StringType()),
        StructField("DATE_UPDATED", StringType()),
        StructField("TOTAL_VACCINATIONS", DoubleType()),
        StructField("PERSONS_VACCINATED_1PLUS_DOSE", DoubleType()),
        StructField("TOTAL_VACCINATIONS_PER100", DoubleType()),
        StructField("PERSONS_VACCINATED_1PLUS_DOSE_PER100", DoubleType()),
        StructField("PERSONS_LAST_DOSE", DoubleType()),
        StructField("PERSONS_LAST_DOSE_PER100", DoubleType()),
        StructField("VACCINES_USED", StringType()),
        StructField("FIRST_VACCINE_DATE", StringType()),
        StructField("NUMBER_VACCINES_TYPES_USED", StringType()),
        StructField("PERSONS_BOOSTER_ADD_DOSE", DoubleType()),
        StructField("PERSONS_BOOSTER_ADD_DOSE_PER100", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)

COUNTRY_POPULATION = StructType(
    [
        StructField("iso3", StringType()),
        StructField("iso2", StringType()),
        StructField("country", StringType()),
        StructField("who_region", StringType()),
        StructField("population", LongType()),
        StructField("land_area_km2", DoubleType()),
        StructField("census_year", IntegerType()),
    ]
)

POPULATION_BY_YEAR = StructType(
    [
        StructField("iso3", StringType()),
        StructField("year", IntegerType()),
        StructField("population", LongType()),
    ]
)

FEEDS = {
    "daily_reports": DAILY_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "country_population": COUNTRY_POPULATION,
    "population_by_year": POPULATION_BY_YEAR,
}
