"""One star schema for cases, deaths and vaccinations: facts by country code and
date, whichever feed they come from, and a dimension for each of the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions import date_parts
from epilake.operators.cleaning import WHITE_SPACE

UNKNOWN = "Unknown"

DOSES = ("total_vaccinations", "persons_vaccinated_1plus_dose", "persons_last_dose", "persons_booster_add_dose")


def shared_facts(current: DataFrame, reports: DataFrame, countries: DataFrame) -> DataFrame:
    """Cases, deaths and doses per ``iso3`` and ``date``.

    Daily rows name no ``iso3``.  They take that of the country with their
    two-letter code, else that of a report with their country's name, else
    ``Unknown``, so each is counted once.  Of several reports for a date the
    greatest holds.
    """
    # Days are summed up before the joins: a country with many areas is one row a day.
    days = current.groupBy("country_code", "country", F.col("date_reported").alias("date")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )
    by_code = countries.groupBy(F.col("iso2").alias("country_code")).agg(F.min("iso3").alias("_by_code"))
    by_name = reports.groupBy(F.btrim("country", F.lit(WHITE_SPACE)).alias("_name")).agg(F.min("iso3").alias("_by_name"))
    daily = (
        days.withColumn("_name", F.btrim("country", F.lit(WHITE_SPACE)))
        .join(by_code, "country_code", "left")
        .join(by_name, "_name", "left")
        .groupBy(F.coalesce("_by_code", "_by_name", F.lit(UNKNOWN)).alias("iso3"), "date")
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    )
    doses = reports.groupBy("iso3", F.col("date_updated").alias("date")).agg(F.max(F.struct(*DOSES)).alias("_doses"))
    return daily.join(doses, ["iso3", "date"], "full").select("iso3", "date", "new_cases", "new_deaths", "_doses.*")


def shared_countries(facts: DataFrame, reports: DataFrame, countries: DataFrame) -> DataFrame:
    """Code, name and region of every ``iso3`` of the facts, once.

    The population table comes first and the country's reports second; what
    neither knows is ``Unknown``, and a two-letter code only the first knows.
    """
    known = countries.groupBy("iso3").agg(
        F.min("iso2").alias("iso2"), F.min("country").alias("_country"), F.min("who_region").alias("_region")
    )
    region = F.when(F.col("who_region") != UNKNOWN, F.col("who_region"))
    reported = reports.groupBy("iso3").agg(F.min("country").alias("_reported_country"), F.min(region).alias("_reported_region"))
    return (
        facts.select("iso3").distinct()
        .join(known, "iso3", "left")
        .join(reported, "iso3", "left")
        .select(
            "iso3", "iso2",
            F.coalesce("_country", "_reported_country", F.lit(UNKNOWN)).alias("country"),
            F.coalesce("_region", "_reported_region", F.lit(UNKNOWN)).alias("who_region"),
        )
    )


def shared_dates(facts: DataFrame) -> DataFrame:
    """Every date of the facts, once, with year, month and day."""
    return facts.select("date").distinct().withColumns(date_parts("date"))


def check_references(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Fails unless every ``key`` of the facts occurs exactly once in the dimension."""
    rows = dimension.groupBy(key).agg(F.count("*").alias("rows"))
    wrong = facts.select(key).distinct().join(rows, key, "left").where("rows IS NULL OR rows > 1").take(1)
    if wrong:
        raise ValueError(f"{key} {wrong[0][key]!r} occurs {wrong[0]['rows'] or 0} times in its dimension")
