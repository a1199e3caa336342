"""Small feeds built in the tests.  All names and figures are made up."""

from __future__ import annotations

import datetime as dt

from epilake.sources.schemas import COUNTRY_POPULATION, DAILY_REPORTS, VACCINATION_REPORTS

ARRIVED = dt.datetime(2024, 2, 1, 12, 0, 0)


def vaccination_feed(spark, rows):
    """rows: (COUNTRY, WHO_REGION, DATE_UPDATED, TOTAL, FIRST_DOSE[, LAST, BOOSTER, ISO3, ingested_at])."""
    full = []
    for r in rows:
        country, region, date, total, first = r[:5]
        last = r[5] if len(r) > 5 else None
        booster = r[6] if len(r) > 6 else None
        iso3 = r[7] if len(r) > 7 else f"{country[:3].upper()}"
        arrived = r[8] if len(r) > 8 else ARRIVED
        full.append(
            (country, iso3, region, "REPORTING", date, total, first, None, None, last, None, None, None, None,
             booster, None, arrived)
        )
    return spark.createDataFrame(full, VACCINATION_REPORTS)


def daily_feed(spark, rows):
    """rows: (Date_reported, Country, WHO_region, New_deaths[, New_cases, Cum_cases, Cum_deaths, Admin_area,
    ingested_at, Country_code])."""
    full = []
    for r in rows:
        date, country, region, deaths = r[:4]
        cases = r[4] if len(r) > 4 else 0
        cum_cases = r[5] if len(r) > 5 else 0
        cum_deaths = r[6] if len(r) > 6 else 0
        area = r[7] if len(r) > 7 else None
        arrived = r[8] if len(r) > 8 else ARRIVED
        code = r[9] if len(r) > 9 else country[:2].upper()
        full.append((date, code, country, region, cases, cum_cases, deaths, cum_deaths, area, arrived))
    return spark.createDataFrame(full, DAILY_REPORTS)


def population_feed(spark, rows):
    """rows: (iso3, iso2, country, population)."""
    return spark.createDataFrame([(a, b, c, None, p, None, 2023) for a, b, c, p in rows], COUNTRY_POPULATION)


def write_feeds(folder: str, **frames) -> str:
    """Store feeds as ``<folder>/<name>.parquet`` so jobs can read them."""
    for name, df in frames.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder
