"""Current-row tables: one row per business key, later arrivals winning.

The winner of a key is the row with the greatest ordering struct (arrival
time first, then the listed tie-breakers, NULL lowest and NaN above every
number).  ``max`` over a struct is associative and commutative, so merging
batches in any order, or the same batch twice, gives the same table, and it
runs as a partial aggregate: copies of a hot key are reduced map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions import parse_date

DAILY_CURRENT_COLUMNS = (
    "country",
    "admin_area",
    "date_reported",
    "country_code",
    "who_region",
    "new_cases",
    "cumulative_cases",
    "new_deaths",
    "cumulative_deaths",
    "ingested_at",
)
DAILY_KEY = ("country", "admin_area", "date_reported")
DAILY_ORDER = (
    "ingested_at",
    "new_cases",
    "new_deaths",
    "cumulative_cases",
    "cumulative_deaths",
    "who_region",
    "country_code",
)

VACCINATION_CURRENT_COLUMNS = (
    "country",
    "date_updated",
    "iso3",
    "who_region",
    "total_vaccinations",
    "persons_vaccinated_1plus_dose",
    "persons_last_dose",
    "persons_booster_add_dose",
    "ingested_at",
)
VACCINATION_KEY = ("country", "date_updated")
# The reported region (before 'Unknown' is filled in) breaks the last ties.
VACCINATION_ORDER = (
    "ingested_at",
    "total_vaccinations",
    "persons_vaccinated_1plus_dose",
    "persons_last_dose",
    "persons_booster_add_dose",
    "iso3",
    "who_region_reported",
)


def latest_per_key(df: DataFrame, key: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` struct (NULL lowest).

    NULL key parts group together, so a NULL area is one unit.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    pick = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    return df.groupBy(*key).agg(pick).select(*key, *[F.col(f"_w.{c}") for c in (*order, *rest)])


def daily_current_candidates(daily: DataFrame) -> DataFrame:
    """Daily feed rows with a valid date, in the current-row layout."""
    return daily.select(
        F.col("Country").alias("country"),
        F.col("Admin_area").alias("admin_area"),
        parse_date("Date_reported").alias("date_reported"),
        F.col("Country_code").alias("country_code"),
        F.col("WHO_region").alias("who_region"),
        F.col("New_cases").alias("new_cases"),
        F.col("Cumulative_cases").alias("cumulative_cases"),
        F.col("New_deaths").alias("new_deaths"),
        F.col("Cumulative_deaths").alias("cumulative_deaths"),
        "ingested_at",
    ).filter(F.col("date_reported").isNotNull())


def daily_current(rows: DataFrame) -> DataFrame:
    """One current row per (country, admin_area, date_reported)."""
    return latest_per_key(rows, DAILY_KEY, DAILY_ORDER).select(*DAILY_CURRENT_COLUMNS)


def vaccination_current_candidates(reports: DataFrame) -> DataFrame:
    """Vaccination rows with a total and a valid date, in the current-row
    layout; the reported region is kept beside the filled one for tie-breaks."""
    return reports.select(
        F.col("COUNTRY").alias("country"),
        parse_date("DATE_UPDATED").alias("date_updated"),
        F.col("ISO3").alias("iso3"),
        F.coalesce(F.col("WHO_REGION"), F.lit("Unknown")).alias("who_region"),
        F.col("TOTAL_VACCINATIONS").alias("total_vaccinations"),
        F.col("PERSONS_VACCINATED_1PLUS_DOSE").alias("persons_vaccinated_1plus_dose"),
        F.col("PERSONS_LAST_DOSE").alias("persons_last_dose"),
        F.col("PERSONS_BOOSTER_ADD_DOSE").alias("persons_booster_add_dose"),
        "ingested_at",
        F.col("WHO_REGION").alias("who_region_reported"),
    ).filter(F.col("total_vaccinations").isNotNull() & F.col("date_updated").isNotNull())


def vaccination_current(rows: DataFrame) -> DataFrame:
    """One current report per (country, date_updated), with the reported region."""
    return latest_per_key(rows, VACCINATION_KEY, VACCINATION_ORDER).select(
        *VACCINATION_CURRENT_COLUMNS, "who_region_reported"
    )


def latest_report_per_country(current: DataFrame) -> DataFrame:
    """Each country's current report with the latest date.

    The date leads the ordering struct, then the current-row rule, so a late
    correction of an older date never displaces a newer date.
    """
    order = ("date_updated",) + VACCINATION_ORDER
    return latest_per_key(current, ("country",), order).select(*current.columns)


def merge_current(existing: DataFrame | None, incoming: DataFrame, current) -> DataFrame:
    """Merge incoming candidate rows into a current-row table."""
    both = incoming if existing is None else existing.unionByName(incoming)
    return current(both)
