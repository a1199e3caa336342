"""Silver-zone cleaning and validation of the two feeds.

All steps are narrow projections and filters: no shuffle, and Spark pushes the
NULL filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.functions import is_finite, parse_date

# Vaccination columns that Silver leaves out.
VACCINATION_DROPPED = ("VACCINES_USED", "NUMBER_VACCINES_TYPES_USED", "DATA_SOURCE")
UNKNOWN_REGION = "Unknown"
# Characters trimmed before testing a name for blankness: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\v"

# The four vaccination measures kept in the Gold fact.
VACCINATION_MEASURES = (
    "TOTAL_VACCINATIONS",
    "PERSONS_VACCINATED_1PLUS_DOSE",
    "PERSONS_LAST_DOSE",
    "PERSONS_BOOSTER_ADD_DOSE",
)


def silver_vaccinations(bronze: DataFrame) -> DataFrame:
    """Clean raw vaccination snapshots.

    Keeps rows with a total (NaN counts as present), labels a NULL region
    ``Unknown`` (an empty string stays empty), parses both date columns
    strictly (junk becomes NULL and the row is kept) and lower-cases the
    column names.  Repeated rows stay.
    """
    kept = bronze.filter(F.col("TOTAL_VACCINATIONS").isNotNull())
    out = []
    for name in bronze.columns:
        if name in VACCINATION_DROPPED:
            continue
        c = F.col(name)
        if name == "WHO_REGION":
            c = F.coalesce(c, F.lit(UNKNOWN_REGION))
        elif name in ("DATE_UPDATED", "FIRST_VACCINE_DATE"):
            c = parse_date(c)
        out.append(c.alias(name.lower()))
    return kept.select(*out)


def silver_deaths(bronze: DataFrame) -> DataFrame:
    """Silver deaths: four renamed columns, rows with a valid report date only.

    Country and region pass through exactly (NULL region kept); NULL and
    negative death counts are kept.
    """
    return (
        bronze.select(
            F.col("Country").alias("country"),
            F.col("WHO_region").alias("who_region"),
            F.col("New_deaths").alias("new_deaths"),
            parse_date("Date_reported").alias("date_updated"),
        )
        .filter(F.col("date_updated").isNotNull())
    )


def dated_daily_rows(daily: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Daily rows whose report date is valid, with the parsed date added."""
    return daily.withColumn(date_col, parse_date("Date_reported")).filter(
        F.col(date_col).isNotNull()
    )


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of failed checks, in the order given.

    Built by concatenating one-element or empty arrays, which stays inside
    generated code (a higher-order ``filter`` would be interpreted per row).
    """
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(none) for name, cond in checks])


def _any_failed(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for _, cond in checks:
        out = cond if out is None else (out | cond)
    return out


def daily_checks() -> list[tuple[str, Column]]:
    """Row checks of the daily feed, in reporting order.

    Negative new counts are corrections and pass; a negative running total
    cannot be right and fails.
    """
    return [
        ("bad_date", parse_date("Date_reported").isNull()),
        ("blank_country", F.btrim(F.coalesce(F.col("Country"), F.lit("")), F.lit(WHITE_SPACE)) == ""),
        (
            "negative_cumulative",
            F.coalesce(F.col("Cumulative_cases") < 0, F.lit(False))
            | F.coalesce(F.col("Cumulative_deaths") < 0, F.lit(False)),
        ),
    ]


def vaccination_checks() -> list[tuple[str, Column]]:
    """Row checks of vaccination snapshots, in reporting order."""
    non_finite = None
    for m in VACCINATION_MEASURES:
        bad = F.coalesce(~is_finite(m), F.lit(False))
        non_finite = bad if non_finite is None else (non_finite | bad)
    return [
        ("bad_date", parse_date("DATE_UPDATED").isNull()),
        ("missing_total", F.col("TOTAL_VACCINATIONS").isNull()),
        ("bad_first_dose", F.coalesce(F.col("PERSONS_VACCINATED_1PLUS_DOSE") <= 0, F.lit(False))),
        ("non_finite", non_finite),
    ]


def with_reasons(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons``: the failed checks of each row (empty when it passes)."""
    return df.withColumn("reasons", _reasons(checks))


def split_quarantine(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (quarantined with reasons, clean).

    Every check is a non-NULL boolean, so a row lands on exactly one side and
    quarantined plus clean rows equal the input.
    """
    failed = df.filter(_any_failed(checks)).withColumn("reasons", _reasons(checks))
    clean = df.filter(~_any_failed(checks))
    return failed, clean
