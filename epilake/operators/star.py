"""Gold star schema: the vaccination fact, its two dimensions and enrichments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import date_parts, day_of_week, guarded_ratio, is_weekend, season
from epilake.operators.ranking import expand_copies

FACT_COLUMNS = (
    "country",
    "who_region",
    "date_updated",
    "total_vaccinations",
    "persons_vaccinated_1plus_dose",
    "persons_last_dose",
    "persons_booster_add_dose",
)

# Order of a country's fact rows for the change since the previous report:
# date first (NULL first), then the measures, then the region.
FACT_ORDER = (
    "date_updated",
    "total_vaccinations",
    "persons_vaccinated_1plus_dose",
    "persons_last_dose",
    "persons_booster_add_dose",
    "who_region",
)


def gold_fact(silver: DataFrame) -> DataFrame:
    """Seven-column fact, one row per Silver row (no deduplication)."""
    return silver.select(*FACT_COLUMNS)


def dim_country(silver: DataFrame) -> DataFrame:
    """Distinct (country, iso3, who_region) triples, text compared exactly."""
    return silver.select("country", "iso3", "who_region").distinct()


def dim_date(silver: DataFrame) -> DataFrame:
    """Distinct observed report dates (NULL included) with year, month and day."""
    return silver.select("date_updated").distinct().withColumns(date_parts("date_updated"))


def dim_date_enriched(dates: DataFrame) -> DataFrame:
    """Add weekday (1 = Sunday), season and weekend flag to the date dimension."""
    return dates.withColumn("day_of_week", day_of_week("date_updated")).withColumns(
        {"season": season("month"), "is_weekend": is_weekend("day_of_week")}
    )


def enrich_fact(fact: DataFrame) -> DataFrame:
    """Add ``progression_vaccinations`` and ``vaccination_ratio`` to each fact row.

    The progression is the change in total doses since the country's previous
    row in ``FACT_ORDER``.  Identical rows are first collapsed into one row and
    a copy count by a partial aggregate, so the per-country window only sees
    distinct rows however many copies arrive; the first copy takes the change
    from the previous distinct row and each further copy the change from its
    identical predecessor.  The ratio is doses per first-dose person, only for
    a positive divisor.
    """
    distinct = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy("country").orderBy(*[F.col(c).asc_nulls_first() for c in FACT_ORDER])
    with_prev = distinct.withColumn("_prev_total", F.lag("total_vaccinations").over(w))
    total = F.col("total_vaccinations")
    return (
        expand_copies(with_prev, "_copies", "_copy")
        .select(
            *FACT_COLUMNS,
            F.when(F.col("_copy") == 1, total - F.col("_prev_total"))
            .otherwise(total - total)
            .alias("progression_vaccinations"),
            guarded_ratio(total, "persons_vaccinated_1plus_dose").alias("vaccination_ratio"),
        )
    )


def country_codes(countries: DataFrame) -> DataFrame:
    """One code per (country, who_region): the smallest iso3 of the dimension."""
    return countries.groupBy("country", "who_region").agg(F.min("iso3").alias("iso3"))


def star_join(fact: DataFrame, countries: DataFrame, dates: DataFrame) -> DataFrame:
    """Attach iso3 and calendar attributes to every fact row.

    Both dimensions are reduced to one row per join key first, so the left
    joins never change the fact's row count.  A NULL date matches the NULL
    row of the date dimension.  The date dimension is broadcast: it holds one
    row per calendar day at most, while a shuffle would put all facts of a day
    into one task.  For the countries Spark picks the join by their size.
    """
    codes = country_codes(countries).select(
        F.col("country").alias("_c"), F.col("who_region").alias("_r"), "iso3"
    )
    calendar = dates.select(
        F.col("date_updated").alias("_d"),
        "year",
        "month",
        "day",
        "day_of_week",
        "season",
        "is_weekend",
    )
    return (
        fact.join(
            codes,
            fact["country"].eqNullSafe(codes["_c"]) & fact["who_region"].eqNullSafe(codes["_r"]),
            "left",
        )
        .join(F.broadcast(calendar), fact["date_updated"].eqNullSafe(calendar["_d"]), "left")
        .drop("_c", "_r", "_d")
    )
