"""Data-quality checks on the daily feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import utc_date
from epilake.operators.cleaning import WHITE_SPACE

# A row counts as late when it arrives more than this many days after its date.
MAX_DELAY_DAYS = 7


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, identical in every column (NULL equal
    to NULL), with their number of ``copies``.  One pass: copies are counted
    before the shuffle, so a heavily repeated row is no hot key.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def late_arrivals(dated: DataFrame, max_delay_days: int = MAX_DELAY_DAYS) -> DataFrame:
    """Per country: dated rows, rows that arrived more than ``max_delay_days``
    after their report date (UTC calendar date of arrival), and the longest
    delay.  Input: daily rows with the parsed ``report_date``."""
    delay = F.datediff(utc_date("ingested_at"), F.col("report_date"))
    return dated.withColumn("_delay", delay).groupBy(F.col("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.count(F.when(F.col("_delay") > max_delay_days, 1)).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def name_reconciliation(daily: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Daily-feed country names with no exact vaccination match, the match
    after trimming and lower-casing (smallest if several, NULL if none) and
    the number of daily rows carrying the name.

    Both sides are reduced to distinct names before any join.
    """
    daily_names = daily.groupBy(F.col("Country").alias("daily_country")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    vacc_names = vaccination.select(F.col("COUNTRY").alias("_vc")).distinct()
    unmatched = daily_names.join(vacc_names, daily_names["daily_country"] == vacc_names["_vc"], "left_anti")
    folded = vacc_names.groupBy(_fold(F.col("_vc")).alias("_fold")).agg(F.min("_vc").alias("vaccination_country"))
    return unmatched.join(folded, _fold(unmatched["daily_country"]) == folded["_fold"], "left").select(
        "daily_country", "vaccination_country", "rows"
    )


def _fold(name):
    """A name without surrounding white space, in lower case."""
    return F.lower(F.btrim(name, F.lit(WHITE_SPACE)))


def cumulative_mismatches(current: DataFrame) -> DataFrame:
    """Current daily rows whose cumulative deaths differ from the previous
    row's cumulative plus the new deaths, per reporting unit (country, area).

    The window's partitions hold one row per unit and date, so their size is
    bounded by the calendar.
    """
    w = Window.partitionBy("country", "admin_area").orderBy("date_reported")
    prev = current.withColumn("previous_cumulative", F.lag("cumulative_deaths").over(w))
    checked = F.col("new_deaths").isNotNull() & F.col("previous_cumulative").isNotNull() & F.col(
        "cumulative_deaths"
    ).isNotNull()
    return prev.filter(
        checked & ((F.col("previous_cumulative") + F.col("new_deaths")) != F.col("cumulative_deaths"))
    ).select("country", "admin_area", "date_reported", "new_deaths", "previous_cumulative", "cumulative_deaths")
