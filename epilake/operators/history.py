"""Versions of daily reports with the period in which each was current.

The stored history keeps every arrival that counts, also those that only
confirm the version before.  A late arrival that falls between two equal ones
thus splits their common period, as it would have if it had come in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.operators.upsert import DAILY_CURRENT_COLUMNS, DAILY_KEY, DAILY_ORDER, latest_per_key

#: A change in any of these opens a new version.
VERSIONED = ("country_code", "who_region", "new_cases", "cumulative_cases", "new_deaths", "cumulative_deaths")


def with_periods(arrivals: DataFrame) -> DataFrame:
    """Daily rows (see ``daily_current_candidates``) as history rows.

    One row per unit and arrival time, with the ``version`` that it belongs to,
    that version's ``valid_from`` and ``valid_to`` and whether the row ``opens``
    it.  Rows of a unit that arrived at the same time compete under the rule of
    the current-row table.  Columns beyond those of that table are dropped, so
    stored history rows can be passed in again together with new ones.
    """
    # One shuffle brings a unit's rows together for the choice and for its periods.
    rows = arrivals.select(*DAILY_CURRENT_COLUMNS).repartition(*DAILY_KEY)
    counted = latest_per_key(rows, (*DAILY_KEY, "ingested_at"), DAILY_ORDER[1:])
    arrived = Window.partitionBy(*DAILY_KEY).orderBy("ingested_at")
    values = F.struct(*VERSIONED)
    before = F.lag(values).over(arrived)
    opens = before.isNull() | ~values.eqNullSafe(before)
    opened = F.when(F.col("opens"), F.col("ingested_at"))
    from_here = arrived.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Read backwards, the running minimum is the next opening after a row.
    later = Window.partitionBy(*DAILY_KEY).orderBy(F.col("ingested_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.withColumn("opens", opens)
        .withColumn("version", F.sum(F.col("opens").cast("int")).over(from_here).cast("int"))
        .withColumn("valid_from", F.max(opened).over(from_here))
        .withColumn("valid_to", F.min(opened).over(later))
        .select(*DAILY_CURRENT_COLUMNS, "version", "valid_from", "valid_to", "opens")
    )


def merge_history(existing: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Stored history rows corrected by a batch that may be late or repeated."""
    rows = arrivals.select(*DAILY_CURRENT_COLUMNS)
    return with_periods(rows if existing is None else existing.select(*DAILY_CURRENT_COLUMNS).unionByName(rows))


def versions(history: DataFrame) -> DataFrame:
    """One row per version of each unit's report."""
    return history.where("opens").select(*DAILY_KEY, "version", *VERSIONED, "valid_from", "valid_to")


def in_force(history: DataFrame, moment: Column) -> DataFrame:
    """The versions that were current at ``moment``."""
    started = F.col("valid_from") <= moment
    return versions(history).where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
