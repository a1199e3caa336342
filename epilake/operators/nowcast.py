"""Final deaths of recent months, estimated from how earlier months filled up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import utc_date


def _month(day: Column) -> Column:
    """Calendar months since the year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def reported_by_month_end(versions: DataFrame, last_arrival: Column) -> DataFrame:
    """``month``, ``seen`` and ``reported``: the month's deaths as they stood at the
    end of the month ``seen``, for all months up to that of ``last_arrival``.

    Each version of a report counts from the first month end after it came until
    the one after its successor came, so the history is summed once and not
    once per month end.  ``dated`` tells whether the month has any report.
    """
    month = _month(F.col("date_reported"))
    deaths = F.coalesce("new_deaths", F.lit(0))
    came, went = _month(utc_date("valid_from")), _month(utc_date("valid_to"))
    steps = F.array(
        F.struct(F.greatest(came, month).alias("seen"), deaths.alias("step")),
        F.struct(F.greatest(went, month).alias("seen"), F.when(F.col("valid_to").isNotNull(), -deaths).alias("step")),
    )
    changes = versions.select(month.alias("month"), F.inline(steps)).where("step IS NOT NULL").groupBy("month", "seen")
    # Used twice, and a few rows per month beside the whole history.
    changes = changes.agg(F.sum("step").alias("step")).checkpoint()
    first = changes.select(F.min("month")).scalar()
    span = versions.sparkSession.range(1).select(F.explode(F.sequence(first, _month(utc_date(last_arrival)))).alias("month"))
    cells = span.withColumn("seen", F.explode(F.sequence("month", _month(utc_date(last_arrival)))))
    by_end = Window.partitionBy("month").orderBy("seen")
    return cells.join(changes, ["month", "seen"], "left").select(
        "month",
        "seen",
        F.coalesce(F.sum("step").over(by_end), F.lit(0)).alias("reported"),
        (F.count("step").over(Window.partitionBy("month")) > 0).alias("dated"),
    )


def estimate_final(reported: DataFrame) -> DataFrame:
    """Every month's deaths at every month end, with the final number as it could be
    estimated then and as it is known now.

    The growth from one age to the next is that of all earlier months together,
    as far as they were known; an estimate multiplies those still to come.
    """
    cells = reported.withColumn("age", F.col("seen") - F.col("month"))
    later = F.lead("reported").over(Window.partitionBy("month").orderBy("seen"))
    earlier = Window.partitionBy("age").orderBy("month")
    pairs = cells.withColumn("later", later).where("later IS NOT NULL")
    grown, base = F.sum("later").over(earlier), F.sum("reported").over(earlier)
    growth = pairs.select((F.col("seen") + 1).alias("seen"), "age", F.when(base > 0, grown / base).otherwise(1.0).alias("growth"))
    to_come = growth.select("seen", "age", F.product("growth").over(Window.partitionBy("seen").orderBy(F.desc("age"))).alias("growth"))
    final = F.max_by("reported", "seen").over(Window.partitionBy("month"))
    return (
        cells.withColumn("final", final)
        .where("dated")
        .join(to_come, ["seen", "age"], "left")
        .select(
            F.floor(F.col("month") / 12).cast("int").alias("year"),
            (F.col("month") % 12 + 1).cast("int").alias("month"),
            F.col("age").cast("int"),
            F.col("reported").alias("reported_deaths"),
            (F.col("reported") * F.coalesce("growth", F.lit(1.0))).alias("estimated_deaths"),
            F.col("final").alias("final_deaths"),
        )
    )
