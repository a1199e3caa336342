"""Per-entity daily series on a shared calendar: observations, bounds,
calendar spine, gap filling, linear interpolation and running totals.

Design: one long DataFrame of (entity, date, value), never one frame per
entity.  Gap filling needs no join and no cross product: each observation
knows the next one (one ``lead`` window per entity) and emits the days up to
it with ``explode(sequence(...))``; the first observation also emits the
leading days from the calendar's start.  The calendar bounds are scalar
subqueries, evaluated once and inlined as literals.  Per-entity windows only
ever see one row per (entity, date), so their size is bounded by the
calendar, not by the volume of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.operators.ranking import global_positions


def observations(
    fact: DataFrame,
    key: str = "country",
    date: str = "date_updated",
    value: str = "total_vaccinations",
    out: str = "total_vaccinations_sum",
) -> DataFrame:
    """Sum of ``value`` per (key, date): NULL dates and NULL or NaN sums dropped.

    The sum is a partial-then-final aggregate, so copies of one report are
    combined before the shuffle.
    """
    summed = fact.filter(F.col(date).isNotNull()).groupBy(key, date).agg(F.sum(value).alias(out))
    return summed.filter(F.col(out).isNotNull() & ~F.isnan(out))


def date_bounds(obs: DataFrame, date: str = "date_updated") -> DataFrame:
    """Exactly one row: the earliest and latest observed date (NULLs if none)."""
    return obs.agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"))


def bound_columns(obs: DataFrame, date: str = "date_updated") -> tuple[Column, Column]:
    """Calendar bounds from one scalar subquery (one pass over ``obs``),
    usable inside any projection; Spark evaluates it once and inlines it."""
    bounds = obs.select(F.struct(F.min(date).alias("lo"), F.max(date).alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def calendar(obs: DataFrame, date: str = "date_updated", start=None, end=None) -> DataFrame:
    """Every day from the first to the last bound, inclusive; empty without bounds.

    ``start`` and ``end`` (dates or columns) override the observed bounds.
    """
    bounds = date_bounds(obs, date)
    lo = F.lit(start) if start is not None else F.col("first_date")
    hi = F.lit(end) if end is not None else F.col("last_date")
    return bounds.select(F.explode(F.sequence(lo, hi)).alias(date))


def first_seen(obs: DataFrame, key: str = "country", date: str = "date_updated") -> DataFrame:
    """Each entity with its earliest observed date."""
    return obs.groupBy(key).agg(F.min(date).alias("first_date"))


def rank_first_seen(obs: DataFrame, key: str = "country", date: str = "date_updated") -> DataFrame:
    """Entities numbered 1, 2, ... by first date, ties by key (binary order)."""
    seen = first_seen(obs, key, date)
    return global_positions(seen, [F.col("first_date"), F.col(key)]).select(
        key, "first_date", "position"
    )


def earliest_entities(
    obs: DataFrame, n: int = 5, key: str = "country", date: str = "date_updated"
) -> DataFrame:
    """The ``n`` entities that report earliest, ties by key, with positions 1..n.

    ``orderBy().limit(n)`` runs as a distributed top-k: each task keeps only
    its best ``n`` rows.
    """
    top = first_seen(obs, key, date).orderBy("first_date", key).limit(n)
    w = Window.orderBy("first_date", key)
    return top.select(key, "first_date", F.row_number().over(w).alias("position"))


def head_per_entity(
    obs: DataFrame,
    n: int = 10,
    key: str = "country",
    date: str = "date_updated",
    name: str = "position",
) -> DataFrame:
    """The first ``n`` observations of each entity in date order, numbered."""
    w = Window.partitionBy(key).orderBy(date)
    return obs.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def _segments(
    obs: DataFrame, key: str, date: str, value: str, lo: Column, hi: Column, clip: bool = False
) -> DataFrame:
    """One row per calendar day per entity, each carrying its governing observation.

    ``_obs_day``/``_obs_value`` is the latest observation on or before the day
    (NULL-valued before the entity's first observation), ``_next_day`` and
    ``_next_value`` the following observation.
    """
    w = Window.partitionBy(key).orderBy(date)
    seg = obs.select(
        key,
        F.col(date).alias("_obs_day"),
        F.col(value).alias("_obs_value"),
        F.lead(date).over(w).alias("_next_day"),
        F.lead(value).over(w).alias("_next_value"),
        F.lag(date).over(w).isNull().alias("_first"),
    )
    start = F.when(F.col("_first"), F.least(lo, F.col("_obs_day"))).otherwise(F.col("_obs_day"))
    end = F.coalesce(F.date_sub(F.col("_next_day"), 1), F.greatest(hi, F.col("_obs_day")))
    days = seg.withColumn(date, F.explode(F.sequence(start, end)))
    return days.filter(F.col(date).between(lo, hi)) if clip else days


def densify(
    obs: DataFrame,
    key: str = "country",
    date: str = "date_updated",
    value: str = "total_vaccinations_sum",
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """One row per entity and calendar day; the observed value, else NULL.

    The calendar runs from the earliest to the latest observation over all
    entities unless ``start``/``end`` are given.
    """
    lo, hi = bound_columns(obs, date)
    clip = start is not None or end is not None
    lo = start if start is not None else lo
    hi = end if end is not None else hi
    seg = _segments(obs, key, date, value, lo, hi, clip)
    filled = F.when(F.col(date) == F.col("_obs_day"), F.col("_obs_value"))
    return seg.select(key, date, filled.alias(value))


def interpolate_linear(
    obs: DataFrame,
    key: str = "country",
    date: str = "date_updated",
    value: str = "total_vaccinations_sum",
    calendar_source: DataFrame | None = None,
) -> DataFrame:
    """Daily series per entity on the shared calendar, gaps filled linearly.

    Between observations ``prev + (next - prev) / (next_day - prev_day) *
    (day - prev_day)``; after the last observation its value; before the
    first, NULL.  The calendar spans ``calendar_source`` (default: ``obs``),
    so a subset of entities can still use the calendar of all of them.
    """
    lo, hi = bound_columns(calendar_source if calendar_source is not None else obs, date)
    seg = _segments(obs, key, date, value, lo, hi)
    day, prev_day, prev = F.col(date), F.col("_obs_day"), F.col("_obs_value")
    nxt, next_day = F.col("_next_value"), F.col("_next_day")
    slope = (nxt - prev) / F.datediff(next_day, prev_day).cast("double")
    filled = (
        F.when(day < prev_day, F.lit(None).cast("double"))
        .when(day == prev_day, prev)
        .when(next_day.isNull(), prev)
        .otherwise(slope * F.datediff(day, prev_day).cast("double") + prev)
    )
    return seg.select(key, date, filled.alias(value))


def running_total(
    df: DataFrame,
    key: str | list[str],
    order: str,
    value: str,
    out: str,
    null_where_missing: bool = True,
) -> DataFrame:
    """Cumulative sum of ``value`` per key in ``order``.

    NULL values are skipped by the sum; with ``null_where_missing`` the output
    is NULL on rows whose own value is NULL.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(value).over(w)
    if null_where_missing:
        total = F.when(F.col(value).isNotNull(), total)
    return df.withColumn(out, total)


def progression(df: DataFrame, key: str | list[str], order: str, value: str, out: str) -> DataFrame:
    """``value`` minus the previous row's value per key; NULL on the first row."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.col(value) - F.lag(value).over(w))
