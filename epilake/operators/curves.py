"""Daily curves that can be compared between countries, and waves in them.

Some units report daily, some weekly, some now and then.  Each report is spread
over the days since the one before, so the curves show the course of events and
not the habits of the reporters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values that differ by less than this share of their size count as equal.
SAME = 1e-9

#: Sums of shares that cancel out leave less than this share of a country's largest day.
ROUNDING = 1e-12

#: Most groups of areas that share the work on a country with very many of them.
AREA_GROUPS = 64

#: Types of days, delay, correlation and deaths per 100 cases.
KINDS = (pa.int32(), pa.int32(), pa.float64(), pa.float64())


def _by(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` by ``keys`` in ``tasks`` parts; Spark chooses their number if None."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def spread_reports(current: DataFrame, values: Sequence[str] = ("new_deaths",), tasks: int | None = None) -> DataFrame:
    """``country_code``, ``date`` and the day's share of each of ``values``, from
    current daily rows.

    A report covers the days after the unit's previous one up to its own date,
    a unit's first report only its own date.  Rows without a value are no report
    of it.  A country has a row per day for each of its groups of areas.
    """
    groups = min(tasks or current.sparkSession.sparkContext.defaultParallelism, AREA_GROUPS)
    rows = current.where(F.coalesce(*values).isNotNull()).select(
        "country_code", F.pmod(F.xxhash64("admin_area"), F.lit(groups)).alias("_areas"), "admin_area", "date_reported", *values
    )
    # The window and the sums per day need no shuffle of their own.
    unit = Window.partitionBy("country_code", "_areas", "admin_area").orderBy(F.unix_date("date_reported"))
    before = unit.rangeBetween(Window.unboundedPreceding, -1)
    first_days = {}
    for v in values:
        reported = F.when(F.col(v).isNotNull(), F.col("date_reported"))
        first_days[f"_{v}_from"] = F.when(F.col(v).isNotNull(), F.coalesce(F.date_add(F.max(reported).over(before), 1), reported))
    covered = _by(rows, tasks, "country_code", "_areas").withColumns(first_days)
    days = covered.withColumn("date", F.explode(F.sequence(F.array_min(F.array(*first_days)), "date_reported")))
    sums = []
    for v, first_day in zip(values, first_days, strict=True):
        share = F.col(v) / (F.date_diff("date_reported", first_day) + 1)
        sums.append(F.sum(F.when(F.col("date") >= F.col(first_day), share)).alias(v))
    return days.groupBy("country_code", "_areas", "date").agg(*sums).drop("_areas")


def comparable_days(current: DataFrame, value: str | Sequence[str] = "new_deaths", tasks: int | None = None) -> DataFrame:
    """One row per country code and calendar day, from its first to its last
    report, with the day's ``value`` and its mean over up to seven days,
    ``average_7d``.

    Several values share the work.  Their means are named after them, such as
    ``new_deaths_7d``, and a value is NULL outside its own first and last report.

    Days compress so well that Spark, which goes by bytes, would put too many into
    one task to sort them in memory.  For large feeds, ``tasks`` sets the number.
    """
    values = [value] if isinstance(value, str) else [*value]
    shares = _by(spread_reports(current, values, tasks), tasks, "country_code")
    by_day = Window.partitionBy("country_code").orderBy("date")
    # The sort that finds the next day also adds up the rows of a day.
    same_day = by_day.rangeBetween(Window.currentRow, Window.currentRow)
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = {"_next": F.lead("date").over(by_day)}
    for v in values:
        covered = F.when(F.col(v).isNotNull(), F.col("date"))
        found |= {v: F.sum(v).over(same_day), f"_{v}_first": F.min(covered).over(all_days), f"_{v}_last": F.max(covered).over(all_days)}
    days = shares.withColumns(found).where("_next IS NULL OR _next > date")
    # Areas of a country may leave days between them that nobody covers.
    until = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    filled = days.withColumn("_day", F.explode(F.sequence("date", until)))
    on_day = [
        F.when(
            F.col("_day").between(F.col(f"_{v}_first"), F.col(f"_{v}_last")),
            F.coalesce(F.when(F.col("_day") == F.col("date"), F.col(v)), F.lit(0.0)),
        ).alias(v)
        for v in values
    ]
    calendar = filled.select("country_code", F.col("_day").alias("date"), *on_day)
    week = by_day.rowsBetween(-6, 0)
    return calendar.withColumns({"average_7d" if len(values) == 1 else f"{v}_7d": F.avg(v).over(week) for v in values})


def waves(days: DataFrame, factor: float = 2.0, min_days: int = 28) -> DataFrame:
    """Each country's waves of deaths, numbered by date.

    A wave is an unbroken run of at least ``min_days`` days whose seven-day
    average is above 0 and above ``factor`` times the country's mean day.
    """
    country = Window.partitionBy("country_code")
    average, mark = F.col("average_7d"), factor * F.avg("new_deaths").over(country)
    nothing = ROUNDING * F.max(F.abs("new_deaths")).over(country)
    margin = SAME * F.greatest(F.abs(average), F.abs("_mark"))
    high = (
        days.withColumns({"_mark": mark, "_nothing": nothing})
        .where((average > F.col("_nothing")) & (average - F.col("_mark") >= margin))
    )
    # Within a run, the date and the row number grow together.
    row = F.row_number().over(country.orderBy("date"))
    runs = high.withColumn("_run", F.date_sub("date", row))
    peak = F.max("average_7d").over(Window.partitionBy("country_code", "_run"))
    at_peak = F.col("_peak") - average < SAME * F.col("_peak")
    found = (
        runs.withColumn("_peak", peak)
        .groupBy("country_code", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.min(F.when(at_peak, F.col("date"))).alias("peak_date"),
            F.max("date").alias("end_date"),
            F.max("average_7d").alias("peak_average"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count("*").alias("_days"),
        )
        .where(F.col("_days") >= min_days)
    )
    number = F.row_number().over(country.orderBy("start_date"))
    return found.select(
        "country_code", number.alias("wave"), "start_date", "peak_date", "end_date", "peak_average", "new_deaths"
    )


def quarterly_profiles(days: DataFrame) -> DataFrame:
    """Each country's share of deaths per calendar quarter, from the first to the
    last quarter of any country; NULL for countries without deaths.

    Sums below 0.001, and so negative ones, count as 0.
    """
    quarter = F.year("date") * 4 + F.quarter("date")
    sums = days.groupBy("country_code", quarter.alias("quarter")).agg(F.sum("new_deaths").alias("deaths"))
    sums = sums.withColumn("deaths", F.when(F.col("deaths") >= 0.001, F.col("deaths")).otherwise(0.0))
    sums = sums.checkpoint()  # used twice, and far fewer rows than days
    span = sums.select(F.struct(F.min("quarter").alias("first"), F.max("quarter").alias("last"))).scalar()
    by_quarter = F.map_from_entries(F.collect_list(F.struct("quarter", "deaths")))
    listed = (
        sums.groupBy("country_code")
        .agg(by_quarter.alias("sums"), F.sum("deaths").alias("total"))
        .withColumn("quarters", F.sequence(span.getField("first"), span.getField("last")))
    )
    share = F.transform("quarters", lambda q: F.coalesce(F.try_element_at("sums", q), F.lit(0.0)) / F.col("total"))
    return listed.select("country_code", F.when(F.col("total") > 0, share).alias("profile"))


def best_delays(deaths: DataFrame, cases: DataFrame | None = None, max_delay: int = 42) -> DataFrame:
    """By how many days each country's deaths follow its cases, from daily curves
    of both (``comparable_days``).  Without ``cases``, the first has both curves.

    Every day with deaths is held against the cases of that day and of each of
    the ``max_delay`` days before; days without all of these don't count, nor do
    delays at which either curve is flat.  Of equally good delays the shortest wins.
    """

    def compare(deaths: pa.Table, cases: pa.Table) -> pa.Table:
        code = deaths.column("country_code")[:1]
        days, best, delay, per_100 = 0, None, None, None
        if len(deaths) and len(cases):
            days, best, delay, per_100 = _best_delay(*map(_columns, (deaths, cases)), max_delay)
        found = [pa.array([x] * len(code), kind) for x, kind in zip((days, delay, best, per_100), KINDS, strict=True)]
        return pa.table([code, *found], ["country_code", "days", "delay_days", "correlation", "deaths_per_100_cases"])

    def compare_both(days: pa.Table) -> pa.Table:
        deaths, cases = (
            days.select(["country_code", "date", value, f"{value}_7d"]).filter(days.column(value).is_valid())
            for value in ("new_deaths", "new_cases")
        )
        return compare(deaths, cases.filter(cases.column("country_code").is_valid()))

    result = "country_code string, days int, delay_days int, correlation double, deaths_per_100_cases double"
    if cases is None:
        return deaths.groupBy("country_code").applyInArrow(compare_both, result)
    known = cases.where("country_code IS NOT NULL").select("country_code", "date", "new_cases", "average_7d")
    return (
        deaths.select("country_code", "date", "new_deaths", "average_7d")
        .groupBy("country_code")
        .cogroup(known.groupBy("country_code"))
        .applyInArrow(compare, result)
    )


def _columns(days: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the day, value and average."""
    date, value, average = days.columns[1:]
    return date.cast(pa.int32()).to_numpy(), value.to_numpy(), average.to_numpy()


def _best_delay(
    deaths: tuple[np.ndarray, ...], cases: tuple[np.ndarray, ...], max_delay: int
) -> tuple[int, float | None, int | None, float | None]:
    """Days, correlation, delay and deaths per 100 cases of one country."""
    order = np.argsort(cases[0])
    first, new_cases, cases_7d = cases[0][order[0]], cases[1][order], cases[2][order]
    # Calendars have no gaps, so places in the row of cases are days.
    at = deaths[0] - first
    use = (at >= max_delay) & (at < len(order))
    at, new_deaths, deaths_7d = at[use], deaths[1][use], deaths[2][use]
    no_deaths, no_cases = (ROUNDING * np.abs(x[1]).max() for x in (deaths, cases))

    def varies(values: np.ndarray, nothing: float) -> bool:
        return values.std() > max(SAME * np.abs(values).max(), nothing)

    if not len(at) or not varies(deaths_7d, no_deaths):
        return len(at), None, None, None
    apart = deaths_7d - deaths_7d.mean()
    fits = np.full(max_delay + 1, -np.inf)
    for delay in range(max_delay + 1):
        then = cases_7d[at - delay]
        if varies(then, no_cases):
            fits[delay] = (apart * (then - then.mean())).mean() / (deaths_7d.std() * then.std())
    best = fits.max()
    if best == -np.inf:
        return len(at), None, None, None
    delay = int(np.argmax(fits >= best - 1e-6))
    total = new_cases[at - delay].sum()
    return len(at), float(best), delay, float(100 * new_deaths.sum() / total) if total > no_cases else None
