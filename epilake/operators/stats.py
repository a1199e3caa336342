"""Sketches, regression and forecasting over the deaths and vaccination tables.

All of them are built-in aggregates (HyperLogLog++, Greenwald-Khanna
quantile summaries, the ``regr_*`` moments), which merge partial states
across tasks, so no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions import is_finite
from epilake.operators.timeseries import bound_columns

# Relative standard error of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)

# Forecast model: a least-squares trend over all weekly totals, in which a week
# weighs half as much as the one this many weeks later.
HALF_LIFE_WEEKS = 4
HORIZON_WEEKS = 4


def reporting_countries_by_month(dated: DataFrame) -> DataFrame:
    """Approximate number of distinct countries reporting in each month."""
    d = F.col("report_date")
    return dated.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.approx_count_distinct("Country", DISTINCT_RSD).alias("countries")
    )


def deaths_quantiles_by_region(dated: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row new deaths per
    region (NULL region is its own group), with the exact row count."""
    values = dated.filter(F.col("New_deaths").isNotNull())
    q = F.percentile_approx("New_deaths", list(QUANTILES), QUANTILE_ACCURACY)
    return values.groupBy(F.col("WHO_region").alias("who_region")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select(
        "who_region",
        "rows",
        F.col("_q")[0].alias("q50"),
        F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"),
    )


def least_squares(points: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` over rows where both are finite.

    Exactly one row: countries (points used), slope, intercept and r_squared,
    all three NULL with fewer than two points or when every x is equal.
    """
    used = points.filter(is_finite(x) & is_finite(y))
    n = F.count(F.lit(1))
    fitted = used.agg(
        n.alias("countries"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
        F.var_pop(x).alias("_vx"),
    )
    ok = (F.col("countries") >= 2) & (F.col("_vx") > 0)
    return fitted.select(
        "countries",
        *[F.when(ok, F.col(c)).alias(c) for c in ("slope", "intercept", "r_squared")],
    )


def latest_doses_per_100(latest_status: DataFrame) -> DataFrame:
    """``doses_per_100`` per ``iso3``.  Several countries may share one: of their
    finite rates, that with the latest date holds, and of several the greatest."""
    latest = F.max(F.struct("date_updated", "doses_per_100")).getField("doses_per_100")
    return latest_status.where(is_finite("doses_per_100")).groupBy("iso3").agg(latest.alias("doses_per_100"))


def mortality_vs_vaccination_points(
    population: DataFrame, latest_status: DataFrame, deaths_per_100k: DataFrame
) -> DataFrame:
    """One point per population row: x = doses per 100 (by iso3), y = deaths
    per 100,000 (by iso2)."""
    xs = latest_doses_per_100(latest_status).toDF("_x_iso3", "x")
    ys = deaths_per_100k.select(F.col("country_code").alias("_y_iso2"), F.col("deaths_per_100k").alias("y"))
    pop = population.select("iso3", "iso2")
    return (
        pop.join(xs, pop["iso3"] == xs["_x_iso3"], "left")
        .join(ys, pop["iso2"] == ys["_y_iso2"], "left")
        .select("iso3", "iso2", "x", "y")
    )


def forecast_deaths(
    daily: DataFrame,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Forecast each country's daily deaths for the weeks after the feed's last date.

    Input: deaths per (country, date_updated) as ``daily_new_deaths``.  Days
    are grouped into weeks counted back from the country's last reported date,
    so weekly reporters (seven days in one row) and daily reporters look
    alike.  A least-squares line through all weekly totals, recent ones
    weighing more, is extended ``horizon_weeks`` ahead, floored at zero and
    spread evenly over the days of each week; with a single week of history
    the forecast is that week's level.  A country that stopped reporting goes
    on from its last reports: its silence counts neither as zeros nor as time
    for the trend.  Every step is a grouped aggregate or a bounded per-country
    explode.
    """
    feed_end = bound_columns(daily)[1]
    rows = daily.filter(F.col("daily_new_deaths").isNotNull())
    last = rows.groupBy("country").agg(F.max("date_updated").alias("last_reported_date"))
    weeks_back = F.floor(F.datediff(F.col("last_reported_date"), F.col("date_updated")) / 7).cast("int")
    weeks = (
        rows.join(last, "country")
        .withColumn("_week", weeks_back)
        .groupBy("country", "last_reported_date", "_week")
        .agg(F.sum("daily_new_deaths").cast("double").alias("_y"))
        .withColumn("_x", -F.col("_week").cast("double"))
        .withColumn("_w", F.pow(F.lit(2.0), F.col("_x") / half_life_weeks))
    )
    w, x, y = F.col("_w"), F.col("_x"), F.col("_y")
    sums = weeks.groupBy("country", "last_reported_date").agg(
        F.count(F.lit(1)).alias("weeks_used"),
        F.sum(w).alias("_sw"),
        (F.sum(w * x) / F.sum(w)).alias("_mx"),
        (F.sum(w * y) / F.sum(w)).alias("_my"),
        F.sum(w * x * x).alias("_sxx"),
        F.sum(w * x * y).alias("_sxy"),
    )
    spread = F.col("_sxx") - F.col("_sw") * F.col("_mx") * F.col("_mx")
    slope = (F.col("_sxy") - F.col("_sw") * F.col("_mx") * F.col("_my")) / spread
    model = sums.withColumn("_slope", F.when(F.col("weeks_used") > 1, slope).otherwise(0.0))
    ahead = model.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(7 * horizon_weeks))))
    week_ahead = F.ceil(F.col("horizon_days") / 7).cast("double")
    weekly = F.col("_my") + F.col("_slope") * (week_ahead - F.col("_mx"))
    return ahead.select(
        "country",
        F.date_add(feed_end, F.col("horizon_days")).alias("forecast_date"),
        "horizon_days",
        (F.greatest(weekly, F.lit(0.0)) / 7.0).alias("forecast_new_deaths"),
        "weeks_used",
        "last_reported_date",
    )
