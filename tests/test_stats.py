"""Sketches against exact answers; regression and forecast against brute force."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from epilake.operators import stats
from epilake.plans import deaths, inputs
from tests.oracle import data_dir


def test_distinct_country_estimates_within_five_percent(spark):
    dated = inputs.dated_daily(spark, data_dir("sf0.01"))
    est = {(r[0], r[1]): r[2] for r in stats.reporting_countries_by_month(dated).collect()}
    exact = dated.groupBy(F.year("report_date"), F.month("report_date")).agg(F.countDistinct("Country"))
    for y, m, n in exact.collect():
        assert abs(est[(y, m)] - n) <= 0.05 * n


def test_quantiles_occur_and_rank_within_one_percent(spark):
    source = data_dir("odd")
    got = deaths.approx_daily_deaths_quantiles_by_region(spark, source).collect()
    values = inputs.dated_daily(spark, source).filter(F.col("New_deaths").isNotNull())
    by_region = {}
    for region, v in values.select("WHO_region", "New_deaths").collect():
        by_region.setdefault(region, []).append(v)
    assert {r["who_region"] for r in got} == set(by_region)
    for r in got:
        vals = sorted(by_region[r["who_region"]])
        n = len(vals)
        assert r["rows"] == n
        for p, q in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            assert q in vals
            target = math.ceil(p * n)
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_least_squares_matches_numpy(spark):
    # Made-up points, with non-finite and missing values that must be skipped.
    pts = [(1.0, 2.0), (2.0, 4.5), (3.0, 5.5), (4.0, 9.0), (float("nan"), 1.0), (5.0, float("inf")), (None, 3.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    row = stats.least_squares(df, "x", "y").first()
    x = np.array([1, 2, 3, 4.0])
    y = np.array([2, 4.5, 5.5, 9.0])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert row["countries"] == 4
    assert math.isclose(row["slope"], slope, rel_tol=1e-9)
    assert math.isclose(row["intercept"], intercept, rel_tol=1e-9)
    assert math.isclose(row["r_squared"], r2, rel_tol=1e-9)


def test_least_squares_is_null_when_underdetermined(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    for df, n in ((one, 1), (flat, 2)):
        row = stats.least_squares(df, "x", "y").first()
        assert row["countries"] == n and row["slope"] is None and row["r_squared"] is None


def _series(spark, values_by_country, start=dt.date(2023, 1, 1)):
    rows = [(c, start + dt.timedelta(days=i), v) for c, vals in values_by_country.items() for i, v in enumerate(vals)
            if v is not None]
    return spark.createDataFrame(rows, "country string, date_updated date, daily_new_deaths long")


def test_forecast_matches_a_brute_force_weekly_trend(spark):
    rng = np.random.default_rng(7)
    # Made-up series: B and C stopped reporting early, D reports once a week.
    data = {
        "A": [int(v) for v in rng.integers(0, 30, 140)],
        "B": [5] * 3,
        "C": [int(v) for v in np.arange(56) // 2],
        "D": [int(rng.integers(0, 90)) if i % 7 == 2 else None for i in range(138)],
    }
    got = stats.forecast_deaths(_series(spark, data)).collect()
    for country, vals in data.items():
        last = max(i for i, v in enumerate(vals) if v is not None)
        weeks = {}
        for i, v in enumerate(vals):
            if v is not None:
                weeks[(last - i) // 7] = weeks.get((last - i) // 7, 0.0) + v
        xs = np.array([-w for w in weeks], dtype=float)
        ys = np.array(list(weeks.values()))
        if len(xs) >= 2:
            slope, intercept = np.polyfit(xs, ys, 1, w=np.sqrt(0.5 ** (-xs / stats.HALF_LIFE_WEEKS)))
        else:
            slope, intercept = 0.0, ys.mean()
        mine = sorted((r for r in got if r["country"] == country), key=lambda r: r["horizon_days"])
        assert len(mine) == 7 * stats.HORIZON_WEEKS
        for r in mine:
            assert r["weeks_used"] == len(weeks)
            assert r["last_reported_date"] == dt.date(2023, 1, 1) + dt.timedelta(days=last)
            assert r["forecast_date"] == dt.date(2023, 1, 1) + dt.timedelta(days=139 + r["horizon_days"])
            h = math.ceil(r["horizon_days"] / 7)
            want = max(intercept + slope * h, 0.0) / 7
            assert math.isclose(r["forecast_new_deaths"], want, rel_tol=1e-9, abs_tol=1e-9)


def test_forecast_follows_a_held_out_linear_trend(spark):
    # Made-up series growing by 7 deaths a week; hold out the last four weeks.
    full = [10 + i // 7 for i in range(84)]
    history, held_out = full[:56], full[56:]
    got = stats.forecast_deaths(_series(spark, {"T": history})).orderBy("horizon_days").collect()
    predicted = np.array([r["forecast_new_deaths"] for r in got])
    actual = np.array(held_out, dtype=float)
    naive = np.full_like(actual, np.mean(history[-7:]))
    assert np.abs(predicted - actual).mean() < np.abs(naive - actual).mean()
