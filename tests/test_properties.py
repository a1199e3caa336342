"""Property tests: the distributed operators against plain pandas / Python."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epilake.operators import timeseries
from epilake.operators.ranking import expand_copies, global_positions
from epilake.plans.series import progress

BASE = dt.date(2024, 2, 20)

series_strategy = st.dictionaries(
    keys=st.sampled_from(["a", "b", "c", "a "]),
    values=st.dictionaries(
        keys=st.integers(min_value=0, max_value=20),
        values=st.integers(min_value=-50, max_value=10_000).map(float),
        min_size=1,
        max_size=6,
    ),
    min_size=1,
    max_size=4,
)


def _pandas_progress(data):
    days = [BASE + dt.timedelta(days=d) for obs in data.values() for d in obs]
    calendar = pd.date_range(min(days), max(days))
    out = {}
    for country, obs in data.items():
        s = pd.Series({pd.Timestamp(BASE + dt.timedelta(days=d)): v for d, v in obs.items()}).sort_index()
        filled = s.reindex(calendar).interpolate(method="time", limit_area=None)
        filled[calendar < s.index.min()] = float("nan")
        run = filled.cumsum()
        for day in calendar:
            v = filled[day]
            out[(country, day.date())] = (None if pd.isna(v) else v, None if pd.isna(v) else run[day])
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series_strategy)
def test_interpolation_and_running_sum_match_pandas(spark, data):
    rows = [(c, BASE + dt.timedelta(days=d), v) for c, obs in data.items() for d, v in obs.items()]
    obs = spark.createDataFrame(rows, "country string, date_updated date, total_vaccinations_sum double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in progress(obs).collect()}
    expected = _pandas_progress(data)
    assert set(got) == set(expected)
    for key, (v, run) in expected.items():
        gv, grun = got[key]
        if v is None:
            assert gv is None and grun is None
        else:
            assert abs(gv - v) <= 1e-9 * max(1.0, abs(v))
            assert abs(grun - run) <= 1e-9 * max(1.0, abs(run))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series_strategy)
def test_densify_row_count_is_entities_times_days(spark, data):
    rows = [(c, BASE + dt.timedelta(days=d), v) for c, obs in data.items() for d, v in obs.items()]
    obs = spark.createDataFrame(rows, "country string, date_updated date, total_vaccinations_sum double")
    dense = timeseries.densify(obs)
    all_days = [d for o in data.values() for d in o]
    span = max(all_days) - min(all_days) + 1
    assert dense.count() == len(data) * span
    assert dense.filter(F.col("total_vaccinations_sum").isNotNull()).count() == len(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abcé ", max_size=3)), min_size=0, max_size=60,
                unique=True))
def test_global_positions_follow_the_sort_order(spark, keys):
    df = spark.createDataFrame(keys or [(0, "x")], "k int, name string")
    if not keys:
        df = df.limit(0)
    ranked = global_positions(df, [F.col("k"), F.col("name")]).collect()
    expected = sorted(keys, key=lambda t: (t[0], t[1].encode("utf-8")))
    assert sorted((r["position"], r["k"], r["name"]) for r in ranked) == [
        (i + 1, k, n) for i, (k, n) in enumerate(expected)
    ]


def test_expand_copies_across_chunks(spark):
    df = spark.createDataFrame([("x", 1), ("y", 4096), ("z", 9000)], "key string, n long")
    out = expand_copies(df, "n", "copy")
    counts = {r[0]: (r[1], r[2], r[3]) for r in out.groupBy("key").agg(
        F.count("*"), F.min("copy"), F.max("copy")).collect()}
    assert counts == {"x": (1, 1, 1), "y": (4096, 1, 4096), "z": (9000, 1, 9000)}
    assert out.select("key", "copy").distinct().count() == 1 + 4096 + 9000


def test_global_positions_with_one_hot_leading_key(spark):
    # Every row shares the leading key; the second column breaks the tie.
    df = spark.range(0, 5000).select(F.lit(7).alias("k"), F.format_string("n%05d", "id").alias("name"))
    ranked = global_positions(df, [F.col("k"), F.col("name")])
    rows = sorted((r["position"], r["name"]) for r in ranked.collect())
    assert rows == [(i + 1, f"n{i:05d}") for i in range(5000)]
