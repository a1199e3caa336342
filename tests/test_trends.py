"""Histories, curves, waves, groups, coverage and rates, worked out by hand on
made-up reports."""

import functools
import itertools
import math
from datetime import date, datetime, timedelta

import pytest

from epilake.operators import coverage, curves
from epilake.operators.asof import join_as_of
from epilake.operators.grouping import group_profiles
from epilake.operators.history import in_force, merge_history, versions
from epilake.operators.nowcast import estimate_final, reported_by_month_end
from epilake.operators.stats import mortality_vs_vaccination_points
from epilake.operators.upsert import daily_current, daily_current_candidates, vaccination_current, vaccination_current_candidates
from epilake.plans.upkeep import merge_daily_history
from epilake.sources.snapshots import read_snapshot
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tests.feeds import daily_feed, population_feed, vaccination_feed

DAY = datetime(2024, 1, 1)


def arrivals(spark, *rows):
    """rows: (Date_reported, New_deaths, day of arrival[, Admin_area])."""
    return daily_feed(
        spark,
        [(d, "Aland", "EURO", n, 0, 0, 0, area[0] if area else None, DAY + timedelta(days=at)) for d, n, at, *area in rows],
    )


def periods(history):
    return sorted((str(r.date_reported), r.version, r.new_deaths, (r.valid_from - DAY).days, r.valid_to and (r.valid_to - DAY).days)
                  for r in versions(history).collect())


def test_late_arrival_splits_a_period_between_two_equal_reports(spark, scratch):
    path = f"{scratch}/history"
    merge_daily_history(spark, arrivals(spark, ("2023-12-30", 5, 1), ("2023-12-30", 5, 3)), path)
    assert periods(read_snapshot(spark, path)) == [("2023-12-30", 1, 5, 1, None)]
    late = arrivals(spark, ("2023-12-30", 7, 2))
    for _ in range(2):  # the second time adds nothing
        merge_daily_history(spark, late, path)
        assert periods(read_snapshot(spark, path)) == [
            ("2023-12-30", 1, 5, 1, 2), ("2023-12-30", 2, 7, 2, 3), ("2023-12-30", 3, 5, 3, None)
        ]


def test_history_is_the_same_for_all_orders_of_batches(spark):
    batches = [
        arrivals(spark, ("2024-01-01", 1, 1), ("2024-01-02", None, 2), ("no date", 3, 2)),
        arrivals(spark, ("2024-01-01", 2, 5), ("2024-01-01", 4, 5), ("2024-01-01", 1, 1)),
        arrivals(spark, ("2024-01-01", 1, 3), ("2024-01-02", 0, 4), ("2024-01-01", 1, 3, "North")),
    ]
    found = []
    for order in itertools.permutations(batches):
        history = None
        for batch in order:
            history = merge_history(history, daily_current_candidates(batch))
        found.append(sorted(map(str, versions(history).collect())))
    assert len(found[0]) == 5 and all(x == found[0] for x in found)


def test_history_gives_back_every_past_state(spark):
    feed = arrivals(spark, *[("2024-01-01", n, at) for at, n in enumerate([3, 3, None, 3, 8, 8, 2])], ("2024-01-02", 1, 4))
    history = merge_history(None, daily_current_candidates(feed)).persist()
    for at in range(-1, 8):
        moment = F.lit(DAY + timedelta(days=at))
        then = daily_current(daily_current_candidates(feed.where(F.col("ingested_at") <= moment)))
        columns = ["date_reported", "new_deaths"]
        assert sorted(in_force(history, moment).select(columns).collect(), key=str) == sorted(then.select(columns).collect(), key=str)


def test_history_takes_one_shuffle(spark, capsys):
    rows = daily_current_candidates(arrivals(spark, ("2024-01-01", 1, 1), ("2024-01-01", 1, 1), ("2024-01-01", 2, 1, "North")))
    merge_history(None, rows).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_nowcast_goes_through_the_history_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    history = versions(merge_history(None, daily_current_candidates(arrivals(spark, ("2024-01-05", 1, 9), ("2024-03-05", None, 70)))))
    watched = history.mapInArrow(seen, history.schema)
    found = reported_by_month_end(watched, F.lit(DAY + timedelta(days=95))).where("dated").collect()
    assert read.value == 2
    assert sorted((r.month % 12 + 1, r.seen % 12 + 1, r.reported) for r in found) == [(1, 1, 1), (1, 2, 1), (1, 3, 1), (1, 4, 1), (3, 3, 0), (3, 4, 0)]


def test_nowcast_multiplies_the_growth_of_earlier_months(spark):
    # January grows from 10 to 20 in February; so February's 30 should become 60.
    feed = arrivals(
        spark, ("2024-01-05", 10, 9), ("2024-01-06", 10, 40), ("2024-02-05", 30, 45), ("2024-02-05", 50, 70), ("2024-01-06", None, 95),
    )
    history = versions(merge_history(None, daily_current_candidates(feed)))
    found = estimate_final(reported_by_month_end(history, F.lit(DAY + timedelta(days=95)))).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (1, 0, 10, 10.0, 10), (1, 1, 20, 20.0, 10), (1, 2, 20, 20.0, 10), (1, 3, 10, 10.0, 10),
        (2, 0, 30, 60.0, 50), (2, 1, 50, 50.0, 50), (2, 2, 50, 25.0, 50),
    ]


def test_as_of_join_takes_the_last_state_of_the_same_key(spark):
    states = spark.createDataFrame([("a", None, 0), ("a", date(2024, 1, 5), 1), ("a", date(2024, 1, 9), 2)], "k string, d date, s int")
    days = [("a", date(2024, 1, n)) for n in (4, 5, 5, 8, 9)] + [("b", date(2024, 1, 9)), ("a", None), (None, date(2024, 1, 9))]
    found = join_as_of(spark.createDataFrame(days, "k string, d date"), states, "k", "d", "s").collect()
    assert sorted((str(r.k), str(r.d), r.s) for r in found if r.s is not None) == [
        ("a", "2024-01-04", 0), ("a", "2024-01-05", 1), ("a", "2024-01-05", 1), ("a", "2024-01-08", 1), ("a", "2024-01-09", 2)
    ]
    assert len(found) == len(days)


def test_weekly_report_is_spread_and_gaps_between_areas_are_filled(spark):
    feed = arrivals(
        spark, ("2024-01-01", 7, 0, "N"), ("2024-01-05", 8, 0, "N"), ("2024-01-06", None, 0, "N"), ("2024-01-08", -2, 0, "S"),
        ("2024-01-09", 1, 0, "S"),
    )
    days = curves.comparable_days(daily_current(daily_current_candidates(feed))).orderBy("date").collect()
    assert [r.new_deaths for r in days] == [7, 2, 2, 2, 2, 0, 0, -2, 1]
    assert [r.date for r in days] == [date(2024, 1, n) for n in range(1, 10)]
    assert days[1].average_7d == pytest.approx(4.5) and days[7].average_7d == pytest.approx(6 / 7)


def curve(spark, *runs):
    """A country's days from runs of (days, deaths); the average is the day's own value."""
    values = [v for n, v in runs for _ in range(n)]
    rows = [("A", date(2024, 1, 1) + timedelta(days=i), float(v), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "country_code string, date date, new_deaths double, average_7d double")


def test_waves_of_28_days_and_waves_still_open(spark):
    days = curve(spark, (100, 0), (28, 9), (50, 0), (27, 9), (200, 0), (10, 8), (20, 9), (3, 8))
    found = curves.waves(days).orderBy("wave").collect()
    start = date(2024, 1, 1)
    assert [(r.wave, (r.start_date - start).days, (r.peak_date - start).days, (r.end_date - start).days) for r in found] == [
        (1, 100, 100, 127), (2, 405, 415, 437)
    ]
    assert [r.new_deaths for r in found] == [252, 284] and found[1].peak_average == 9


def test_no_wave_at_the_mark_or_where_nothing_is_left(spark):
    assert not curves.waves(curve(spark, (30, 2), (30, 0))).collect()  # exactly twice the mean
    assert not curves.waves(curve(spark, (1, 5), (1, -5), (40, 1e-16))).collect()


def test_profiles_leave_out_negative_quarters(spark):
    days = curve(spark, (91, 1), (91, -1), (92, 0), (92, 3)).unionByName(
        curve(spark, (3, 0)).withColumn("country_code", F.lit("B"))
    )
    found = {r.country_code: r.profile for r in curves.quarterly_profiles(days).collect()}
    assert found["B"] is None and found["A"] == pytest.approx([91 / 367, 0, 0, 276 / 367])


def test_groups_are_near_their_means_and_stay_the_same(spark):
    centres = [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0.5, 0.5, 0]]
    rows = [(f"{c}-{i}", [x * 0.9 + ((i * 7 + j * 3) % 5) / 50 for j, x in enumerate(centre)])
            for c, centre in enumerate(centres) for i in range(12)]
    profiles = spark.createDataFrame([*rows, ("none", None)], "k string, profile array<double>")
    found = {r.k: r for r in group_profiles(profiles, "k", 4).collect()}
    assert found["none"].group is None and found["none"].distance is None
    members = {}
    for key, profile in rows:
        members.setdefault(found[key].group, []).append(profile)
    assert sorted(members) == [1, 2, 3, 4]
    means = {g: [sum(x) / len(x) for x in zip(*m)] for g, m in members.items()}
    for key, profile in rows:
        own = math.dist(profile, means[found[key].group])
        assert found[key].distance == pytest.approx(own, abs=1e-6)
        assert own <= min(math.dist(profile, m) for m in means.values()) + 0.01
    again = {r.k: r.group for r in group_profiles(profiles.repartition(5), "k", 4).collect()}
    assert again == {k: r.group for k, r in found.items()}


@pytest.mark.parametrize(("values", "groups"), [([], set()), ([[1.0]] * 4, {1}), ([[1.0], [0.5], [1.0]], {1, 2})])
def test_fewer_profiles_than_groups(spark, values, groups):
    profiles = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "k string, profile array<double>")
    assert {r.group for r in group_profiles(profiles, "k", 5).collect()} == groups


def test_mortality_by_coverage_of_the_day(spark):
    current = daily_current(daily_current_candidates(daily_feed(spark, [
        ("2021-12-30", "Aland", None, 1), ("2022-01-02", "Aland", None, 5), ("2022-01-03", "Aland", None, None), ("2022-01-04", "Bland", None, 9),
    ])))
    reports = vaccination_current(vaccination_current_candidates(vaccination_feed(spark, [
        ("Aland", None, "2021-12-31", 1.0, 290.0), ("Aland", None, "2022-01-02", 1.0, 2000.0), ("Aland", None, "2022-01-03", 1.0, -1.0),
        ("Aland", None, "2022-03-01", 1.0, 10.0),
    ])))
    people = population_feed(spark, [("ALA", "AL", "Aland", 1000), ("CLA", "CL", "Cland", 10), ("BLA", "BL", "Bland", 0)])
    span = F.struct(F.lit(date(2021, 12, 30)).alias("first"), F.lit(date(2022, 1, 4)).alias("last"))
    found = coverage.mortality_by_coverage(current, reports, people, span).orderBy("year", "band").collect()
    assert [tuple(r)[:5] for r in found] == [
        (2021, 0, 3, 1020, 1), (2021, 20, 1, 1000, 0), (2022, 0, 4, 40, 0), (2022, 20, 1, 1000, 0), (2022, 100, 3, 3000, 5)
    ]
    assert found[4].deaths_per_million_person_days == pytest.approx(5e6 / 3000)


def test_monthly_doses_follow_the_line_between_reports(spark):
    reports = vaccination_current(vaccination_current_candidates(vaccination_feed(spark, [
        ("Aland", "EURO", "2021-01-21", 100.0, 1.0), ("Aland", "EURO", "2021-04-11", 900.0, 1.0), ("Aland", "AFRO", "2021-04-20", 850.0, 1.0),
        ("Aland", "EURO", "2021-04-30", float("nan"), 1.0),
    ])))
    found = coverage.monthly_doses(reports).orderBy("month").collect()
    assert [(r.month, r.who_region, r.doses_given) for r in found] == [(1, "AFRO", 200), (2, "AFRO", 280), (3, "AFRO", 310), (4, "AFRO", 60)]
    assert found[1].doses_per_day == 10


def test_yearly_rates_use_the_population_of_the_year(spark):
    current = daily_current(daily_current_candidates(daily_feed(spark, [("2021-05-01", "Aland", None, 3), ("2023-05-01", "Bland", None, None)])))
    reports = vaccination_current(vaccination_current_candidates(vaccination_feed(spark, [
        ("Aland", None, "2021-01-01", 50.0, 1.0), ("Aland", None, "2022-01-01", 80.0, 1.0), ("Aland", None, "2022-02-01", float("inf"), 1.0)])))
    people = population_feed(spark, [("ALA", "AL", "Aland", 1), ("BLA", "BL", "Bland", 1)])
    yearly = spark.createDataFrame([("ALA", 2021, 1000), ("ALA", 2021, None), ("ALA", 2022, 0), ("BLA", 2023, 10)], "iso3 string, year int, population long")
    found = {(r.iso3, r.year): tuple(r)[3:] for r in coverage.yearly_rates(current, reports, people, yearly).collect()}
    nothing = (None, None, None, None, None)
    assert found == {
        ("ALA", 2021): (1000, 3, 300.0, 50.0, 5.0), ("ALA", 2022): (0, None, None, 80.0, None), ("ALA", 2023): nothing,
        ("BLA", 2021): nothing, ("BLA", 2022): nothing, ("BLA", 2023): (10, None, None, None, None),
    }


def test_one_point_for_countries_that_share_a_code(spark):
    status = spark.createDataFrame(
        [("AAA", date(2024, 1, 1), 90.0), ("AAA", date(2024, 1, 2), 40.0), ("AAA", date(2024, 1, 2), 50.0), ("AAA", date(2024, 1, 3), None)],
        "iso3 string, date_updated date, doses_per_100 double",
    )
    deaths = spark.createDataFrame([("A", 7.0)], "country_code string, deaths_per_100k double")
    people = population_feed(spark, [("AAA", "A", "Aland", 10)])
    assert [tuple(r) for r in mortality_vs_vaccination_points(people, status, deaths).collect()] == [("AAA", "A", 50.0, 7.0)]


def named_curve(spark, code, first, values, name):
    rows = [(code, first + timedelta(days=n), float(v), float(v)) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, f"country_code string, date date, {name} double, average_7d double")


def test_deaths_follow_cases_at_the_delay_that_fits_best(spark):
    first = date(2021, 1, 1)
    cases = [100 + 10 * (n * n % 17) for n in range(60)]
    deaths = [0] * 5 + [c / 50 for c in cases[:-5]]
    found = curves.best_delays(
        named_curve(spark, "AA", first, deaths, "new_deaths")
        .union(named_curve(spark, "BB", first, [3] * 60, "new_deaths"))
        .union(named_curve(spark, "CC", first, deaths[:9], "new_deaths")),
        named_curve(spark, "AA", first, cases, "new_cases").union(named_curve(spark, "BB", first, cases, "new_cases")),
        max_delay=8,
    )
    rows = {r.country_code: r for r in found.collect()}
    best = rows["AA"]
    assert (best.days, best.delay_days) == (52, 5)
    assert math.isclose(best.correlation, 1) and math.isclose(best.deaths_per_100_cases, 2)
    # A flat curve fits no delay; a country without cases has no days.
    assert tuple(rows["BB"])[1:] == (52, None, None, None)
    assert tuple(rows["CC"])[1:] == (0, None, None, None)


def test_days_are_sorted_in_as_many_tasks_as_asked_for(spark):
    current = daily_current(daily_current_candidates(arrivals(spark, ("2024-01-01", 7, 0), ("2024-01-05", 8, 0))))
    days = curves.comparable_days(current, tasks=5)
    assert days.rdd.getNumPartitions() == 5
    assert sorted(days.collect()) == sorted(curves.comparable_days(current).collect())


def test_curves_of_two_values_share_their_shuffles(spark, capsys):
    def report(day, cases, deaths, area=None, country="Aland", code="AL", at=0):
        return (f"2024-01-{day:02}", country, "EURO", deaths, cases, 0, 0, area, DAY + timedelta(days=at), code)

    feed = daily_feed(spark, [
        report(1, 3, None), report(4, 6, 9), report(4, 6, 9), report(5, None, 4), report(5, None, None, at=-1), report(7, 8, None),
        report(5, 5, 1, "N"), report(12, 7, 7, "N"), report(12, 1, 2, "N", "Åland"), report(2, 5, None, country="Nodeath", code="ND"),
    ])
    current = daily_current(daily_current_candidates(feed))
    both = curves.comparable_days(current, ["new_deaths", "new_cases"]).persist()
    for value in ("new_deaths", "new_cases"):
        alone = curves.comparable_days(current, value).orderBy("country_code", "date").collect()
        beside = both.where(F.col(value).isNotNull()).select("country_code", "date", value, f"{value}_7d")
        for one, other in zip(alone, beside.orderBy("country_code", "date").collect(), strict=True):
            assert one[:2] == other[:2] and one[2:] == pytest.approx(other[2:])
    both.unpersist()
    capsys.readouterr()
    curves.best_delays(curves.comparable_days(current, ["new_deaths", "new_cases"])).explain()
    # One for the current rows, one by unit and one by country.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3


def test_delays_are_the_same_from_one_table_of_curves_and_from_two(spark):
    first = date(2021, 1, 1)
    cases = [100 + 10 * (n * n % 17) for n in range(60)]
    deaths, names = [0] * 5 + [c / 50 for c in cases[:-5]], ["country_code", "date"]

    def all_codes(values, name, *codes):
        return functools.reduce(DataFrame.union, [named_curve(spark, code, first, values, name) for code in codes])

    apart = all_codes(deaths, "new_deaths", "AA", "BB", None), all_codes(cases, "new_cases", "AA", "CC", None)
    renamed = [x.withColumnRenamed("average_7d", f"{x.columns[2]}_7d") for x in apart]
    both = renamed[0].unionByName(renamed[1], allowMissingColumns=True).groupBy(names).agg(
        *[F.max(c).alias(c) for x in renamed for c in x.columns[2:]]
    )
    found = [sorted(map(tuple, x.collect()), key=str) for x in (curves.best_delays(*apart), curves.best_delays(both))]
    assert found[0] == found[1] and [x[:2] for x in found[0]] == [("AA", 18), ("BB", 0), (None, 0)]


def test_profiles_go_through_the_days_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    days = curve(spark, (91, 1), (91, 2))
    assert curves.quarterly_profiles(days.mapInArrow(seen, days.schema)).count() == 1
    assert read.value == 182


def test_delays_make_no_row_for_every_day_and_delay(spark, capsys):
    first = date(2021, 1, 1)
    deaths, cases = (named_curve(spark, "AA", first, range(60), name) for name in ("new_deaths", "new_cases"))
    curves.best_delays(deaths, cases).explain()
    plan = capsys.readouterr().out
    assert "explode" not in plan and "collect_list" not in plan
