"""Most similar countries and slopes over panels, against plain calculations on made-up rows."""

import math
import random
from datetime import date

import numpy as np
import pytest

from epilake.operators import peers
from epilake.operators.coverage import monthly_panel
from epilake.operators.panel import two_way_slopes
from epilake.operators.peers import compare_with_peers, nearest_rows
from epilake.operators.shared_star import check_references
from tests.feeds import population_feed


def test_nearest_rows_are_those_of_a_full_comparison(spark):
    draw = random.Random(5)
    # A dense group, a wide one, a far point, and several rows in one place.
    points = [(draw.gauss(5, 0.01), draw.gauss(2, 0.01)) for _ in range(60)]
    points += [(draw.uniform(2, 10), draw.uniform(-4, 5)) for _ in range(60)] + [(300.0, -300.0)] + [(6.0, 1.0)] * 14
    rows = [(f"C{i:03}", x, y) for i, (x, y) in enumerate(points)]
    found = {}
    for r in nearest_rows(spark.createDataFrame(rows, "iso3 string, x double, y double"), "iso3", 10).collect():
        found.setdefault(r.iso3, {})[r.rank] = r.peer
    for key, x, y in rows:
        others = sorted((round(math.hypot(x - a, y - b), 9), other) for other, a, b in rows if other != key)
        assert [found[key][i] for i in range(1, 11)] == [other for _, other in others[:10]], key


def test_few_countries_and_missing_values(spark):
    schema = "iso3 string, population long, density double, rate double"
    rows = [("AAA", 10, 1.0, None), ("BBB", 100, 1.0, 4.0), ("CCC", 1000, 1.0, 8.0)]
    found = {r.iso3: (r.peers, r.peer_rate) for r in compare_with_peers(spark.createDataFrame(rows, schema), ["rate"]).collect()}
    assert found == {"AAA": (["BBB", "CCC"], 6.0), "BBB": (["AAA", "CCC"], 8.0), "CCC": (["BBB", "AAA"], 4.0)}
    (alone,) = compare_with_peers(spark.createDataFrame(rows[:1], schema), ["rate"]).collect()
    assert (alone.peers, alone.peer_rate) == ([], None)


def test_slopes_equal_those_with_a_column_per_effect(spark):
    draw = random.Random(3)
    rows = []
    for unit in range(12):
        for period in range(9):
            if draw.random() < 0.7:
                x = draw.random() * unit
                rows.append((unit, 100 + period, 3 * unit - period**2 + 1.5 * x + draw.gauss(0, 0.1), x, float(unit + 2 * period)))
    points, (slope, undetermined) = two_way_slopes(
        spark.createDataFrame(rows, "unit int, period int, y double, x double, sum double"), "unit", "period", "y", ["x", "sum"]
    )
    table = np.array([[*np.eye(12)[u], *np.eye(9)[p - 100], x] for u, p, _, x, _ in rows])
    assert points == len(rows) and undetermined is None
    assert slope == pytest.approx(np.linalg.lstsq(table, np.array([r[2] for r in rows]), rcond=None)[0][-1], rel=1e-9)


def test_panel_without_rows(spark):
    empty = spark.createDataFrame([], "unit int, period int, y double, x double")
    assert two_way_slopes(empty, "unit", "period", "y", ["x"]) == (0, [None])


def test_each_fact_needs_exactly_one_row_of_its_dimension(spark):
    facts = spark.createDataFrame([("AAA",), ("AAA",), ("BBB",)], "iso3 string")
    check_references(facts, spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "iso3 string"), "iso3")
    for wrong in (["AAA"], ["AAA", "BBB", "BBB"]):
        with pytest.raises(ValueError, match="BBB"):
            check_references(facts, spark.createDataFrame([(k,) for k in wrong], "iso3 string"), "iso3")


def test_monthly_panel_takes_the_coverage_of_earlier_month_ends(spark):
    current = spark.createDataFrame(
        [("AA", date(2023, 4, 2), 3), ("AA", date(2023, 4, 9), None), ("AA", date(2023, 5, 1), None), ("ZZ", date(2023, 4, 2), 1)],
        "country_code string, date_reported date, new_deaths long",
    )
    reports = spark.createDataFrame(
        [("AAA", date(2023, 2, 28), 10.0), ("AAA", date(2023, 3, 31), 30.0), ("AAA", date(2023, 4, 1), 90.0)],
        "iso3 string, date_updated date, persons_vaccinated_1plus_dose double",
    )
    (row,) = monthly_panel(current, reports, population_feed(spark, [("AAA", "AA", "Aland", 200)]), range(1, 4)).collect()
    assert (row.iso3, row.month, row.rate) == ("AAA", date(2023, 4, 1), 1_000_000 * 3 / (200 * 30))
    assert (row.coverage_1, row.coverage_2, row.coverage_3) == (15.0, 5.0, 0.0)


def test_more_tasks_share_more_points_and_copies_in_one_place(spark, monkeypatch):
    monkeypatch.setattr(peers, "POINTS_PER_TASK", 20)
    rows = [(f"C{i:03}", 6.0, 1.0) for i in range(50)] + [("D", 6.5, 1.0), ("E", 9.0, 1.0)]
    found = nearest_rows(spark.createDataFrame(rows, "iso3 string, x double, y double"), "iso3", 3)
    assert found.rdd.getNumPartitions() == 3
    nearest = {}
    for r in sorted(found.collect()):
        nearest.setdefault(r.iso3, {})[r.rank] = r.peer
    assert nearest["C000"] == {1: "C001", 2: "C002", 3: "C003"} and nearest["C049"] == nearest["D"] == {1: "C000", 2: "C001", 3: "C002"}
    assert nearest["E"] == {1: "D", 2: "C000", 3: "C001"}
