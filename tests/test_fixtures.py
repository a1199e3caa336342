"""Hand-sized cases with results worked out by hand."""

import datetime as dt
import math

from epilake.operators import reports, star, timeseries
from epilake.operators.cleaning import silver_deaths, silver_vaccinations
from epilake.plans.series import progress
from tests.feeds import daily_feed, vaccination_feed

D = dt.date

# Made-up countries A-D.
VACC = [
    ("A", "North", "2023-12-30", 10.0, 5.0),
    ("A", "North", "2024-01-02", 40.0, 0.0),
    ("B", None, None, 7.0, -1.0),
    ("B", None, "2023-12-29", 5.0, 10.0),
    ("C", "South", "2024-01-03", 100.0, None),
    ("D", "South", "2024-01-09", None, 3.0),
]


def fact_of(spark, rows=VACC):
    return star.gold_fact(silver_vaccinations(vaccination_feed(spark, rows)))


def test_silver_drops_missing_totals_and_labels_regions(spark):
    fact = fact_of(spark)
    assert fact.count() == 5
    regions = {r["country"]: r["who_region"] for r in fact.collect()}
    assert regions["B"] == "Unknown" and regions["A"] == "North"


def test_progression_and_ratio(spark):
    rows = star.enrich_fact(fact_of(spark)).collect()
    got = {(r["country"], r["date_updated"]): (r["progression_vaccinations"], r["vaccination_ratio"]) for r in rows}
    assert got[("A", D(2023, 12, 30))] == (None, 2.0)
    assert got[("A", D(2024, 1, 2))] == (30.0, None)
    assert got[("B", None)] == (None, None)
    assert got[("B", D(2023, 12, 29))] == (-2.0, 0.5)
    assert got[("C", D(2024, 1, 3))] == (None, None)


def test_enrich_keeps_copies_and_gives_them_zero_change(spark):
    rows = VACC[:2] + [VACC[1]] * 3
    out = star.enrich_fact(fact_of(spark, rows)).collect()
    assert len(out) == 5
    changes = sorted((r["progression_vaccinations"] for r in out), key=lambda v: (v is None, v))
    assert changes == [0.0, 0.0, 0.0, 30.0, None]


def test_region_average_and_year_totals(spark):
    fact = fact_of(spark)
    regions = {r[0]: r[1] for r in reports.total_by_region(fact).collect()}
    assert regions == {"North": 50.0, "South": 100.0, "Unknown": 12.0}
    avg = {r[0]: r[1] for r in reports.avg_by_country(fact).collect()}
    assert avg == {"A": 25.0, "B": 6.0, "C": 100.0}
    years = {r[0]: r[1] for r in reports.total_by_year(fact).collect()}
    assert years == {2023: 15.0, 2024: 140.0, None: 7.0}
    yearly = [(r["year"], r["total_vaccinations_sum"], r["label"]) for r in reports.yearly_report(fact).collect()]
    assert yearly == [(2023, 15.0, "15"), (2024, 140.0, "140")]


def test_date_dimension_enrichment(spark):
    silver = silver_vaccinations(vaccination_feed(spark, VACC))
    dates = star.dim_date_enriched(star.dim_date(silver)).collect()
    assert len(dates) == 5  # D has no total, so its date never reaches Silver
    assert all(r["season"] == "Winter" for r in dates)
    weekend = [r["date_updated"] for r in dates if r["is_weekend"]]
    assert weekend == [D(2023, 12, 30)]
    null_row = [r for r in dates if r["date_updated"] is None][0]
    assert null_row["is_weekend"] is False and null_row["day_of_week"] is None


def test_season_boundaries(spark):
    from pyspark.sql import functions as F

    from epilake.functions import season

    months = spark.range(0, 14).select(F.col("id").cast("int").alias("m"))
    got = {r[0]: r[1] for r in months.select("m", season("m")).collect()}
    assert [got[m] for m in (12, 1, 2, 3, 5, 6, 8, 9, 11)] == [
        "Winter", "Winter", "Winter", "Spring", "Spring", "Summer", "Summer", "Fall", "Fall"
    ]
    assert got[0] == "Winter" and got[13] == "Winter"
    assert spark.range(1).select(season(F.lit(None).cast("int"))).first()[0] == "Winter"


def test_progress_of_two_earliest_spans_everyones_calendar(spark):
    obs = timeseries.observations(fact_of(spark))
    chosen = timeseries.earliest_entities(obs, 2)
    assert [r["country"] for r in chosen.orderBy("position").collect()] == ["B", "A"]
    rows = progress(obs, chosen).collect()
    got = {(r["country"], r["date_updated"]): (r["total_vaccinations_sum"], r["cumulative_vaccinations"]) for r in rows}
    expected_a = [(None, None), (10, 10), (20, 30), (30, 60), (40, 100), (40, 140)]
    expected_b = [(5, 5), (5, 10), (5, 15), (5, 20), (5, 25), (5, 30)]
    days = [D(2023, 12, 29) + dt.timedelta(days=i) for i in range(6)]
    assert len(rows) == 12
    for day, a, b in zip(days, expected_a, expected_b):
        assert got[("A", day)] == a
        assert got[("B", day)] == b


def test_monthly_deaths_report_default_months(spark):
    # Made-up daily rows.
    feed = daily_feed(
        spark,
        [
            ("2022-07-01", "A", "North", 4),
            ("2022-07-31", "B", None, -1),
            ("2022-08-15", "A", "North", 9),
            ("2022-09-01", "A", "North", None),
            ("n/a", "A", "North", 50),
        ],
    )
    silver = silver_deaths(feed)
    assert silver.count() == 4
    rows = reports.monthly_deaths_report(silver).collect()
    assert [(r["year_month"], r["monthly_new_deaths"]) for r in rows] == [("2022-07", 3), ("2022-09", None)]


def test_invalid_dates_become_null(spark):
    from pyspark.sql import functions as F

    from epilake.functions import parse_date

    texts = ["2023-02-30", "2021-02-29", "2024-02-29", "20220515", "31/12/2022", "TBD", "", " 2023-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    assert got == [None, None, D(2024, 2, 29), None, None, None, None, None, None]


def test_gap_across_leap_day_interpolates_by_days(spark):
    fact = fact_of(spark, [("E", "X", "2024-02-27", 0.0, 1.0), ("E", "X", "2024-03-02", 40.0, 1.0)])
    rows = progress(timeseries.observations(fact)).orderBy("date_updated").collect()
    assert [r["date_updated"] for r in rows][2] == D(2024, 2, 29)
    assert [r["total_vaccinations_sum"] for r in rows] == [0.0, 10.0, 20.0, 30.0, 40.0]


def test_non_finite_sums_are_left_out_of_the_yearly_report(spark):
    inf = float("inf")
    fact = fact_of(
        spark,
        [("F", "X", "2021-05-01", inf, 1.0), ("G", "X", "2022-05-01", 3.0, 1.0), ("H", "X", "2023-01-01", math.nan, 1.0)],
    )
    assert [r["year"] for r in reports.yearly_report(fact).collect()] == [2022]
    obs = timeseries.observations(fact)
    assert {r["country"] for r in obs.collect()} == {"F", "G"}


def test_empty_input_gives_empty_series(spark):
    fact = fact_of(spark, [("A", "X", None, 1.0, 1.0)])
    obs = timeseries.observations(fact)
    assert obs.count() == 0
    assert progress(obs).count() == 0
    assert timeseries.calendar(obs).count() == 0
    bounds = timeseries.date_bounds(obs).collect()
    assert len(bounds) == 1 and bounds[0]["first_date"] is None


def test_duplicate_country_dates_are_summed(spark):
    fact = fact_of(spark, [("A", "X", "2023-01-01", 1.0, 1.0), ("A", "X", "2023-01-01", 2.0, 1.0)])
    assert [r["total_vaccinations_sum"] for r in timeseries.observations(fact).collect()] == [3.0]


def test_region_report_ranks_nan_last_and_labels_truncate(spark):
    fact = fact_of(
        spark,
        [("A", "R1", "2023-01-01", 1234567.9, 1.0), ("B", "R2", "2023-01-01", math.nan, 1.0),
         ("C", "R3", "2023-01-01", -2500.7, 1.0)],
    )
    rows = reports.region_report(fact).collect()
    assert [(r["who_region"], r["position"], r["label"]) for r in rows] == [
        ("R1", 1, "1,234,567"), ("R3", 2, "-2,500"), ("R2", 3, None)
    ]


def test_current_report_ties_prefer_nan_then_larger_values_and_null_lowest(spark):
    from epilake.operators.upsert import vaccination_current, vaccination_current_candidates

    at = dt.datetime(2024, 3, 1, 8, 0)
    later = dt.datetime(2024, 3, 2, 8, 0)
    nan = float("nan")
    rows = [
        # Made-up reports of one country and day.
        ("K", "X", "2024-02-01", 10.0, 5.0, None, None, "KKK", at),
        ("K", "X", "2024-02-01", 20.0, 5.0, None, None, "KKK", at),
        ("K", "X", "2024-02-01", nan, 5.0, None, None, "KKK", at),
        ("K", "X", "2024-02-01", 1.0, None, None, None, "KKK", later),
        ("K", "X", "2024-02-01", 1.0, 0.0, None, None, "KKK", later),
        ("L", None, "2024-02-01", 3.0, 1.0, None, None, "LLL", at),
        ("L", "A", "2024-02-01", 3.0, 1.0, None, None, "LLL", at),
    ]
    current = vaccination_current(vaccination_current_candidates(vaccination_feed(spark, rows)))
    got = {r["country"]: r for r in current.collect()}
    assert got["K"]["ingested_at"] == later and got["K"]["persons_vaccinated_1plus_dose"] == 0.0
    assert got["L"]["who_region"] == "A"

    earlier_only = vaccination_current(vaccination_current_candidates(vaccination_feed(spark, rows[:3])))
    assert math.isnan(earlier_only.first()["total_vaccinations"])


def test_white_space_names_are_blank_and_fold_for_matching(spark):
    from epilake.operators.cleaning import daily_checks, split_quarantine
    from epilake.operators.quality import name_reconciliation

    # Made-up names padded with tabs and spaces.
    daily = daily_feed(spark, [("2023-01-01", "\t ", "R", 1), ("2023-01-01", "Aland\t", "R", 1),
                               ("2023-01-01", "Borea", "R", 1)])
    failed, clean = split_quarantine(daily, daily_checks())
    assert [r["reasons"] for r in failed.collect()] == [["blank_country"]]
    vacc = vaccination_feed(spark, [(" aland ", "R", "2023-01-01", 1.0, 1.0), ("Borea", "R", "2023-01-01", 1.0, 1.0)])
    got = {r["daily_country"]: r["vaccination_country"] for r in name_reconciliation(daily, vacc).collect()}
    assert got == {"\t ": None, "Aland\t": " aland "}


def test_repeated_rows_are_exact_even_when_hashes_collide(spark):
    from epilake.operators.quality import repeated_rows

    # Made-up rows; (x, NULL) and (NULL, x) hash alike but are different rows.
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("y", "z"), ("y", "z"), ("y", "z"), (None, None), (None, None)],
        "a string, b string",
    )
    got = sorted((tuple(r) for r in repeated_rows(df).collect()), key=repr)
    assert got == sorted([("y", "z", 3), (None, None, 2)], key=repr)


def test_tie_at_the_top_n_cutoff_is_broken_by_country(spark):
    # Made-up countries; Q and P tie for second place on their first date.
    fact = fact_of(
        spark,
        [("Z", "X", "2023-01-01", 1.0, 1.0), ("Q", "X", "2023-01-02", 1.0, 1.0),
         ("P", "X", "2023-01-02", 1.0, 1.0), ("A", "X", "2023-01-03", 1.0, 1.0)],
    )
    top = timeseries.earliest_entities(timeseries.observations(fact), 2).orderBy("position").collect()
    assert [(r["country"], r["position"]) for r in top] == [("Z", 1), ("P", 2)]
    ranked = timeseries.rank_first_seen(timeseries.observations(fact)).orderBy("position").collect()
    assert [r["country"] for r in ranked] == ["Z", "P", "Q", "A"]
