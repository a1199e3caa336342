"""Column functions on made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from epilake.functions import (
    day_of_week,
    guarded_ratio,
    is_weekend,
    parse_year_month,
    utc_date,
    whole_label,
    year_month_label,
)


def test_year_month_round_trip(spark):
    df = spark.createDataFrame([("2022-07",), ("1999-12",), ("junk",)], "s string")
    parts = df.select(*[c.alias(k) for k, c in parse_year_month("s").items()])
    rows = parts.select("year", "month", year_month_label("year", "month").alias("label")).collect()
    assert [tuple(r) for r in rows] == [(2022, 7, "2022-07"), (1999, 12, "1999-12"), (None, None, None)]


def test_guarded_ratio_refuses_non_positive_divisors(spark):
    df = spark.createDataFrame([(10.0, 4.0), (10.0, 0.0), (10.0, -1.0), (10.0, None)], "n double, d double")
    assert [r[0] for r in df.select(guarded_ratio("n", "d")).collect()] == [2.5, None, None, None]


def test_weekday_and_weekend(spark):
    days = [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(day_of_week("d").alias("w")).select("w", is_weekend("w")).collect()
    assert [tuple(r) for r in rows] == [(7, True), (1, True), (2, False), (None, False)]


def test_utc_date_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_labels_round_or_truncate(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-1234567.8,), (float("inf"),)], "v double")
    rows = df.select(whole_label("v", "half_even"), whole_label("v", "truncate")).collect()
    assert [tuple(r) for r in rows] == [("2", "2"), ("4", "3"), ("-1,234,568", "-1,234,567"), (None, None)]
    assert df.select(F.lit(1)).count() == 4


def test_command_line_lists_every_job():
    from epilake.__main__ import jobs

    found = jobs()
    assert {"region_report", "lakehouse_full_build", "stream_daily_upsert", "country_progress_all"} <= set(found)
    assert len(found) >= 60


def test_column_stats_count_nan_as_a_value(spark):
    from epilake.sources.tables import column_stats

    # Made-up table with a NaN, a NULL and a date column.
    df = spark.createDataFrame(
        [(float("nan"), None, dt.date(2024, 1, 1)), (1.0, "a", None), (None, "b", None)],
        "x double, s string, d date",
    )
    got = {r["column_name"]: (r["data_type"], r["row_count"], r["null_count"])
           for r in column_stats(df, "t").collect()}
    assert got == {"x": ("double", 3, 1), "s": ("string", 3, 1), "d": ("date", 3, 2)}


def test_command_line_runs_a_job_and_stores_its_result(spark, scratch):
    from epilake.__main__ import main
    from tests.oracle import data_dir

    out = f"{scratch}/region_report"
    main(["region_report", data_dir("sf0.001"), out])
    stored = spark.read.parquet(out)
    assert stored.columns == ["who_region", "total_vaccinations_sum", "position", "label"]
    assert stored.count() > 0
