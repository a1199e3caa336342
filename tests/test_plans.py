"""Plan shape: native expressions only, filters at the scan, bounded windows."""

import pytest

from epilake.plans import deaths, quality, series, vaccination
from tests.oracle import data_dir

PLANNED = {
    "region_report": vaccination.region_report,
    "star_join": vaccination.star_join,
    "country_progress_all": series.country_progress_all,
    "dense_country_calendar": series.dense_country_calendar,
    "cumulative_deaths_by_country": deaths.cumulative_deaths_by_country,
    "monthly_deaths_report": deaths.monthly_deaths_report,
    "mortality_vaccination_regression": deaths.mortality_vaccination_regression,
    "late_daily_arrivals": quality.late_daily_arrivals,
    "cumulative_consistency_check": quality.cumulative_consistency_check,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_udf_and_no_cartesian_product(spark, name):
    plan = _plan(PLANNED[name](spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_null_total_filter_reaches_the_scan(spark):
    plan = _plan(vaccination.region_report(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(TOTAL_VACCINATIONS)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(deaths.deaths_by_month(spark, data_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    schema = read[read.index("ReadSchema"):]
    assert "Date_reported" in schema and "New_deaths" in schema
    assert "Country_code" not in schema and "ingested_at" not in schema


def test_series_windows_are_partitioned_by_country(spark):
    plan = _plan(series.country_progress_all(spark, data_dir("sf0.001")))
    assert "Window" in plan
    assert "hashpartitioning(country" in plan


def _formatted(spark, df) -> str:
    return df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_monthly_report_prefilters_report_text_at_the_scan(spark):
    plan = _formatted(spark, deaths.monthly_deaths_report(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(Date_reported,2022-07-01)" in plan
    assert "LessThan(Date_reported,2024-02-01)" in plan


def test_repeated_rows_take_one_scan(spark):
    assert _plan(quality.repeated_daily_rows(spark, data_dir("sf0.001"))).count("FileScan") == 1


def test_star_join_does_not_shuffle_the_fact_by_date(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(vaccination.star_join(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(coalesce(date_updated" not in plan
    assert "BroadcastHashJoin [coalesce(date_updated" in plan


def test_calendar_bounds_come_from_one_subquery(spark):
    df = series.dense_country_calendar(spark, data_dir("sf0.001"))
    df.collect()
    formatted = _formatted(spark, df)
    assert formatted.count("Hosting Expression = Subquery") == 1
    assert "Hosting Expression = ReusedSubquery" in formatted
