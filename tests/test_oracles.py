"""Every job with an exact result against its reference SQL, run in DuckDB,
on the smallest tables and on the odd tables (NULLs, repeats, repeated keys)."""

import pytest

from epilake.plans import deaths, lakehouse, quality, series, shared_star, trends, upkeep, vaccination
from epilake.streaming import backfill
from tests.oracle import data_dir, diff, duck

JOBS = {
    "coverage_target_dates": (vaccination.coverage_target_dates, vaccination.COVERAGE_TARGET_DATES_SQL),
    "running_vaccination_totals": (series.running_vaccination_totals, series.RUNNING_VACCINATION_TOTALS_SQL),
    "deaths_progression": (deaths.deaths_progression, deaths.DEATHS_PROGRESSION_SQL),
    "star_join": (vaccination.star_join, vaccination.STAR_JOIN_SQL),
    "vaccination_per_100": (vaccination.vaccination_per_100, vaccination.VACCINATION_PER_100_SQL),
    "deaths_per_100k_by_country": (deaths.deaths_per_100k_by_country, deaths.DEATHS_PER_100K_BY_COUNTRY_SQL),
    "cumulative_yearly_totals": (vaccination.cumulative_yearly_totals, vaccination.CUMULATIVE_YEARLY_TOTALS_SQL),
    "cumulative_deaths_by_country": (deaths.cumulative_deaths_by_country, deaths.CUMULATIVE_DEATHS_BY_COUNTRY_SQL),
    "cumulative_deaths_by_region": (deaths.cumulative_deaths_by_region, deaths.CUMULATIVE_DEATHS_BY_REGION_SQL),
    "vaccination_vs_mortality": (deaths.vaccination_vs_mortality, deaths.VACCINATION_VS_MORTALITY_SQL),
    "season_weekend_totals": (vaccination.season_weekend_totals, vaccination.SEASON_WEEKEND_TOTALS_SQL),
    "daily_bronze_load": (lakehouse.daily_bronze_load, lakehouse.DAILY_BRONZE_LOAD_SQL),
    "deaths_silver_clean": (lakehouse.deaths_silver_clean, lakehouse.DEATHS_SILVER_CLEAN_SQL),
    "monthly_deaths_report": (deaths.monthly_deaths_report, deaths.MONTHLY_DEATHS_REPORT_SQL),
    "country_progress_report": (series.country_progress_report, series.COUNTRY_PROGRESS_REPORT_SQL),
    "region_report": (vaccination.region_report, vaccination.REGION_REPORT_SQL),
    "yearly_report": (vaccination.yearly_report, vaccination.YEARLY_REPORT_SQL),
    "fact_preview": (lakehouse.fact_preview, vaccination.FACT_PREVIEW_SQL),
    "daily_reports_upsert": (upkeep.daily_reports_upsert, upkeep.DAILY_REPORTS_UPSERT_SQL),
    "vaccination_reports_upsert": (upkeep.vaccination_reports_upsert, upkeep.VACCINATION_REPORTS_UPSERT_SQL),
    "daily_reports_quarantine": (quality.daily_reports_quarantine, quality.DAILY_REPORTS_QUARANTINE_SQL),
    "vaccination_reports_quarantine": (
        quality.vaccination_reports_quarantine,
        quality.VACCINATION_REPORTS_QUARANTINE_SQL,
    ),
    "cumulative_consistency_check": (quality.cumulative_consistency_check, quality.CUMULATIVE_CONSISTENCY_CHECK_SQL),
    "repeated_daily_rows": (quality.repeated_daily_rows, quality.REPEATED_DAILY_ROWS_SQL),
    "late_daily_arrivals": (quality.late_daily_arrivals, quality.LATE_DAILY_ARRIVALS_SQL),
    "country_name_reconciliation": (quality.country_name_reconciliation, quality.COUNTRY_NAME_RECONCILIATION_SQL),
    "monthly_deaths_by_region": (deaths.monthly_deaths_by_region, deaths.MONTHLY_DEATHS_BY_REGION_SQL),
    "latest_vaccination_status": (vaccination.latest_vaccination_status, vaccination.LATEST_VACCINATION_STATUS_SQL),
    "incremental_monthly_deaths": (upkeep.incremental_monthly_deaths, upkeep.INCREMENTAL_MONTHLY_DEATHS_SQL),
    "country_progress_all": (series.country_progress_all, series.COUNTRY_PROGRESS_ALL_SQL),
    "single_country_progress": (series.single_country_progress, series.SINGLE_COUNTRY_PROGRESS_SQL),
    "country_date_totals": (vaccination.country_date_totals, vaccination.COUNTRY_DATE_TOTALS_SQL),
    "yearly_totals": (vaccination.yearly_totals, vaccination.YEARLY_TOTALS_SQL),
    "deaths_by_month": (deaths.deaths_by_month, deaths.DEATHS_BY_MONTH_SQL),
    "vaccination_date_bounds": (series.vaccination_date_bounds, series.VACCINATION_DATE_BOUNDS_SQL),
    "countries_first_seen": (series.countries_first_seen, series.COUNTRIES_FIRST_SEEN_SQL),
    "earliest_reporting_countries": (series.earliest_reporting_countries, series.EARLIEST_REPORTING_COUNTRIES_SQL),
    "first_reports_per_country": (series.first_reports_per_country, series.FIRST_REPORTS_PER_COUNTRY_SQL),
    "daily_calendar": (series.daily_calendar, series.DAILY_CALENDAR_SQL),
    "dense_country_calendar": (series.dense_country_calendar, series.DENSE_COUNTRY_CALENDAR_SQL),
    "stream_daily_bronze": (backfill.stream_daily_bronze, backfill.STREAM_DAILY_BRONZE_SQL),
    "stream_vaccination_bronze": (backfill.stream_vaccination_bronze, backfill.STREAM_VACCINATION_BRONZE_SQL),
    "stream_monthly_deaths": (backfill.stream_monthly_deaths, backfill.STREAM_MONTHLY_DEATHS_SQL),
    "stream_daily_upsert": (backfill.stream_daily_upsert, backfill.STREAM_DAILY_UPSERT_SQL),
    "stream_daily_quarantine": (backfill.stream_daily_quarantine, backfill.STREAM_DAILY_QUARANTINE_SQL),
    "stream_country_deaths_totals": (
        backfill.stream_country_deaths_totals,
        backfill.STREAM_COUNTRY_DEATHS_TOTALS_SQL,
    ),
    "stream_vaccination_latest": (backfill.stream_vaccination_latest, backfill.STREAM_VACCINATION_LATEST_SQL),
    "mortality_vaccination_regression": (
        deaths.mortality_vaccination_regression,
        deaths.MORTALITY_VACCINATION_REGRESSION_SQL,
    ),
    "vaccination_bronze_load": (lakehouse.vaccination_bronze_load, lakehouse.VACCINATION_BRONZE_LOAD_SQL),
    "vaccination_silver_clean": (lakehouse.vaccination_silver_clean, lakehouse.VACCINATION_SILVER_CLEAN_SQL),
    "vaccination_fact_build": (lakehouse.vaccination_fact_build, lakehouse.VACCINATION_FACT_BUILD_SQL),
    "country_dimension_build": (lakehouse.country_dimension_build, lakehouse.COUNTRY_DIMENSION_BUILD_SQL),
    "date_dimension_build": (lakehouse.date_dimension_build, lakehouse.DATE_DIMENSION_BUILD_SQL),
    "vaccination_fact_enrich": (lakehouse.vaccination_fact_enrich, lakehouse.VACCINATION_FACT_ENRICH_SQL),
    "date_dimension_enrich": (lakehouse.date_dimension_enrich, lakehouse.DATE_DIMENSION_ENRICH_SQL),
    "region_totals_table": (lakehouse.region_totals_table, lakehouse.REGION_TOTALS_TABLE_SQL),
    "country_average_table": (lakehouse.country_average_table, lakehouse.COUNTRY_AVERAGE_TABLE_SQL),
    "star_csv_export": (lakehouse.star_csv_export, lakehouse.STAR_CSV_EXPORT_SQL),
    "case_fatality_by_region": (deaths.case_fatality_by_region, deaths.CASE_FATALITY_BY_REGION_SQL),
    "weekly_cases_and_deaths": (deaths.weekly_cases_and_deaths, deaths.WEEKLY_CASES_AND_DEATHS_SQL),
    "daily_reports_history": (upkeep.daily_reports_history, upkeep.DAILY_REPORTS_HISTORY_SQL),
    "comparable_daily_deaths": (trends.comparable_daily_deaths, trends.COMPARABLE_DAILY_DEATHS_SQL),
    "monthly_deaths_nowcast": (trends.monthly_deaths_nowcast, trends.MONTHLY_DEATHS_NOWCAST_SQL),
    "death_waves": (trends.death_waves, trends.DEATH_WAVES_SQL),
    "case_death_delay": (trends.case_death_delay, trends.CASE_DEATH_DELAY_SQL),
    "mortality_by_vaccination_coverage": (
        trends.mortality_by_vaccination_coverage,
        trends.MORTALITY_BY_VACCINATION_COVERAGE_SQL,
    ),
    "monthly_doses_given": (trends.monthly_doses_given, trends.MONTHLY_DOSES_GIVEN_SQL),
    "peer_country_comparison": (trends.peer_country_comparison, trends.PEER_COUNTRY_COMPARISON_SQL),
    "shared_star_build": (shared_star.shared_star_build, shared_star.SHARED_STAR_BUILD_SQL),
    "yearly_population_rates": (trends.yearly_population_rates, trends.YEARLY_POPULATION_RATES_SQL),
    "vaccination_coverage_gap": (vaccination.vaccination_coverage_gap, vaccination.VACCINATION_COVERAGE_GAP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = JOBS[name]
    source = data_dir(folder)
    problems = diff(job(spark, source), duck(source), sql)
    assert not problems, "\n".join(problems)


def test_full_build_counts_match_reference_sql(spark):
    source = data_dir("sf0.001")
    report = lakehouse.lakehouse_full_build(spark, source).drop("data_type")
    problems = diff(report, duck(source), lakehouse.LAKEHOUSE_FULL_BUILD_COUNTS_SQL)
    assert not problems, "\n".join(problems)
