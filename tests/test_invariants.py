"""Whole-table invariants on the odd tables (NULLs, repeats, repeated keys)."""

import math

from pyspark.sql import functions as F

from epilake.operators import reports
from epilake.operators.cleaning import daily_checks, split_quarantine, vaccination_checks
from epilake.plans import deaths, inputs, vaccination
from epilake.sources.feeds import daily_reports, vaccination_reports
from tests.oracle import data_dir


def test_region_totals_add_up_to_the_fact_total(spark):
    fact = inputs.fact_rows(spark, data_dir("odd"))
    regions = reports.total_by_region(fact).agg(F.sum("total_vaccinations_sum")).first()[0]
    whole = fact.agg(F.sum("total_vaccinations")).first()[0]
    assert math.isclose(regions, whole, rel_tol=1e-12)


def test_star_join_keeps_the_fact_row_count(spark):
    source = data_dir("odd")
    assert vaccination.star_join(spark, source).count() == inputs.fact_rows(spark, source).count()


def test_season_weekend_reports_add_up_to_the_fact(spark):
    source = data_dir("odd")
    total = vaccination.season_weekend_totals(spark, source).agg(F.sum("reports")).first()[0]
    assert total == inputs.fact_rows(spark, source).count()


def test_quarantine_and_clean_rows_partition_the_feed(spark):
    source = data_dir("odd")
    for feed, checks in ((daily_reports(spark, source), daily_checks()),
                         (vaccination_reports(spark, source), vaccination_checks())):
        failed, clean = split_quarantine(feed, checks)
        assert failed.count() + clean.count() == feed.count()
        assert failed.filter(F.size("reasons") == 0).count() == 0


def test_regional_monthly_deaths_add_up_to_the_world(spark):
    source = data_dir("odd")
    by_region = deaths.monthly_deaths_by_region(spark, source).groupBy("year", "month").agg(
        F.sum("monthly_new_deaths").alias("r")
    )
    world = deaths.deaths_by_month(spark, source)
    joined = world.join(by_region, ["year", "month"], "full_outer")
    assert joined.filter(~F.col("r").eqNullSafe(F.col("monthly_new_deaths"))).count() == 0
