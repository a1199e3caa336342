"""The cleaned inputs every job starts from, built lazily from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake.operators.cleaning import dated_daily_rows, silver_deaths, silver_vaccinations
from epilake.operators.star import dim_country, dim_date, dim_date_enriched, enrich_fact, gold_fact
from epilake.operators.timeseries import observations
from epilake.sources.feeds import country_population, daily_reports, vaccination_reports


def silver_vaccination_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_vaccinations(vaccination_reports(spark, source_dir))


def fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_fact(silver_vaccination_rows(spark, source_dir))


def enriched_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich_fact(fact_rows(spark, source_dir))


def country_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_country(silver_vaccination_rows(spark, source_dir))


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_date(silver_vaccination_rows(spark, source_dir))


def enriched_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_date_enriched(date_dimension(spark, source_dir))


def observation_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return observations(fact_rows(spark, source_dir))


def silver_death_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_deaths(daily_reports(spark, source_dir))


def dated_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return dated_daily_rows(daily_reports(spark, source_dir))


def population(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_population(spark, source_dir)
