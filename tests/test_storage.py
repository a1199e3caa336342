"""Stored tables: reruns, restarts, merges, incremental runs, CSV round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epilake.operators.upsert import DAILY_CURRENT_COLUMNS
from epilake.plans import deaths, lakehouse, upkeep
from epilake.sources.feeds import daily_reports, vaccination_reports
from epilake.sources.schemas import VACCINATION_REPORTS
from epilake.sources.snapshots import commit_snapshot, read_snapshot
from epilake.sources.tables import csv_export, csv_read_back, read_table, write_table
from tests.oracle import data_dir
from tests.feeds import vaccination_feed, write_feeds


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_rerun_replaces_rows(spark, scratch):
    source = data_dir("sf0.001")
    first = _rows(lakehouse.vaccination_bronze_load(spark, source, scratch))
    lakehouse.build_lakehouse(spark, source, scratch, tables=["bronze/vaccination_data"], resume=False)
    again = _rows(read_table(spark, scratch, "bronze", "vaccination_data"))
    assert first == again == _rows(vaccination_reports(spark, source))


def test_write_table_refuses_to_overwrite_its_input(spark, scratch):
    df = spark.range(3)
    write_table(df, scratch, "bronze", "t")
    with pytest.raises(ValueError):
        write_table(read_table(spark, scratch, "bronze", "t"), scratch, "bronze", "t")


def test_rerun_of_a_finished_build_rewrites_nothing(spark, scratch):
    source = data_dir("sf0.001")
    lakehouse.build_lakehouse(spark, source, scratch)
    before = lakehouse.read_manifest(spark, scratch)
    lakehouse.build_lakehouse(spark, source, scratch)
    assert lakehouse.read_manifest(spark, scratch) == before
    assert len(before) == 11


def test_restart_rewrites_incomplete_tables(spark, scratch, tmp_path):
    source = data_dir("sf0.001")
    clean_root = str(tmp_path / "clean")
    lakehouse.build_lakehouse(spark, source, clean_root)
    lakehouse.build_lakehouse(spark, source, scratch, tables=["bronze/vaccination_data",
                                                              "silver/vaccination_data_cleaned",
                                                              "gold/fact_covid_vaccinations"])
    # A crash during an overwrite leaves the fact empty.
    side = f"{scratch}/_side"
    read_table(spark, scratch, "gold", "fact_covid_vaccinations").limit(0).write.parquet(side)
    write_table(spark.read.parquet(side), scratch, "gold", "fact_covid_vaccinations")
    lakehouse.build_lakehouse(spark, source, scratch)
    for step in lakehouse.STEPS:
        got = _rows(read_table(spark, scratch, step.zone, step.name))
        want = _rows(read_table(spark, clean_root, step.zone, step.name))
        assert got == want, step.table


def test_missing_daily_feed_is_skipped_with_a_warning(spark, scratch, tmp_path, caplog):
    folder = write_feeds(str(tmp_path / "feeds"), vaccination_reports=vaccination_reports(spark, data_dir("sf0.001")))
    built = lakehouse.build_lakehouse(spark, folder, scratch)
    assert "bronze/who_covid_daily_cases" not in built and len(built) == 9
    assert any("daily feed missing" in r.message for r in caplog.records)


def test_missing_vaccination_feed_stops_the_build(spark, scratch, tmp_path):
    with pytest.raises(FileNotFoundError):
        lakehouse.build_lakehouse(spark, str(tmp_path / "nothing"), scratch)


def test_gold_tables_check_reports_types_and_nulls(spark, scratch):
    report = lakehouse.gold_tables_check(spark, data_dir("sf0.001"), scratch).collect()
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in report}
    assert types[("fact_covid_vaccinations", "date_updated")] == "date"
    assert types[("dimension_date", "year")] == "int"
    assert types[("dimension_country", "iso3")] == "string"
    assert len(report) == 7 + 3 + 4


def test_csv_round_trip_keeps_commas_quotes_nulls_and_unicode(spark, scratch):
    # Made-up names with awkward characters.
    rows = [("Bonaire, Sint Eustatius", 'The "Big" Isle', None, 2.5e7),
            ("C�te", "", "x", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double")
    csv_export(df, f"{scratch}/out")
    back = csv_read_back(spark, f"{scratch}/out", df.schema)
    assert _rows(back) == _rows(df)


def test_snapshot_commit_skips_a_replayed_batch(spark, scratch):
    path = f"{scratch}/t"
    assert commit_snapshot(spark.range(3), path, batch_id=0) == 1
    assert commit_snapshot(spark.range(5), path, batch_id=0) == 1
    assert read_snapshot(spark, path).count() == 3
    assert commit_snapshot(spark.range(5), path, batch_id=1) == 2


def _arrival_slices(df, n):
    cuts = df.approxQuantile("ingested_unix", [i / n for i in range(1, n)], 0.0)
    bounds = [float("-inf")] + cuts + [float("inf")]
    return [df.filter((F.col("ingested_unix") > lo) & (F.col("ingested_unix") <= hi)).drop("ingested_unix")
            for lo, hi in zip(bounds, bounds[1:])]


def test_daily_merge_in_any_batch_order_equals_one_merge(spark, scratch):
    feed = daily_reports(spark, data_dir("odd"))
    once = _rows(upkeep.daily_reports_upsert(spark, data_dir("odd"), f"{scratch}/once"))
    slices = _arrival_slices(feed.withColumn("ingested_unix", F.unix_micros("ingested_at")), 3)
    path = f"{scratch}/batched/t"
    for batch in reversed(slices):
        upkeep.merge_daily(spark, batch, path)
    upkeep.merge_daily(spark, feed, path)
    assert _rows(read_snapshot(spark, path).select(*DAILY_CURRENT_COLUMNS)) == once


def test_incremental_monthly_deaths_over_several_runs(spark, scratch):
    source = data_dir("odd")
    feed = daily_reports(spark, source).withColumn("ingested_unix", F.unix_micros("ingested_at"))
    slices = _arrival_slices(feed, 3)
    path = f"{scratch}/monthly"
    seen = None
    for part in slices:
        seen = part if seen is None else seen.unionByName(part)
        upkeep.refresh_monthly_deaths(spark, seen, path)
    upkeep.refresh_monthly_deaths(spark, seen, path)
    got = _rows(upkeep.monthly_deaths_table(spark, path))
    assert got == _rows(deaths.deaths_by_month(spark, source))


def test_date_text_of_bronze_is_not_parsed(spark, scratch):
    bronze = lakehouse.daily_bronze_load(spark, data_dir("odd"), scratch)
    assert dict(bronze.dtypes)["Date_reported"] == "string"
    assert bronze.filter(F.col("Date_reported") == "n/a").count() > 0


def test_vaccination_feed_with_made_up_rows_builds(spark, scratch, tmp_path):
    feed = vaccination_feed(spark, [("A", "X", "2024-01-01", 1.0, 1.0, None, None, "AAA",
                                     dt.datetime(2024, 1, 2))])
    folder = write_feeds(str(tmp_path / "feeds"), vaccination_reports=feed)
    assert "gold/fact_covid_vaccinations" in lakehouse.build_lakehouse(spark, folder, scratch)


def test_build_from_csv_feeds_equals_build_from_parquet(spark, scratch, tmp_path):
    from epilake.sources.feeds import read_feed
    from epilake.sources.tables import csv_export

    source = data_dir("odd")
    folder = str(tmp_path / "csv")
    for name in ("vaccination_reports", "daily_reports"):
        csv_export(read_feed(spark, source, name), f"{folder}/{name}.csv")
    from_parquet, from_csv = f"{scratch}/p", f"{scratch}/c"
    lakehouse.build_lakehouse(spark, source, from_parquet)
    lakehouse.build_lakehouse(spark, folder, from_csv, feed_format="csv")
    for step in lakehouse.STEPS:
        a = _rows(read_table(spark, from_parquet, step.zone, step.name))
        b = _rows(read_table(spark, from_csv, step.zone, step.name))
        assert a == b, step.table


def test_csv_feeds_without_line_breaks_are_split(spark, scratch, tmp_path):
    from epilake.sources.feeds import read_feed
    from epilake.sources.tables import csv_export

    feed = read_feed(spark, data_dir("sf0.001"), "daily_reports")
    csv_export(feed.coalesce(1), f"{tmp_path}/daily_reports.csv")
    step = next(s for s in lakehouse.STEPS if s.feed == "daily_reports")
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert read_feed(spark, str(tmp_path), "daily_reports", "csv").rdd.getNumPartitions() == 1
        assert read_feed(spark, str(tmp_path), "daily_reports", "csv", line_breaks=False).rdd.getNumPartitions() > 1
        lakehouse.build_lakehouse(spark, str(tmp_path), scratch, [step.table], feed_format="csv", line_breaks=False)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
    stored = read_table(spark, scratch, step.zone, step.name)
    assert len(stored.inputFiles()) > 1 and _rows(stored) == _rows(feed)


def test_star_export_reads_back_equal_to_its_tables(spark, scratch):
    root = f"{scratch}/lake"
    report = {r["table_name"]: r["rows"] for r in lakehouse.star_csv_export(spark, data_dir("odd"), root).collect()}
    for export_name, table in lakehouse.EXPORTED:
        zone, name = table.split("/", 1)
        source = read_table(spark, root, zone, name)
        back = csv_read_back(spark, f"{root}/exports/{export_name}", source.schema)
        assert report[export_name] == source.count()
        assert _rows(back) == _rows(source), export_name


def test_partitioned_merge_rewrites_only_touched_partitions(spark, scratch):
    from epilake.sources.snapshots import last_commit, merge_partitioned

    path = f"{scratch}/t"

    def keep_latest(existing, incoming):
        both = incoming if existing is None else existing.unionByName(incoming)
        return both.groupBy("k", "m").agg(F.max("v").alias("v"))

    def by_m(df):
        return F.col("m")

    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1)], "k int, m string, v int")
    merge_partitioned(first, path, by_m, keep_latest)
    before = dict(zip(last_commit(spark, path)["parts"], last_commit(spark, path)["folders"]))
    second = spark.createDataFrame([(1, "a", 5), (4, "a", 2)], "k int, m string, v int")
    assert merge_partitioned(second, path, by_m, keep_latest, batch_id=7) == 2
    assert merge_partitioned(second, path, by_m, keep_latest, batch_id=7) == 2
    after = dict(zip(last_commit(spark, path)["parts"], last_commit(spark, path)["folders"]))
    assert after["b"] == before["b"] and after["c"] == before["c"] and after["a"] != before["a"]
    assert _rows(read_snapshot(spark, path)) == [(1, "a", 5), (2, "b", 1), (3, "c", 1), (4, "a", 2)]


def test_dated_layout_stores_the_same_rows(spark, scratch):
    source = data_dir("odd")
    flat, dated = f"{scratch}/flat", f"{scratch}/dated"
    tables = ["bronze/who_covid_daily_cases", "silver/who_covid_daily_deaths_cleaned"]
    lakehouse.build_lakehouse(spark, source, flat, tables=tables)
    lakehouse.build_lakehouse(spark, source, dated, tables=tables, partition_dates=True)
    a = read_table(spark, flat, "silver", "who_covid_daily_deaths_cleaned")
    b = read_table(spark, dated, "silver", "who_covid_daily_deaths_cleaned")
    assert b.columns == a.columns and dict(b.dtypes) == dict(a.dtypes)
    assert _rows(a) == _rows(b)
    again = lakehouse.build_lakehouse(spark, source, dated, tables=tables, partition_dates=True)
    assert again == tables


def test_rewritten_feed_with_the_same_row_count_is_rebuilt(spark, scratch, tmp_path):
    import time

    source = data_dir("sf0.001")
    folder = str(tmp_path / "feeds")
    feed = vaccination_reports(spark, source)
    write_feeds(folder, vaccination_reports=feed)
    lakehouse.build_lakehouse(spark, folder, scratch, include_daily=False)
    before = lakehouse.read_manifest(spark, scratch)["bronze/vaccination_data"]["token"]
    time.sleep(1.1)
    # Same rows, one total changed: the count stays, the content does not.
    changed = feed.withColumn("TOTAL_VACCINATIONS", F.col("TOTAL_VACCINATIONS") + F.lit(1.0))
    changed.coalesce(1).write.mode("overwrite").parquet(f"{folder}/vaccination_reports.parquet.new")
    spark.read.parquet(f"{folder}/vaccination_reports.parquet.new").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/vaccination_reports.parquet")
    lakehouse.build_lakehouse(spark, folder, scratch, include_daily=False)
    after = lakehouse.read_manifest(spark, scratch)["bronze/vaccination_data"]["token"]
    assert before != after
    assert _rows(read_table(spark, scratch, "bronze", "vaccination_data")) == _rows(
        spark.read.parquet(f"{folder}/vaccination_reports.parquet"))


def test_build_rejects_unknown_tables_and_missing_inputs(spark, scratch):
    source = data_dir("sf0.001")
    with pytest.raises(ValueError):
        lakehouse.build_lakehouse(spark, source, scratch, tables=["gold/nothing"])
    with pytest.raises(RuntimeError):
        lakehouse.build_lakehouse(spark, source, scratch, tables=["gold/region_aggregation"])


def test_daily_tables_need_only_the_daily_feed(spark, scratch, tmp_path):
    feed = daily_reports(spark, data_dir("sf0.001"))
    folder = write_feeds(str(tmp_path / "feeds"), daily_reports=feed)
    assert _rows(lakehouse.daily_bronze_load(spark, folder, f"{scratch}/a")) == _rows(feed)
    assert lakehouse.deaths_silver_clean(spark, folder, f"{scratch}/b").count() > 0


def test_csv_feeds_as_published_build(spark, scratch, tmp_path):
    # Made-up rows in the published layouts, which have no arrival time or area.
    vaccination = [f.name for f in VACCINATION_REPORTS][:16]
    (tmp_path / "vaccination_reports.csv").write_text(
        ",".join(vaccination) + '\n"Isle\nof A",AAA,EURO,REPORTING,2023-01-02,10,5,,,4,,,,,1,\n'
    )
    (tmp_path / "daily_reports.csv").write_text(
        "Date_reported,Country_code,Country,WHO_region,New_cases,Cumulative_cases,New_deaths,Cumulative_deaths\n"
        "2023-01-02,AA,A,EURO,3,3,1,1\n"
    )
    assert len(lakehouse.build_lakehouse(spark, str(tmp_path), scratch, feed_format="csv")) == 11
    bronze = read_table(spark, scratch, "bronze", "vaccination_data").first()
    assert (bronze.COUNTRY, bronze.TOTAL_VACCINATIONS, bronze.ingested_at) == ("Isle\nof A", 10.0, None)
    daily = read_table(spark, scratch, "bronze", "who_covid_daily_cases").first()
    assert (daily.Cumulative_deaths, daily.Admin_area, daily.ingested_at) == (1, None, None)


def test_build_and_restart_in_orc(spark, scratch):
    source = data_dir("sf0.001")
    lakehouse.build_lakehouse(spark, source, f"{scratch}/orc", table_format="orc")
    before = lakehouse.read_manifest(spark, f"{scratch}/orc")
    lakehouse.build_lakehouse(spark, source, f"{scratch}/orc", table_format="orc")
    assert lakehouse.read_manifest(spark, f"{scratch}/orc") == before
    lakehouse.build_lakehouse(spark, source, f"{scratch}/parquet")
    for step in lakehouse.STEPS:
        want = _rows(read_table(spark, f"{scratch}/parquet", step.zone, step.name))
        assert _rows(read_table(spark, f"{scratch}/orc", step.zone, step.name, "orc")) == want, step.table
