"""Streaming jobs: exactly-once results across stops and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epilake.operators.upsert import DAILY_CURRENT_COLUMNS
from epilake.plans import deaths, quality, upkeep
from epilake.sources.feeds import daily_reports, vaccination_reports
from epilake.sources.snapshots import read_snapshot
from epilake.streaming import jobs
from tests.feeds import daily_feed
from tests.oracle import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _drop(df, path):
    """Land one file, as an upstream system would."""
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(df.toArrow(), path)


def _land(df, folder, feed, parts):
    """Write a feed into ``folder`` as ``parts`` files, in arrival order."""
    ordered = df.withColumn("_u", F.unix_micros("ingested_at"))
    cuts = ordered.approxQuantile("_u", [i / parts for i in range(1, parts)], 0.0)
    bounds = [float("-inf")] + cuts + [float("inf")]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = ordered.filter((F.col("_u") > lo) & (F.col("_u") <= hi)).drop("_u")
        path = f"{folder}/{feed}-{i:03d}.parquet"
        paths.append((path, part))
    return paths


def test_bronze_stream_survives_restarts(spark, scratch):
    feed = daily_reports(spark, data_dir("odd"))
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    parts = _land(feed, landing, "daily_reports", 3)
    for path, part in parts[:2]:
        _drop(part, path)
    jobs.append_to_table(jobs.feed_stream(spark, landing, "daily_reports"), table, ckpt).awaitTermination()
    jobs.append_to_table(jobs.feed_stream(spark, landing, "daily_reports"), table, ckpt).awaitTermination()
    path, part = parts[2]
    _drop(part, path)
    jobs.append_to_table(jobs.feed_stream(spark, landing, "daily_reports"), table, ckpt).awaitTermination()
    assert _rows(spark.read.parquet(table)) == _rows(feed)


def test_upsert_and_totals_streams_over_several_batches(spark, scratch):
    source = data_dir("odd")
    feed = daily_reports(spark, source)
    landing = f"{scratch}/landing"
    for path, part in _land(feed, landing, "daily_reports", 4):
        _drop(part, path)

    upsert_table = f"{scratch}/current"
    q = jobs.daily_upsert(jobs.feed_stream(spark, landing, "daily_reports", max_files_per_trigger=1),
                          upsert_table, f"{scratch}/ck1")
    q.awaitTermination()
    want = upkeep.daily_reports_upsert(spark, source, f"{scratch}/batch")
    assert _rows(read_snapshot(spark, upsert_table).select(*DAILY_CURRENT_COLUMNS)) == _rows(want)

    monthly_table = f"{scratch}/monthly"
    jobs.monthly_deaths(jobs.feed_stream(spark, landing, "daily_reports", max_files_per_trigger=1),
                        monthly_table, f"{scratch}/ck2").awaitTermination()
    assert _rows(read_snapshot(spark, monthly_table)) == _rows(deaths.deaths_by_month(spark, source))

    quarantine, clean = f"{scratch}/q", f"{scratch}/clean"
    for query in jobs.quarantine_daily(jobs.feed_stream(spark, landing, "daily_reports", max_files_per_trigger=2),
                                       quarantine, clean, f"{scratch}/ck3"):
        query.awaitTermination()
    batch_q = quality.daily_reports_quarantine(spark, source, f"{scratch}/qb")
    assert _rows(spark.read.parquet(quarantine)) == _rows(batch_q)
    assert spark.read.parquet(quarantine).count() + spark.read.parquet(clean).count() == feed.count()


def test_latest_vaccination_stream_ignores_late_corrections_of_older_dates(spark, scratch):
    source = data_dir("odd")
    feed = vaccination_reports(spark, source)
    landing = f"{scratch}/landing"
    for path, part in _land(feed, landing, "vaccination_reports", 3):
        _drop(part, path)
    table = f"{scratch}/latest"
    jobs.vaccination_latest(jobs.feed_stream(spark, landing, "vaccination_reports", max_files_per_trigger=1),
                            table, f"{scratch}/ck").awaitTermination()
    from epilake.plans.vaccination import latest_vaccination_status

    want = latest_vaccination_status(spark, source).select("country", "date_updated", "total_vaccinations")
    got = read_snapshot(spark, table).select("country", "date_updated", "total_vaccinations")
    assert _rows(got) == _rows(want)


def test_watermark_closes_weeks_and_drops_rows_later_than_the_allowance(spark, scratch):
    from tests.feeds import daily_feed

    # Made-up rows: two weeks of reports, then a report far ahead, then a late row.
    early = daily_feed(spark, [("2023-01-02", "A", "R", 1), ("2023-01-03", "A", "R", 2), ("2023-01-10", "A", "R", 4)])
    ahead = daily_feed(spark, [("2023-03-01", "A", "R", 8)])
    late = daily_feed(spark, [("2023-01-04", "A", "R", 100)])
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/weekly", f"{scratch}/ck"
    for i, df in enumerate([early, ahead, late]):
        _drop(df, f"{landing}/daily_reports-{i:03d}.parquet")
        jobs.weekly_deaths_watermarked(jobs.feed_stream(spark, landing, "daily_reports"), table, ckpt,
                                       lateness="7 days").awaitTermination()
    rows = {str(r["week_start"]): r["weekly_new_deaths"] for r in spark.read.parquet(table).collect()}
    assert rows["2023-01-02"] == 3
    assert rows["2023-01-09"] == 4
    assert "2023-02-27" not in rows


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "America/Los_Angeles"])
def test_weeks_start_on_monday_in_every_time_zone(spark, scratch, zone):
    # Made-up rows: a Sunday, the Monday after it, and one far ahead that closes both weeks.
    rows = [("2023-01-08", "A", "EURO", 1), ("2023-01-09", "A", "EURO", 2), ("2023-03-01", "A", "EURO", 4)]
    _drop(daily_feed(spark, rows), f"{scratch}/landing/daily_reports-0.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stream = jobs.feed_stream(spark, f"{scratch}/landing", "daily_reports")
        jobs.weekly_deaths_watermarked(stream, f"{scratch}/weekly", f"{scratch}/ck").awaitTermination()
        found = spark.read.parquet(f"{scratch}/weekly").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    weeks = sorted((str(r.week_start), str(r.week_end), r.weekly_new_deaths) for r in found)
    assert weeks == [("2023-01-02", "2023-01-08", 1), ("2023-01-09", "2023-01-15", 2)]


def test_totals_of_rows_without_a_country_are_replaced(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/totals", f"{scratch}/ckpt"
    for n in (1, 2):
        _drop(daily_feed(spark, [("2024-01-01", "Aland", "EURO", n), ("2024-01-02", "gone", "EURO", n)]).withColumn(
            "Country", F.when(F.col("Country") != "gone", F.col("Country"))
        ), f"{landing}/daily_reports-{n}.parquet")
        jobs.country_deaths_totals(jobs.feed_stream(spark, landing, "daily_reports"), table, ckpt).awaitTermination()
    assert _rows(read_snapshot(spark, table).select("country", "rows", "total_new_deaths")) == [("Aland", 2, 3), (None, 2, 3)]
