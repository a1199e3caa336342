"""Streaming jobs over the daily and vaccination feeds.

Recovery model:

* Append-only tables (Bronze, quarantine) use Spark's file sink: the sink's
  own commit log and the query checkpoint give exactly-once files across
  stops and restarts.
* Tables kept current by key are written from ``foreachBatch`` as versioned
  snapshots tagged with the micro-batch id; a batch replayed after a failure
  finds its id committed and writes nothing.
* Running aggregates keep their state in the checkpoint's state store and
  publish the keys each batch changed (``update`` mode).

Every job takes the folder it reads new files from, so the same code serves
a landing folder that receives files continuously and a one-off backfill
(``trigger(availableNow=True)``).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epilake.functions import parse_date, utc_date
from epilake.operators.cleaning import daily_checks, silver_deaths, split_quarantine
from epilake.operators.upsert import (
    latest_report_per_country,
    vaccination_current,
    vaccination_current_candidates,
)
from epilake.plans.upkeep import merge_daily
from epilake.sources.schemas import FEEDS
from epilake.sources.snapshots import commit_snapshot, read_snapshot

# Weeks start on Monday: 1970-01-01 was a Thursday, so shift the epoch by 4 days.
WEEK_START_OFFSET = "4 days"
DEFAULT_LATENESS = "14 days"


def feed_stream(
    spark: SparkSession,
    folder: str,
    feed: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``feed`` arriving in ``folder``, with the
    feed's declared schema; ``glob`` selects file names (default
    ``<feed>*.parquet``)."""
    reader = spark.readStream.schema(FEEDS[feed]).option("pathGlobFilter", glob or f"{feed}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, available_now: bool, checkpoint: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path) if path is not None else writer.start()


def append_to_table(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the stream's rows unchanged to a Parquet table (exactly once)."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    return _start(writer, available_now, checkpoint, table)


def quarantine_daily(
    stream: DataFrame, quarantine: str, clean: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Divert daily rows failing validation, with reasons, to ``quarantine``
    and pass the others on to ``clean``; two queries with their own sinks and
    checkpoints, so each side is exactly once."""
    failed, passed = split_quarantine(stream, daily_checks())
    q1 = append_to_table(failed, quarantine, f"{checkpoint}/quarantine", available_now)
    q2 = append_to_table(passed, clean, f"{checkpoint}/clean", available_now)
    return q1, q2


def _replace_keys(table: str, keys: list[str]):
    """``foreachBatch`` handler: replace the rows of the batch's keys, NULL
    among them, in a snapshot table with the batch's values."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = read_snapshot(batch.sparkSession, table)
        if previous is None:
            commit_snapshot(batch, table, batch_id)
            return
        batch = batch.persist()
        same = reduce(and_, [previous[k].eqNullSafe(batch[k]) for k in keys])
        commit_snapshot(previous.join(batch, same, "left_anti").unionByName(batch), table, batch_id)
        batch.unpersist()

    return handle


def monthly_deaths(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep worldwide monthly deaths current as daily rows stream in; late rows
    update their own month however late they arrive (no watermark)."""
    d = F.col("date_updated")
    monthly = silver_deaths(stream).groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("new_deaths").alias("monthly_new_deaths")
    )
    writer = monthly.writeStream.outputMode("update").foreachBatch(_replace_keys(table, ["year", "month"]))
    return _start(writer, available_now, checkpoint)


def country_deaths_totals(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running dated-row counts and death totals per country."""
    dated = stream.filter(parse_date("Date_reported").isNotNull())
    totals = dated.groupBy(F.col("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("New_deaths").alias("total_new_deaths")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_replace_keys(table, ["country"]))
    return _start(writer, available_now, checkpoint)


def daily_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the current-row daily table by key."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_daily(batch.sparkSession, batch, table, batch_id)

    return _start(stream.writeStream.foreachBatch(handle), available_now, checkpoint)


def vaccination_latest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each country's latest current report: the batch's best report per
    country competes with the stored one under the same ordering, so a late
    correction of an older date never displaces a newer date."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = latest_report_per_country(vaccination_current(vaccination_current_candidates(batch)))
        previous = read_snapshot(spark, table)
        both = candidates if previous is None else previous.unionByName(candidates)
        commit_snapshot(latest_report_per_country(both), table, batch_id)

    return _start(stream.writeStream.foreachBatch(handle), available_now, checkpoint)


def weekly_deaths_watermarked(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Weekly (Monday to Sunday) deaths per region by report date.

    The watermark trails the latest report date seen by ``lateness``; a week
    is written once the watermark passes its end, and rows for weeks already
    closed are dropped.  Weeks still open when the stream stops stay in the
    state store until later data closes them.
    """
    dated = stream.withColumn("_day", parse_date("Date_reported")).filter(F.col("_day").isNotNull())
    midnight = F.timestamp_seconds(F.unix_date("_day").cast("long") * 86400)  # UTC, as are the windows
    timed = dated.withColumn("_event_time", midnight).withWatermark("_event_time", lateness)
    week = F.window("_event_time", "7 days", startTime=WEEK_START_OFFSET)
    weekly = timed.groupBy(week.alias("week"), F.col("WHO_region").alias("who_region")).agg(
        F.sum("New_deaths").alias("weekly_new_deaths"), F.count(F.lit(1)).alias("rows")
    )
    out = weekly.select(
        "who_region",
        utc_date("week.start").alias("week_start"),
        F.date_sub(utc_date("week.end"), 1).alias("week_end"),
        "weekly_new_deaths",
        "rows",
    )
    writer = out.writeStream.format("parquet").outputMode("append")
    return _start(writer, available_now, checkpoint, table)
