"""Feeds as folders of part files, and tables that would overwrite themselves."""

import os

import pytest

from epilake.sources.tables import read_table, write_table
from epilake.streaming.backfill import stream_monthly_deaths


def test_stream_reads_a_folder_like_a_file(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.read.parquet(f"{source}/daily_reports.parquet").repartition(3).write.parquet(f"{scratch}/daily_reports.parquet")
    single = stream_monthly_deaths(spark, source, f"{scratch}/a").collect()
    parts = stream_monthly_deaths(spark, scratch, f"{scratch}/b").collect()
    assert single and sorted(single) == sorted(parts)


@pytest.mark.parametrize("kind", ["absolute", "file", "relative"])
def test_refuses_to_overwrite_what_it_reads(spark, scratch, kind):
    root = {"absolute": scratch, "file": f"file:{scratch}", "relative": os.path.relpath(scratch)}[kind]
    write_table(spark.range(5), root, "gold", "numbers")
    with pytest.raises(ValueError, match="refusing"):
        write_table(read_table(spark, root, "gold", "numbers"), root, "gold", "numbers")
    assert read_table(spark, root, "gold", "numbers").count() == 5
