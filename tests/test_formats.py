"""Tables stored in other formats than the default one."""

from epilake.plans import lakehouse
from epilake.sources.tables import column_profile, read_table, write_table
from tests.oracle import data_dir


def test_orc_build_is_described_and_exported_like_a_parquet_build(spark, scratch):
    found = {}
    for kind in ("parquet", "orc"):
        root = f"{scratch}/{kind}"
        built = lakehouse.build_lakehouse(spark, data_dir("sf0.001"), root, include_daily=False, table_format=kind)
        report = lakehouse.describe_lakehouse(spark, root, built, table_format=kind, distinct=True)
        lines = lakehouse.export_star(spark, root, f"{root}/exports", table_format=kind)
        found[kind] = sorted(report.collect()), sorted(lines.collect())
    assert found["orc"] == found["parquet"] and len(found["orc"][1]) == 3


def test_rows_of_an_orc_table_are_counted_while_they_are_written(spark, scratch):
    spark.sparkContext.setJobGroup(scratch, "one table")
    rows = spark.createDataFrame([(1, None), (1, None), (None, "a")], "n int, t string")
    try:
        assert write_table(rows.coalesce(1), scratch, "gold", "rows", "orc") == 3
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert read_table(spark, scratch, "gold", "rows", "orc").count() == 3
    for kind in ("orc", "parquet"):
        assert write_table(rows.limit(0), scratch, "gold", f"none_{kind}", kind) == 0
        assert write_table(rows, scratch, "gold", f"parts_{kind}", kind, ["n"]) == 3


def test_distinct_values_are_exact(spark):
    nan, rows = float("nan"), "text string, number double, nothing int"
    df = spark.createDataFrame([("a", 0.0, None), ("a ", -0.0, None), ("A", nan, None), ("a", nan, None), (None, 1.0, None)], rows)
    found = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in column_profile(df, "t").collect()}
    assert found == {"text": (5, 1, 3), "number": (5, 0, 3), "nothing": (5, 5, 0)}
    assert {r.row_count for r in column_profile(df.limit(0), "t").collect()} == {0}
