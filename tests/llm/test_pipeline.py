"""Stages of the corpus pipeline on planted rows, and the whole of it."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

DATA = os.environ["TEST_DATA_DIR"]


def test_one_of_each_group_of_copies_stays(spark):
    text = " ".join(f"word{n}" for n in range(300))
    rows = [(3, text), (1, text), (2, text + " more"), (4, " ".join(f"other{n}" for n in range(300))), (5, None), (6, ""), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(x.doc_id for x in corpus_pipeline.drop_near_copies(spark, docs, DATA).collect()) == [1, 4, 5, 6, 7]


def test_one_of_repeated_rows_stays(spark):
    text = " ".join(f"word{n}" for n in range(300))
    rows = [(1, text), (1, text), (2, text), (3, "short text"), (3, None), (None, text + " x y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(x.doc_id, x.text) for x in corpus_pipeline.drop_near_copies(spark, docs, DATA).collect() if x.doc_id]
    assert sorted(found, key=str) == [(1, text), (3, None)]


def test_stages_keep_columns_named_like_helpers(spark):
    docs = spark.read.parquet(f"{DATA}/sf0.001/documents.parquet").select(
        "doc_id", "text", F.length("text").alias("n_chars"), *[F.lit(7).alias(c) for c in ("Quality", "hit_id", "left_lines", "kept", "one")]
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{DATA}/sf0.001").checkpoint()
        assert docs.select("Quality", "hit_id", "left_lines", "kept", "one").distinct().collect() == [(7,) * 5]


def test_empty_table_passes_through_all_stages(spark):
    docs = spark.read.parquet(f"{DATA}/sf0.001/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{DATA}/sf0.001").checkpoint()
        assert docs.count() == 0


def test_all_stages(spark):
    source = f"{DATA}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source).checkpoint()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    pieces = corpus_pipeline.run(spark, source)
    assert pieces.select("doc_id").distinct().count() == docs.count()
    sizes = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("whole"))
    assert sizes.where("n != whole").count() == 0
