"""From raw documents to training sequences.

Each stage takes what the one before kept, stored as Parquet.  All but the last
return the columns of ``documents``, whatever they are called.  Rows without a text
fail the quality rules; an empty table passes through all stages.  Repeated rows
pass the rules and line deduplication alike, and one of them is left after the near
copies.  Of several documents to choose from, that with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.config import run_root
from epilake.llm.decontamination import drop_leaks
from epilake.llm.jaccard import jaccard_groups
from epilake.llm.joins import broadcast_if_few
from epilake.llm.line_templates import drop_recurring_lines
from epilake.llm.packing import pack_documents
from epilake.llm.quality import judge_quality
from epilake.llm.queries import read, tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are not toxic."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return judge_quality(whole, read(spark, sf_dir, "labels"), keep=("document",)).where("kept").select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those that had no others go."""
    cut = drop_recurring_lines(docs)
    return (
        cut.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("n_chars", F.when(F.col("lines_dropped") == 0, F.col("n_chars")).otherwise(F.length("text")))
        .select(docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones:
    sets of 5-word n-grams with a Jaccard similarity of at least 0.8.  Rows that
    repeat an id count as similar; the first in the order of their columns stays."""
    others = jaccard_groups(docs, size=5, percent=80).where("doc_id != component_id").select("doc_id").distinct()
    first = docs.join(broadcast_if_few(others), "doc_id", "left_anti").select(docs.columns)
    repeated = broadcast_if_few(docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"))
    one = first.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("document"))
    return first.join(repeated, "doc_id", "left_anti").select(docs.columns).union(one.select("document.*"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences whose lengths are powers of two."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; their results stay in a new shared folder."""
    root = run_root(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
