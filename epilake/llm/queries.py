"""The operators over whole tables, each as ``query(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.centroids import cluster_vectors
from epilake.llm.context_mixing import score_texts
from epilake.llm.decontamination import find_leaks
from epilake.llm.hard_negatives import mine_hard_negatives
from epilake.llm.jaccard import jaccard_groups
from epilake.llm.line_templates import drop_recurring_lines
from epilake.llm.packing import pack_documents
from epilake.llm.quality import judge_quality
from epilake.llm.repeats import drop_repeats
from epilake.llm.sharding import assign_shards
from epilake.llm.url_rules import judge_urls
from epilake.llm.wrappers import extract_text

#: Rule and verdict.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

SHARDS = [f"shard-{n:03}" for n in range(64)]


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document with a checksum of its token ids."""
    pieces = pack_documents(read(spark, source_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES]))
    )
    return judge_urls(read(spark, source_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document."""
    documents = read(spark, source_dir, "documents").select("doc_id", "source")
    return assign_shards(documents, F.col("doc_id"), SHARDS)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, probabilities and verdict of every document."""
    return judge_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return jaccard_groups(read(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage's item."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return drop_recurring_lines(read(spark, source_dir, "documents")).select("doc_id", "lines_dropped", "text")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, source_dir, "pages").select("page_id", "url", "html"))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every document under a mixed and a word-frequency model."""
    return score_texts(read(spark, source_dir, "documents"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector, with the spread and a digest of each cluster."""
    found = cluster_vectors(read(spark, source_dir, "embeddings")).withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)
    )
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia")).scalar()
    return found.drop("centroid").join(F.broadcast(spread), "cluster").withColumn("inertia", total)


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere, and a digest of the rest."""
    left = drop_repeats(read(spark, source_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near misses for every hundredth vector, some of whose labels are wrong."""
    mislabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    embeddings = read(spark, source_dir, "embeddings").withColumn("label", mislabelled)
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
