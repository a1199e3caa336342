"""Versioned snapshot tables for merges on plain Parquet.

A merge reads the current table and writes its successor, so it can never
overwrite what it reads.  Each version's data goes to new folders; only
after that write has committed is one row appended to the table's commit
log (``<path>/_commits``), naming the folders that make up the version.
Readers take the folders of the highest committed version, so a merge that
stops midway leaves the previous version current and a rerun simply merges
again.  Nothing is ever deleted; old folders stay until the owner expires
them.

A table may be partitioned by a column.  A merge then rewrites only the
partitions its batch touches and the new version keeps referring to the
untouched partition folders of the previous one, so the cost of a merge
follows the size of the batch's partitions, not the size of the table.

With a table format that offers ``MERGE`` (Delta Lake, Iceberg) the same
operators can write through it instead; this store is the Parquet-only path.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COMMITS = "_commits"
PARTITION_DIR = "_part"
COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("batch_id", LongType(), True),
        StructField("schema", StringType(), False),
        StructField("parts", ArrayType(StringType()), False),
        StructField("folders", ArrayType(StringType()), False),
        StructField("committed_at", TimestampType(), True),
    ]
)


def last_commit(spark: SparkSession, path: str) -> Row | None:
    """The latest commit row of a snapshot table, or None if it has none."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/{COMMITS}/*")
        return log.orderBy(F.col("version").desc()).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _read_version(spark: SparkSession, commit: Row) -> DataFrame:
    schema = StructType.fromJson(json.loads(commit["schema"]))
    if not commit["folders"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*commit["folders"])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a snapshot table, or None before its first commit."""
    commit = last_commit(spark, path)
    return None if commit is None else _read_version(spark, commit)


def _append_commit(spark: SparkSession, path: str, version: int, batch_id, schema: str, parts, folders) -> None:
    def strings(values) -> "F.Column":
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    entry = spark.range(1).select(
        F.lit(version).cast("long").alias("version"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(schema).alias("schema"),
        strings(parts).alias("parts"),
        strings(folders).alias("folders"),
        F.current_timestamp().alias("committed_at"),
    )
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{COMMITS}/v{version:08d}-{uuid.uuid4().hex[:8]}")


def _replayed(commit: Row | None, batch_id: int | None) -> bool:
    return commit is not None and batch_id is not None and commit["batch_id"] is not None and (
        commit["batch_id"] >= batch_id
    )


def commit_snapshot(df: DataFrame, path: str, batch_id: int | None = None) -> int:
    """Write ``df`` as the next version of the (unpartitioned) table at ``path``.

    With ``batch_id`` the commit is skipped (returning the current version)
    when that batch or a later one is already committed, which makes replays
    of a streaming micro-batch harmless.
    """
    spark = df.sparkSession
    commit = last_commit(spark, path)
    if _replayed(commit, batch_id):
        return commit["version"]
    version = 1 if commit is None else commit["version"] + 1
    folder = f"{path}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    _append_commit(spark, path, version, batch_id, df.schema.json(), [""], [folder])
    return version


def _written_parts(spark: SparkSession, folder: str) -> list[str]:
    """Partition values present in a folder written with ``partitionBy``."""
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise
    marker = re.compile(rf"/{PARTITION_DIR}=([^/]+)/")
    return sorted({unquote(m) for f in files for m in marker.findall(f)})


def merge_partitioned(
    incoming: DataFrame,
    path: str,
    partition: Callable[[DataFrame], "F.Column"],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    batch_id: int | None = None,
) -> int:
    """Merge ``incoming`` into the partitioned snapshot table at ``path``.

    ``partition(df)`` gives each row's partition value (a string column);
    ``merge(existing, incoming)`` combines the rows of the touched partitions.
    Only the touched partitions are read and rewritten.  The partition values
    are collected to the driver (one value per partition, bounded by the
    partitioning, not by the data): before the merge from the incoming rows
    when a previous version exists, and from the written folders otherwise.
    """
    spark = incoming.sparkSession
    commit = last_commit(spark, path)
    if _replayed(commit, batch_id):
        return commit["version"]
    current = {} if commit is None else dict(zip(commit["parts"], commit["folders"]))
    if commit is None:
        existing = None
    else:
        tagged = incoming.withColumn(PARTITION_DIR, partition(incoming))
        touched = sorted(r[0] for r in tagged.select(PARTITION_DIR).distinct().collect())
        old = [current[p] for p in touched if p in current]
        existing = _read_version(spark, commit.asDict() | {"folders": old}) if old else None
    merged = merge(existing, incoming)
    version = 1 if commit is None else commit["version"] + 1
    folder = f"{path}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    # Rebalance by partition value so each task writes few partition folders
    # (not one small file per partition per task); adaptive execution splits
    # a partition that is too large across several tasks.  The partition
    # values written are read from the new folder's file listing.
    tagged_out = merged.withColumn(PARTITION_DIR, partition(merged))
    tagged_out.hint("rebalance", PARTITION_DIR).write.mode("errorifexists").partitionBy(PARTITION_DIR).parquet(folder)
    touched = _written_parts(spark, folder)
    for p in touched:
        current[p] = f"{folder}/{PARTITION_DIR}={p}"
    parts = sorted(current)
    schema = merged.schema.json()
    _append_commit(spark, path, version, batch_id, schema, parts, [current[p] for p in parts])
    return version
