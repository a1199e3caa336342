"""Stored intermediate rows, and joins with a side that is small most of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.config import run_root

#: Rows up to which a side of a join is broadcast; beyond, both are shuffled.
BROADCAST_ROWS = 200_000


def broadcast_if_few(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, stored, and marked for broadcasting if they are at most ``most``."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to a new folder of the shared ones.  Columns of hashes and
    counts take far less room there than in a checkpoint."""
    path = run_root(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
