"""Skew-safe numbering helpers.

A window without ``partitionBy`` moves every row into one task, and a window
over one hot key does the same for that key.  These helpers give global
positions and expand collapsed copies without either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copies are expanded in chunks of this many rows, so no single generated
# array grows with the number of copies of one row.
COPY_CHUNK = 4096


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``, which must be a total order.

    The rows are range-partitioned and sorted by ``order``; each row's position
    is the number of rows in earlier partitions (one count per partition, a
    table with at most one row per partition, so broadcasting it is safe) plus
    its index within its own partition.  No task ever holds more than one
    range partition, whatever the skew of the leading column.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row_id", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + 1).cast("int"))
        .drop("_part", "_row_id", "_offset")
    )


def expand_copies(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Turn one row carrying ``count_col`` copies into that many rows.

    Each output row gets ``index_col`` = 1..count.  The expansion runs in two
    generator steps (chunks, then rows in a chunk), so memory per row stays
    bounded even when one row stands for billions of copies.
    """
    n = F.col(count_col).cast("long")
    last_chunk = F.floor((n - 1) / COPY_CHUNK).cast("long")
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    first = F.col("_chunk") * COPY_CHUNK + 1
    last = F.least(n, (F.col("_chunk") + 1) * COPY_CHUNK)
    return chunked.withColumn(index_col, F.explode(F.sequence(first, last))).drop("_chunk")
