"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.joins import broadcast_if_few


#: Links contracted at a time.
SLICE = 200_000


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node that some link joins to a smaller one, and the smallest node
    that it reaches through the given links."""
    node, root = left[:0], right[:0]
    for first in range(0, len(left), SLICE):
        node, root = _contracted(
            np.concatenate([node, left[first : first + SLICE]]), np.concatenate([root, right[first : first + SLICE]])
        )
    return node, root


def _contracted(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            break
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    left, right = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        left, right = forest(
            np.concatenate([left, batch.column(0).to_numpy()]), np.concatenate([right, batch.column(1).to_numpy()])
        )
        if len(left) > 1_000_000:  # links that no longer fit are left to the joins
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["node", "root"])
            left, right = left[:0], right[:0]
    yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for all other nodes.

    ``links`` has two columns of type long.  Every task first contracts its own
    links.  Each round then joins a node's several roots under the smallest and
    lets every node skip one level upwards, until nothing moves.  Links are
    checkpointed between rounds, so a lost executor costs one round at most.
    """
    left, right = links.columns
    edges = (
        links.select(F.col(left).cast("long"), F.col(right).cast("long"))
        .where(F.col(left) != F.col(right))
        .mapInArrow(_local_forests, "node long, root long")
        .distinct()
        .checkpoint()
    )
    while True:
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        joined = edges.join(least, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root"),
            (F.col("root") != F.col("least")).alias("moved"),
        )
        # Only roots that have roots themselves move; most nodes may share one that does not.
        upper = joined.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("upper"))
        moving = broadcast_if_few(upper.join(joined.select("root").distinct(), "root", "left_semi"))
        edges = (
            joined.join(moving, "root", "left")
            .groupBy("node", F.coalesce("upper", "root").alias("root"))
            .agg(F.max(F.col("moved") | F.col("upper").isNotNull()).alias("moved"))
            .checkpoint()
        )
        if not edges.where("moved").take(1):
            return edges.drop("moved")
        edges = edges.drop("moved")
