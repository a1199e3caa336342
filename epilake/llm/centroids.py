"""Clusters of vectors around integer centroids, with exact sums.

Distances are expressions over arrays, so no vector leaves the JVM.  Centroids
enter each round as literals; of each round, the driver gets one row of sums per
cluster.  All arithmetic is on whole numbers: the result does not depend on how
the vectors are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this could overflow a distance and raise an error.
LARGEST = 1 << 27


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` rounded down, of the
    vectors that have ``dimensions`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = embeddings.where((F.size("embedding") == dimensions) & finite).select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double") * scale).alias("scaled")
    )
    fits = F.forall("scaled", lambda x: F.abs(x) <= LARGEST)
    whole = F.transform("scaled", lambda x: F.floor(x))
    return scaled.select(
        "vec_id", F.when(fits, whole).otherwise(F.raise_error(F.lit("a component is too large to compare"))).alias("vector")
    )


def nearest(centroids: list[list[int]]) -> Column:
    """The squared ``distance`` of ``vector`` to its nearest centroid and that one's
    number, ``cluster``; of several equally near, the smallest."""

    def distance(centroid: list[int]) -> Column:
        literal = F.array(*[F.lit(x).cast("long") for x in centroid])
        squares = F.zip_with("vector", literal, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(
        F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)])
    )


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024
) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance`` and the cluster's ``centroid``.

    The first centroids are the vectors whose ids hash lowest with ``seed``.  In each
    round every vector goes to its nearest centroid, and every centroid with
    vectors moves to their mean, rounded down.

    Only vectors with ``dimensions`` components, none null or infinite or no
    number, take part; the others have no row.  Rows that repeat count each.
    With fewer vectors than ``clusters`` there are fewer centroids, and without
    any the result is empty.  Other columns are ignored.
    """
    vectors = whole_vectors(embeddings, dimensions, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = [list(row["vector"]) for row in first]
    if not centroids:
        return vectors.select(
            "vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("vector").alias("centroid")
        )
    sums = [F.sum(F.get("vector", F.lit(i))) for i in range(dimensions)]
    for _ in range(rounds):
        assigned = vectors.groupBy(nearest(centroids).getField("cluster").alias("cluster"))
        for cluster, count, *totals in assigned.agg(F.count("*"), *sums).collect():
            centroids[cluster] = [total // count for total in totals]
    found = F.array(*[F.array(*[F.lit(x).cast("long") for x in c]) for c in centroids])
    return vectors.select("vec_id", nearest(centroids).alias("nearest")).select(
        "vec_id", "nearest.cluster", "nearest.distance", F.get(found, F.col("nearest.cluster")).alias("centroid")
    )
