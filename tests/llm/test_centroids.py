"""Clusters against the same steps in plain Python, on vectors made up here."""

import hashlib
import random

from epilake.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string"


def expected(rows, clusters, rounds, scale):
    vectors = [(i, [int(x * scale // 1) for x in v]) for i, v in rows]
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for _, v in vectors:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if (m := members.get(n)) else c for n, c in enumerate(centres)]
    return sorted((i, n, d, centres[n]) for i, v in vectors for d, n in [nearest(v)])


def test_clusters_match_plain_python(spark):
    random.seed(5)
    rows = [(i, [random.randrange(-64, 64) / 32 + (i % 4) for _ in range(6)]) for i in range(150)]
    rows += [(200, rows[0][1]), (201, rows[0][1]), (3, rows[3][1])]  # copies, one with its id
    odd = [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0] * 5 + [None]), (304, [float("nan")] * 6), (305, [float("-inf")] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(3)
    found = sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in cluster_vectors(table, 5, 4, dimensions=6, scale=8).collect())
    assert found == expected(rows, 5, 4, 8)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25], "x"), (2, [0.5, 0.25], "x")], SCHEMA)
    assert {(r.vec_id, r.cluster, r.distance) for r in cluster_vectors(table, dimensions=2).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert cluster_vectors(table, dimensions=3).collect() == []
