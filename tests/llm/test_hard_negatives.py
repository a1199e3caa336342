"""Hard negatives against scores of all pairs, on vectors made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epilake.llm import hard_negatives
from epilake.llm.hard_negatives import curve_keys, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string"


def expected(rows, positives=5, negatives=5, scale=256):
    whole = [(i, label, [int(x * scale // 1) for x in v]) for i, label, v in rows]
    found = []
    for i, label, v in whole:
        if i % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in whole if j != i)
        for p, j, _ in [x for x in scored if x[2]][:positives]:
            near = [x for x in scored if not x[2] and 80 * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            found += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(near, 1)]
    return sorted(found)


def test_curve_visits_neighbours_one_after_another():
    points = np.array([(x, y) for x in range(-16, 17) for y in range(-16, 17) if max(abs(x), abs(y)) == 16])
    order = [tuple(points[i]) for i in sorted(range(len(points)), key=lambda i: curve_keys(points)[i])]
    steps = [max(abs(a - c), abs(b - d)) for (a, b), (c, d) in zip(order, order[1:])]
    assert np.mean(steps) < 4


@pytest.mark.parametrize(("block", "group"), [(4096, 16384), (16, 10)])
def test_matches_scores_of_all_pairs(spark, monkeypatch, block, group):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    draw = random.Random(3)
    middle = [[draw.uniform(-1, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, draw.randrange(4), [x + draw.uniform(-0.4, 0.4) for x in middle[i % 6]]) for i in range(200)]
    rows += [(i, draw.randrange(4), rows[5][2]) for i in range(200, 260)] + [(300, 9, [1.0] * 5), (301, 2, [1.0]), (303, 2, [])]
    rows = [(i, label, [float(np.float32(x)) for x in v]) for i, label, v in rows]
    odd = [(303, None, [1.0]), (306, 1, None), (309, 1, [None]), (312, 1, [float("inf")]), (315, 1, [float("nan")]), (None, 1, [1.0])]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 3 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_repeated_ids_and_no_anchors(spark):
    table = spark.createDataFrame([(3, 1, [1.0], "x")] * 2 + [(4, 1, [1.0], "x"), (5, 2, [0.9], "x")], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") == 3).collect()
    assert [tuple(r) for r in found] == [(3, 4, 1, 5, 65536, 58880)] * 2
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).collect() == []
    assert mine_hard_negatives(table.where("vec_id > 9"), F.lit(True)).collect() == []
