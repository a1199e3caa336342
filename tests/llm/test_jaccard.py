"""Jaccard join against all pairs, on texts that the tests make up."""

import random
import tracemalloc

import numpy as np
import pytest

from epilake.llm.components import connected_components, forest
from epilake.llm.jaccard import (
    jaccard_groups,
    linked,
    maybe_linked,
    parities,
    rarest_segments,
    segment_keys,
    segment_lists,
    segments,
)


def shingles(text, size=3):
    words = (text or "").encode().translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))).split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, percent):
    sets = {n: shingles(text) for n, text in rows}
    root = {n: n for n in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return {n: (len(sets[n]), root[n]) for n in sets}


def near_copies(seed, texts=12, copies=12):
    draw = random.Random(seed)
    words = [f"w{n}" for n in range(300)]
    rows = ["", None, " \n", "One", "one", "one two", "ONE  two", "É a b", "é a b", "x " * 5000]
    for _ in range(texts):
        text = draw.choices(words, k=draw.choice([5, 12, 40, 150, 600]))
        for _ in range(copies):
            copy = text[:]
            for _ in range(draw.randint(0, max(1, len(text) // 40))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
            text = draw.choice([text, copy])
    return list(enumerate(rows))


@pytest.mark.parametrize("percent", [80, 90])
def test_same_as_all_pairs(spark, percent):
    rows = near_copies(percent)
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(table, percent=percent).collect()}
    assert found == brute_force(rows, percent)


def test_linked_sets_share_a_segment():
    draw = np.random.default_rng(5)
    for _ in range(3000):
        n = int(draw.integers(1, 400))
        base = np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        differing = int(len(base) * 0.1)
        other = np.unique(np.concatenate([base[differing:], base[:1]]))
        if 100 * len(other) >= 90 * len(base):
            assert np.intersect1d(segment_keys(base, 90), segment_keys(other, 90)).size


def test_quoted_passages_make_no_candidates(spark):
    draw = np.random.default_rng(3)
    passages = draw.integers(0, 1 << 63, (5, 60), dtype=np.uint64) * np.uint64(2)
    sets = []
    for n in range(300):
        own = draw.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2)
        sets.append(np.unique(np.concatenate([own, passages[n % 5]])))
    sets.append(np.unique(np.concatenate([sets[0][8:], passages[1][:8]])))  # a near copy of the first
    keys, times = np.unique(np.concatenate([segment_keys(x, 80) for x in sets[:300]]), return_counts=True)
    quoting = [n for n, x in enumerate(sets[:300]) if np.isin(segment_keys(x, 80), keys[times > 1]).any()]
    assert len(quoting) > 50  # any shared segment would chain them
    rows = zip(range(len(sets)), segment_lists([segments(x, 80) for x in sets]).to_pylist(), strict=True)
    table = spark.createDataFrame(list(rows), "doc_id long, segments array<struct<spare:long,keys:array<long>>>")
    found = {}
    for row in rarest_segments(table).collect():
        found.setdefault(row.key, set()).add(row.doc_id)
    assert {frozenset(x) for x in found.values() if len(x) > 1} == {frozenset([0, 300])}


@pytest.mark.parametrize("percent", [80, 90])
def test_parities_keep_every_link_and_few_others(percent):
    draw = np.random.default_rng(percent)
    sets = []
    for _ in range(40):
        base = np.unique(draw.integers(0, 1 << 63, 500, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
        for n in draw.integers(1, 150, 20):
            sets.append(np.unique(np.concatenate([base[n:], draw.integers(0, 1 << 63, n, dtype=np.uint64)])))
    found = np.array([np.frombuffer(parities(x, percent)[0], np.uint8) for x in sets])
    maybe = {pair for a, b in maybe_linked(np.array([len(x) for x in sets]), found, percent) for pair in zip(a, b)}
    links = set(zip(*linked(sets, percent)))
    assert links <= maybe
    assert all(a // 20 == b // 20 for a, b in maybe)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (None, None)]
    found = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(found, key=str) == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 0, None)], key=str)
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(5, n) for n in range(6, 60)] + [(7, 7), (200, 180), (190, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect())
    assert found == {n: 100 for n in range(101, 161)} | {n: 5 for n in range(6, 60)} | {190: 180, 200: 180}


def test_near_copies_of_one_text_take_little_memory():
    draw = np.random.default_rng(8)
    base = draw.integers(0, 1 << 63, 150, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[n:], draw.integers(0, 1 << 63, n, dtype=np.uint64)])) for n in [*range(8)] * 250]
    tracemalloc.start()
    node, root = forest(*linked(sets, 80))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert node.tolist() == list(range(1, 2000)) and not root.any()
    assert most < 150_000_000
