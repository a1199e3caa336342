"""Repeated passages against a count of all windows, on texts made up here."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epilake.llm import repeats
from epilake.llm.repeats import drop_repeats


def expected(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    found = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if windows[tuple(w[i : i + size])] > 1 for k in range(size)}
        found.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return found


def made_up(seed, size):
    """Texts that share passages of about ``size`` words in changing surroundings."""
    draw = random.Random(seed)
    words = "ab cd Ef ef é g h i j kl\u0085m nop q".split(" ")
    passages = [draw.choices(words, k=size + draw.randrange(-2, 12)) for _ in range(6)]
    texts = [None, "", " \t\n", "a " * (3 * size), "a b " * size]
    for _ in range(60):
        parts = []
        for _ in range(draw.randrange(6)):
            chosen = draw.choice(passages)
            cut = draw.randrange(4)
            parts += draw.choices(words, k=draw.randrange(size)) + chosen[cut : len(chosen) - draw.randrange(4)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(parts))
    return [*texts, *texts[8:12]]


@pytest.mark.parametrize(("size", "few"), [(35, 1 << 20), (9, 1 << 20), (12, 0), (3, 1 << 20)])
def test_matches_a_count_of_all_windows(spark, monkeypatch, size, few):
    monkeypatch.setattr(repeats, "FEW_HASHES", few)  # 0: all joins shuffle both sides
    texts = made_up(size, size)
    rows = [(i if i < 60 else 7, t, "x", "y") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key string, n_words string").repartition(4)
    found = drop_repeats(table, size).select("doc_id", "key", "text", "n_words", "n_removed").collect()
    want = sorted((i, "x", *result) for (i, *_), result in zip(rows, expected(texts, size)))
    assert sorted(map(tuple, found)) == want
    assert 0 < sum(r[-1] for r in want) < sum(r[-2] for r in want)


def test_long_text_and_no_text(spark):
    draw = random.Random(1)
    long = " ".join(str(draw.randrange(10**6)) for _ in range(300_000))
    table = spark.createDataFrame([(1, long), (2, " ".join(long.split()[250_000:250_040]))], "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_removed) for r in drop_repeats(table).collect()} == {1: (300_000, 40), 2: (40, 40)}
    assert drop_repeats(table.where(F.lit(False))).collect() == []
