"""Counts against a brute-force version, and the classifier on held-out texts."""

import random
import re

from epilake.llm.quality import judge_quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic boolean"


def expected_counts(text):
    words = WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)}
    symbols = sum((text or "").count(x) for x in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_of_odd_texts(spark):
    chorus = "one two three four five six seven eight nine\n"
    texts = [None, "", " \t\n", "é\u00a0ß <b> & | 100%", chorus, chorus * 2, "x\n \nx\n\nx y", "same " * 30, "\x1c a\rb " + chorus * 3]
    table = spark.createDataFrame(list(enumerate(texts)) + [(1, "")], "doc_id long, text string")
    found = judge_quality(table, spark.createDataFrame([], LABELS)).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        counts = expected_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)


def test_classifier_on_held_out_texts(spark):
    """The words are made up; a third of each text tells its label."""
    draw = random.Random(7)
    common = [f"word{n}" for n in range(400)]
    telling = {1: [f"fine{n}" for n in range(40)], 0: [f"poor{n}" for n in range(40)]}
    rows, labels = [], []
    for doc_id in range(900):
        good = draw.randrange(2)
        words = [draw.choice(telling[good] if draw.random() < 0.3 else common) for _ in range(60)]
        rows.append((doc_id, " ".join(words), "kept"))
        labels.append((doc_id, good, False))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    training = spark.createDataFrame(labels[:600] + [(None, 1, True), (5000, 0, None)], LABELS)
    found = {x.doc_id: x.kept for x in judge_quality(table, training, keep=("doc_id", "quality")).collect()}
    right = sum(found[doc_id] == bool(good) for doc_id, good, _ in labels[600:])
    assert right >= 0.95 * 300


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(empty, spark.createDataFrame([], LABELS)).count() == 0
