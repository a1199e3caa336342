"""Language-model scores: exact base model, a proper distribution, odd rows."""

import math
import zlib
from collections import Counter

import numpy as np

import pyarrow as pa

from epilake.llm.context_mixing import GATES, PREDICTORS, SLOTS, STEPS, Mixer, Phrases, score_texts
from epilake.llm.words import text_blocks

WORDS = "the quick brown fox jumps over a lazy dog while it rains in the old town".split()


def test_scores_of_all_bytes_sum_to_one():
    draw = np.random.default_rng(3)
    table = draw.normal(size=PREDICTORS * SLOTS).astype(np.float16)
    mixer = Mixer(table, draw.normal(size=(GATES, PREDICTORS)), draw.normal(size=(8, STEPS)))
    before = np.uint64(0x0300_6F6C_6420_7400)
    events = before | np.arange(256, dtype=np.uint64)
    assert math.isclose((10 ** mixer.log10(events)).sum(), 1, rel_tol=1e-6)
    assert np.allclose(mixer.score(events), mixer.log10(events))
    assert np.allclose(mixer.score(events[::-1]), mixer.log10(events)[::-1])


def test_base_score_and_counts(spark):
    rows = [(n, " ".join(WORDS[(n * k) % 16 % len(WORDS)] for k in range(1, 30)) + f" W{n}") for n in range(120)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, "The  QUICK\tunseen")]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    held = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n, _ in rows}
    tokens = {n: [*(text or "").lower().split(), None] for n, text in rows}
    counts = Counter(x for n, own in tokens.items() if not held[n] for x in own)
    total = counts.total()
    assert len(found) == len(rows)
    for n, own in tokens.items():
        row = found[n]
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in own)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[n], len(own), total)
        assert row.n_known == sum(counts[x] > 0 for x in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    assert found[501].score == found[502].score == found[500].score


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_phrases_cover_every_word_once_and_count_their_repeats():
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(WORDS[:5], size=n)) for n in (0, 1, 40, 300)] + ["of " * 50, None]
    ((_, block),) = text_blocks(pa.array(texts))
    found = Phrases(block, block.word_hashes())
    assert found.starts[0] == 0 and found.ends[-1] == block.n_words.sum()
    assert (found.starts[1:] == found.ends[:-1]).all()
    words = [w for text in texts for w in (text or "").split()]
    seen, text, repeats, before = Counter(), None, 0, 0
    for n, (start, end) in enumerate(zip(found.starts, found.ends, strict=True)):
        if found.text[n] != text:
            text, seen, repeats, before = found.text[n], Counter(), 0, 0
        phrase = tuple(words[start:end])
        assert (found.same[n], found.repeats[n], found.before[n]) == (seen[phrase], repeats, before)
        repeats += seen[phrase] > 0
        before += 1
        seen[phrase] += 1


def passages(draw, count):
    """Texts of stock passages with new words between them, made up for the test."""
    stock = np.random.default_rng(1)
    known = ["".join(stock.choice(list("abcdefghijklmnop"), size=6)) for _ in range(3000)]
    passage = [" ".join(stock.choice(known, size=12)) for _ in range(400)]
    return [" ".join(f"{passage[draw.integers(400)]} {draw.choice(known)}" for _ in range(4)) for _ in range(count)]


def test_more_training_text_improves_held_out_scores(spark):
    draw = np.random.default_rng(2)
    held, training = passages(draw, 40), passages(draw, 1200)
    results = []
    for size in (60, 1200):
        rows = [(n, text) for n, text in enumerate(training[:size])] + [(-1 - n, text) for n, text in enumerate(held)]
        scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), held_out="doc_id < 0").where("held_out")
        results.append(scored.selectExpr("sum(score)", "sum(base_score)").first())
    (few, _), (many, base) = results
    assert many > 0.7 * few
    assert many > 0.7 * base


def test_copies_score_better_than_single_texts(spark):
    draw = np.random.default_rng(4)
    texts = [" ".join("".join(draw.choice(list("abcdefgh"), size=5)) for _ in range(60)) for _ in range(80)]
    rows = [(n, text) for n, text in enumerate(texts)] + [(100 + n, texts[n]) for n in range(10)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), held_out="false")
    scores = {r.doc_id: r.bits_per_byte for r in found.collect()}
    assert max(scores[n] for n in range(10)) < 0.6 * min(scores[n] for n in range(10, 80))


def test_long_repeated_and_odd_rows(spark):
    long = " ".join(WORDS[n * n % 15] for n in range(400_000))
    rows = [(1, long, 0.5), (1, long, 0.5), (None, "the old town", 0.5), (3, "x" * 300_000, None), (4, "the old town", None)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, score double")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 4), (1, 400_001), (1, 400_001), (3, 2), (4, 4)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert len({r.score for r in found if r.doc_id == 1}) == 1
    assert [r.held_out for r in found if r.doc_id is None] == [True]
