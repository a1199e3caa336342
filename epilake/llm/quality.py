"""Quality rules: plain counts with fixed limits, then a trained classifier.

The classifier is logistic regression on hashed word and character n-grams.  It
is trained on labelled documents, its scores are calibrated to probabilities on
labelled documents kept apart, and all documents are scored in Arrow batches
against fixed thresholds.  Two heads share the features: one for quality, one
for toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.words import MIX, TextBlock, mixed, text_blocks

BITS = 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 8_000

#: A document is kept from this probability of good quality on, if it is toxic
#: with less than the other.
LEAST_QUALITY, MOST_TOXICITY = 0.5, 0.25


def repeated_words(block: TextBlock, window: int = 8) -> np.ndarray:
    """Per text, the words in windows that occur twice or more in it."""
    n = len(block.starts)
    repeated = np.zeros(n + 1, np.int64)
    if n >= window:
        hashes = block.window_hashes(block.word_hashes(lower=False), window)
        text = np.repeat(np.arange(len(block)), block.n_words)
        whole = np.flatnonzero(np.arange(n) + window <= block.word_bounds[1:][text])
        keys = mixed(hashes[whole] + text[whole].astype(np.uint64) * MIX[2])
        order = np.sort(keys)
        twice = np.unique(order[1:][order[1:] == order[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
            found = whole[twice[at] == keys]
            np.add.at(repeated, found, 1)
            np.add.at(repeated, found + window, -1)
    return block.totals((np.cumsum(repeated)[:-1] > 0).astype(np.int64))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(b"\t\n\x0b\x0c\r ")]
    return len(lines) - len(set(lines))


def base_counts(block: TextBlock) -> dict[str, np.ndarray]:
    points = block.inside & ((block.data & 0xC0) != 0x80)
    data = block.data.tobytes()
    bounds = block.bounds.tolist()
    return {
        "n_words": block.n_words.astype(np.int64),
        "word_chars": block.totals(points.astype(np.int64)),
        "n_symbols": block.totals(SYMBOLS[block.data].astype(np.int64)),
        "n_dup_lines": np.array([repeated_lines(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.int64),
        "n_repeat_words": repeated_words(block),
    }


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed words and character 3-grams, as numbers of
    text and feature, sorted."""
    text_of_word = np.repeat(np.arange(len(block)), block.n_words)
    words = block.word_hashes() >> np.uint64(64 - BITS + 1)
    data = block.data.astype(np.uint64)
    grams = mixed(data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)) if len(data) > 2 else data[:0]
    grams = (grams >> np.uint64(64 - BITS + 1)) | np.uint64(1 << BITS - 1)
    text_of_gram = np.repeat(np.arange(len(block)), np.diff(block.bounds))[: len(grams)]
    inside = np.arange(len(grams)) + 3 <= block.bounds[1:][text_of_gram]
    keys = np.concatenate([
        text_of_word.astype(np.uint64) << np.uint64(BITS) | words,
        text_of_gram[inside].astype(np.uint64) << np.uint64(BITS) | grams[inside],
    ])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


@dataclass
class Head:
    """Weights of one label's features, and the line that turns their sum into
    calibrated log odds."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, text: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        score = np.bincount(text, self.weights[feature], texts)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def fit_head(text: np.ndarray, feature: np.ndarray, label: np.ndarray, least_texts: int = 3, rounds: int = 150) -> Head:
    """Logistic regression on presence features, calibrated on every fifth text.

    Features of fewer than ``least_texts`` training texts weigh nothing.  Each
    other feature's value is the log ratio of its frequencies under the two
    labels, so that a few telling words outweigh many common ones.
    """
    apart = np.arange(len(label)) % 5 == 4
    if len(set(label[~apart].tolist())) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        return Head(np.zeros(1 << BITS), 1.0, float(np.log(share / (1 - share))))
    fit = ~apart[text]
    size = 1 << BITS
    yes = np.bincount(feature[fit], label[text[fit]], size)
    no = np.bincount(feature[fit], 1 - label[text[fit]], size)
    n_yes, n_no = label[~apart].sum(), (1 - label[~apart]).sum()
    ratio = np.log((yes + 0.5) / (n_yes + 1)) - np.log((no + 0.5) / (n_no + 1))
    # Shrink what few texts support.
    noise = np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - 2 * noise, 0) * (yes + no >= least_texts)
    use = fit & (ratio[feature] != 0)
    del fit
    # The driver holds these for every training text, so they are kept small.
    known = np.flatnonzero(np.bincount(feature[use], minlength=size))
    place = np.zeros(size, np.int32)
    place[known] = np.arange(len(known))
    rows, column, value = text[use], place[feature[use]], ratio[known]
    del use
    target = label.astype(float)
    balance = np.where(label == 1, 0.5 / n_yes, 0.5 / n_no) * ~apart
    weight, bias = np.zeros(len(known)), 0.0
    speed, bias_speed = np.full(len(known), 1e-8), 1e-8
    for _ in range(rounds):  # gradient descent with a step size for each feature
        score = np.bincount(rows, (value * weight)[column], len(label)) + bias
        slack = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target)
        slope = value * np.bincount(column, slack[rows], len(known)) + 1e-6 * weight
        speed += slope**2
        bias_speed += slack.sum() ** 2
        weight -= 0.1 * slope / np.sqrt(speed)
        bias -= 0.1 * slack.sum() / np.sqrt(bias_speed)
    weights = np.zeros(size)
    weights[known] = weight * value
    score = np.bincount(text, weights[feature], len(label)) + bias
    slope, shift = calibrate(score[apart], target[apart])
    return Head(weights, slope, slope * bias + shift)


def calibrate(score: np.ndarray, target: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out scores.

    The targets are drawn in from 0 and 1, so perfect separation stays finite.
    """
    yes = target.sum()
    target = np.where(target == 1, (yes + 1) / (yes + 2), 1 / (len(target) - yes + 2))
    line = np.array([1.0, 0.0])
    design = np.stack([score, np.ones(len(score))])
    for _ in range(rounds):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(line @ design, -30, 30)))
        curve = (design * (p * (1 - p))) @ design.T + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, design @ (p - target) + 1e-3 * (line - [1, 0])), -1, 1)
    return (float(line[0]), float(line[1])) if line[0] > 0 else (1.0, 0.0)


def fit_classifier(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[Head, Head]:
    """The heads for quality and toxicity.

    At most about ``most`` labelled documents are used, chosen by a hash of their
    id; their features, not their texts, come to the driver.  Labels that are
    null or stand for no document are left out.
    """
    chosen = labels.select("doc_id", "quality", "toxic").na.drop().dropDuplicates(["doc_id"])
    total = chosen.count()
    if total > most:
        chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(1_000_003 * most / total))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(3)):
                text, feature = features(block)
                bounds = np.searchsorted(text, np.arange(len(block) + 1)).tolist()
                own = batch.slice(first, len(block))
                packed = [feature[a:b].astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), own.column(2), pa.array(packed, pa.binary())],
                    ["doc_id", "quality", "toxic", "features"],
                )

    # The bounded set of labels is broadcast, so no text is shuffled.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("quality").cast("int"), F.col("toxic").cast("int"), "text")
        .mapInArrow(extract, "doc_id long, quality int, toxic int, features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    found = [np.frombuffer(x.as_py(), "<i4") for x in rows.column("features")]
    text = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in found])
    feature = np.concatenate([*found, np.zeros(0, "<i4")])
    quality, toxic = ((rows.column(c).to_numpy() > 0).astype(np.int64) for c in ("quality", "toxic"))
    del rows, found
    return fit_head(text, feature, quality), fit_head(text, feature, toxic)


COUNTS = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
RESULTS = [*COUNTS, "quality", "toxicity", "base_failed", "kept"]


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    least_quality: float = LEAST_QUALITY,
    most_toxicity: float = MOST_TOXICITY,
) -> DataFrame:
    """The columns ``keep`` of every row with its counts, probabilities and verdict.

    ``base_failed`` holds for texts of fewer than 20 words or with over 30 % of
    their words in repeated 8-word windows.  ``kept`` holds for the others if
    both probabilities are within their threshold.  A null text has no words.
    Without labels of both kinds, a head returns their share for every text.
    Columns named like a result are replaced.
    """
    heads = fit_classifier(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast([(h.weights.astype(np.float32), h.slope, h.shift) for h in heads])
    keep = tuple(x for x in keep if x.lower() not in RESULTS)
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keep).schema]
    types += [f"{x} long" for x in COUNTS] + ["quality double", "toxicity double"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads = [Head(*x) for x in shared.value]
        for batch in batches:
            for first, block in text_blocks(batch.column(0)):
                columns = base_counts(block)
                found = features(block)
                for name, head in zip(("quality", "toxicity"), heads, strict=True):
                    columns[name] = head.probability(*found, len(block))
                own = batch.slice(first, len(block)).columns[1:]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, columns.values())], [*keep, *columns])

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        documents.select(F.col("text").alias("judged_text"), *keep)
        .mapInArrow(score, ", ".join(types))
        .withColumn("base_failed", failed)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= least_quality) & (F.col("toxicity") < most_toxicity)
        )
    )
