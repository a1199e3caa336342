"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is read as its lower-cased (A-Z) words with single spaces between them and
a line end.  Each byte is predicted bit by bit.  For every context length, and for
the word so far, a predictor looks up how often the bit was 1 after the same
bytes, in a table of fixed size that is addressed by a hash.  A mixer adds the
predictors' log odds with weights that a gate, the place in the current word,
selects; it learns them online.  The mixed probability is refined by how often
such predictions came true.

Tables of fixed size can't remember a large corpus.  So texts are also cut into
phrases of a few words, at places that the words themselves choose.  A distributed
table, which grows with the training texts, holds the number of texts with each
phrase.  A phrase is as probable as its spelling, its share in that table and its
share in the text so far say together, each weighted by how often such phrases come.

Most training texts fill the tables.  On the others each task runs the mixer, and
the tasks' weights are averaged.  The base score beside it is that of a smoothed
word-frequency model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.joins import stored
from epilake.llm.words import LOWER, MIX, TextBlock, mixed, range_hashes, text_blocks

#: Preceding bytes that the predictors see; one more sees the word so far.
ORDERS = (1, 2, 3, 4, 5)
PREDICTORS = len(ORDERS) + 1
SEEDS = mixed(np.arange(1, PREDICTORS + 1, dtype=np.uint64))

#: Bits of a slot's number in a predictor's table, and slots that travel together.
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
CHUNK = 4096

#: Places in a word with weights of their own, and steps of the last refinement.
GATES, STEPS = 6, 33

#: One training text in so many is for the mixer.
MIXING = 20

#: Words that make up at least one in so many are shared with every task, and so
#: are phrases; there can be no more of either than that.
FREQUENT = 4_000_000

#: A phrase ends at one pair of words in so many, and after the most words at last.
PHRASE_ENDS, PHRASE_WORDS = 4, 12

SPACE, END = ord(" "), ord("\n")
LOG2 = np.log10(2)


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def events(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of the texts' words and ends an event, each text's first, and
    the number of events before each byte of the block, ends of texts left out.

    An event holds the place in the word, the bytes before and, last, the byte.
    """
    keep = block.inside.copy()
    follows = np.ones(len(block.starts), bool)
    follows[block.word_bounds[:-1][block.n_words > 0]] = False
    keep[block.starts[follows] - 1] = True
    data = np.where(block.inside, LOWER[block.data], SPACE)[keep].astype(np.uint8)
    kept = np.concatenate([[0], np.cumsum(keep)])
    ends = kept[block.bounds]
    data = np.insert(data, ends[1:], END)
    first = ends[:-1] + np.arange(len(block))
    before = np.uint64(sum(END << 8 * i for i in range(ORDERS[-1])) << 8)
    byte = data.astype(np.uint64)
    found = byte
    for _ in ORDERS:
        longer = byte.copy()
        longer[1:] |= found[:-1] << np.uint64(8)
        longer[first] = byte[first] | before
        found = longer
    found &= np.uint64((1 << 8 * (ORDERS[-1] + 1)) - 1)
    letter = (data != SPACE) & (data != END)
    place, alive = np.zeros(len(data), np.uint8), np.ones(len(data), bool)
    for back in range(1, GATES):
        alive[back:] &= letter[:-back]
        alive[:back] = False
        place += alive
    return found | place.astype(np.uint64) << np.uint64(56), first, kept


class Phrases:
    """The phrases of a block's texts: hashes, the text of each, the words from
    ``starts`` up to ``ends``, how many phrases of the text come before it, and how
    many of these are the same (``same``) or repeat an earlier one (``repeats``)."""

    def __init__(self, block: TextBlock, hashes: np.ndarray):
        count = len(hashes)
        pair = hashes.copy()
        pair[1:] += hashes[:-1] * MIX[2]
        begins = np.zeros(count + 1, bool)
        begins[1:] = mixed(pair) % np.uint64(PHRASE_ENDS) == 0
        begins[block.word_bounds] = True
        word = np.arange(count)
        last = np.maximum.accumulate(np.where(begins[:-1], word, 0))
        self.starts = np.flatnonzero((word - last) % PHRASE_WORDS == 0)
        self.ends = np.append(self.starts[1:], count)[: len(self.starts)]
        self.hashes = range_hashes(hashes, self.starts, self.ends)
        bounds = np.searchsorted(self.starts, block.word_bounds)
        self.text = np.repeat(np.arange(len(block)), np.diff(bounds))
        self.before = np.arange(len(self.starts)) - bounds[self.text]
        order = np.lexsort((self.hashes, self.text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(self.hashes[order]) != 0) | (np.diff(self.text[order]) != 0)
        place = np.arange(len(order))
        self.same = np.empty(len(order), np.int64)
        self.same[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        repeats = np.concatenate([[0], np.cumsum(self.same > 0)])
        self.repeats = repeats[:-1] - repeats[bounds[self.text]]


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of sorted keys; 0 for others."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def gate(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(56)).astype(np.int64)


def bits(found: np.ndarray, bit: int) -> np.ndarray:
    return (found >> np.uint64(bit) & np.uint64(1)).astype(np.int64)


def slots(found: np.ndarray, bit: int) -> np.ndarray:
    """Each predictor's slot for a bit (7 is the first) of the events' bytes."""
    known = (found & np.uint64(255)) >> np.uint64(bit + 1) | np.uint64(1 << (7 - bit))
    before = found >> np.uint64(8) & np.uint64((1 << 48) - 1)
    start = found >> np.uint64(56)
    where = np.empty((PREDICTORS, len(found)), np.int64)
    for i in range(PREDICTORS):
        size = np.uint64(8 * ORDERS[i]) if i < len(ORDERS) else np.uint64(8) * start
        key = ((before & ((np.uint64(1) << size) - np.uint64(1))) << np.uint64(8) | known) * MIX[1] + SEEDS[i]
        if i == len(ORDERS):
            key += start
        where[i] = (mixed(key) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + i * SLOTS
    return where


class Mixer:
    """Weights for each gate, and the refinement of mixed predictions.

    It remembers the scores of events in a table of fixed size.
    """

    memory_bits = 21

    def __init__(self, table: np.ndarray, weights: np.ndarray | None = None, refined: np.ndarray | None = None):
        self.table = table
        self.weights = np.full((GATES, PREDICTORS), 0.25) if weights is None else weights
        self.refined = refined
        self.seen = np.zeros((8, STEPS, 2))
        self.events = np.zeros(0, np.uint64)
        self.scores = np.zeros(0)

    def mix(self, found: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.table[slots(found, bit)].astype(np.float32)
        return inputs, np.einsum("if,fi->f", inputs, self.weights[gate(found)].astype(np.float32))

    def learn(self, found: np.ndarray, times: np.ndarray, rate: float = 0.3) -> None:
        """Predicts all bits of some events, then moves the weights by the errors."""
        gates = gate(found)
        count = np.maximum(np.bincount(gates, times, GATES), 1)
        for bit in range(7, -1, -1):
            inputs, odds = self.mix(found, bit)
            one = bits(found, bit)
            step = np.clip(np.round(odds * 2), -(STEPS // 2), STEPS // 2).astype(np.int64) + STEPS // 2
            np.add.at(self.seen[bit], (step, one), times)
            error = (one - squash(odds)) * times
            for i in range(PREDICTORS):
                self.weights[:, i] += rate * np.bincount(gates, error * inputs[i], GATES) / count

    def log10(self, found: np.ndarray) -> np.ndarray:
        """Log probability of each event's byte; those of all 256 bytes sum to 1."""
        total = np.zeros(len(found))
        for bit in range(7, -1, -1):
            _, odds = self.mix(found, bit)
            place = np.clip(odds * 2, -(STEPS // 2), STEPS // 2) + STEPS // 2
            low = np.minimum(place.astype(np.int64), STEPS - 2)
            between = place - low
            refined = self.refined[bit][low] * (1 - between) + self.refined[bit][low + 1] * between
            p = np.clip((squash(odds) + squash(refined)) / 2, 1e-5, 1 - 1e-5)
            total += np.log10(np.where(bits(found, bit) == 1, p, 1 - p))
        return total

    def score(self, found: np.ndarray) -> np.ndarray:
        """``log10`` of many events, most of which have come before."""
        if not len(self.events):
            self.events = np.full(1 << self.memory_bits, (1 << 64) - 1, np.uint64)
            self.scores = np.zeros(1 << self.memory_bits)
        place = (mixed(found) >> np.uint64(64 - self.memory_bits)).astype(np.int64)
        result = self.scores[place]
        new = np.flatnonzero(self.events[place] != found)
        if len(new):
            distinct, which = np.unique(found[new], return_inverse=True)
            values = self.log10(distinct)
            result[new] = values[which]
            place = (mixed(distinct) >> np.uint64(64 - self.memory_bits)).astype(np.int64)
            # Of several events for one place the same must win in both tables.
            place, chosen = np.unique(place, return_index=True)
            self.events[place], self.scores[place] = distinct[chosen], values[chosen]
        return result


def count_keys(texts: DataFrame) -> DataFrame:
    """``key``, the hash of a word or phrase, and ``n``: how often the word occurs,
    or how many texts hold the phrase.  Tasks count before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, phrases = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for _, block in text_blocks(batch.column(0)):
                words.append(block.word_hashes())
                own = Phrases(block, words[-1])
                phrases.append(own.hashes[own.same == 0])
            for phrase, hashes in ((False, words), (True, phrases)):
                keys, times = np.unique(np.concatenate(hashes), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), phrase)), pa.array(keys.view(np.int64)), pa.array(times.astype(np.int64))],
                    ["phrase", "key", "n"],
                )

    counted = texts.select("text").mapInArrow(count, "phrase boolean, key long, n long")
    return stored(counted.groupBy("phrase", "key").agg(F.sum("n").alias("n")), "word-counts")


def predictor_table(texts: DataFrame) -> np.ndarray:
    """Log odds of every slot, drawn in towards 0 where little was seen.

    Tasks sum up their bits per slot; the sums travel in chunks of slots, and the
    log odds reach the driver as half-precision numbers, a few megabytes whatever
    the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, PREDICTORS * SLOTS), np.int32)

        def add(parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
            found, which = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
            times = np.bincount(which, np.concatenate([n for _, n in parts]), len(found)).astype(np.int32)
            for at in range(0, len(found), 100_000):
                some, n = found[at : at + 100_000], times[at : at + 100_000]
                for bit in range(8):
                    one = bits(some, bit).astype(np.int32)
                    for where in slots(some, bit):
                        np.add.at(sums[0], where, n)
                        np.add.at(sums[1], where, n * one)

        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                parts.append(np.unique(events(block)[0], return_counts=True))
                if sum(len(x) for x, _ in parts) > 3_000_000:
                    add(parts)
                    parts = []
        if parts:
            add(parts)
        for chunk in range(PREDICTORS * SLOTS // CHUNK):
            part = sums[:, chunk * CHUNK : (chunk + 1) * CHUNK]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["chunk", "sums"])

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(part.as_py(), np.int32).reshape(2, CHUNK).astype(np.int64)
                sums[chunk] = sums[chunk] + part if chunk in sums else part
        found = [(stretch((one + 0.02) / (n + 0.04)) * n / (n + 0.4)).astype(np.float16).tobytes() for n, one in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(found, pa.binary())], ["chunk", "odds"])

    table = np.zeros((PREDICTORS * SLOTS // CHUNK, CHUNK), np.float16)
    # Every task sends sums for all slots, so fewer and longer tasks shuffle less.
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // 16)
    parts = texts.select("text").coalesce(tasks).mapInArrow(count, "chunk int, sums binary").repartition("chunk")
    for row in parts.mapInArrow(odds, "chunk int, odds binary").collect():
        table[row.chunk] = np.frombuffer(row.odds, np.float16)
    return table.reshape(-1)


def fit_mixer(texts: DataFrame, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and refinement, learned online by every task and averaged."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = Mixer(shared.value), 0
        for batch in batches:
            for _, block in text_blocks(batch.column(0), 50_000):
                found, times = np.unique(events(block)[0], return_counts=True)
                mixer.learn(found, times)
                seen += int(times.sum())
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([seen]), pa.array([(mixer.weights * seen).tolist()]), pa.array([mixer.seen.ravel().tolist()])],
                ["seen", "weights", "steps"],
            )

    total, weights, steps = 0, np.zeros((GATES, PREDICTORS)), np.zeros((8, STEPS, 2))
    # One small row per task.
    for row in texts.select("text").mapInArrow(learn, "seen long, weights array<array<double>>, steps array<double>").collect():
        total += row.seen
        weights += np.array(row.weights)
        steps += np.array(row.steps).reshape(steps.shape)
    middle = squash((np.arange(STEPS) - STEPS // 2) / 2)
    refined = (steps[:, :, 1] + 4 * middle) / (steps.sum(2) + 4)
    return (weights / total if total else Mixer(table).weights), stretch(np.clip(refined, 1e-5, 1 - 1e-5))


def gain(odds: Column) -> Column:
    """log10(1 + 10 ** odds), for odds of any size."""
    return F.when(odds > 15, odds).otherwise(F.log10(1 + F.pow(F.lit(10.0), odds)))


def score_texts(documents: DataFrame, held_out: str = "pmod(crc32(cast(doc_id AS string)), 7) = 2") -> DataFrame:
    """Scores of every row by models that learn from the rows not ``held_out``.

    ``score`` and ``base_score`` are log10 probabilities of the text's words and
    its end; ``bits_per_byte`` is ``score`` per byte.  ``n_tokens`` counts words
    and the end, ``n_known`` those seen in training, ``train_tokens`` all tokens of
    the training texts.  A training text's own phrases don't count as known for its
    ``score``, but those of an equal text do.  A null text has no words.  Rows with
    a null ``doc_id`` are held out.  Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(F.expr(held_out), F.lit(True)).alias("held_out"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(MIXING)) == 0).alias("mixing"),
    )
    training = texts.where("NOT held_out")
    counts = count_keys(training)
    table = predictor_table(training.where("NOT mixing"))
    weights, refined = fit_mixer(training.where("mixing"), table)

    ends = training.count()
    several = F.sum(F.when(F.col("n") > 1, F.col("n")))
    kinds = counts.groupBy("phrase").agg(F.sum("n").alias("n"), F.count("*").alias("keys"), several.alias("shared"))
    sums = {row.phrase: row for row in kinds.collect()}
    total = ends + (sums[False].n if False in sums else 0)
    vocabulary = int(ends > 0) + (sums[False].keys if False in sums else 0)
    floor = float(np.log10(total + vocabulary + 1))
    # How often a phrase comes from the table, and the odds of one that a single text holds.
    phrases, shared_phrases = (sums[True].n, sums[True].shared or 0) if True in sums else (1, 0)
    known_share = (shared_phrases + 0.5) / (phrases + 1)
    spelled, table_odds = float(np.log10(1 - known_share)), float(np.log10(known_share / (1 - known_share) / phrases))

    def common(phrase: bool, of: int) -> tuple[np.ndarray, np.ndarray]:
        found = counts.where((F.col("phrase") == phrase) & (F.col("n") * FREQUENT >= of) & (F.col("n") > 1))
        found = found.select("key", "n").toArrow().sort_by("key")
        return found.column("key").to_numpy(), found.column("n").to_numpy()

    shared = documents.sparkSession.sparkContext.broadcast((table, weights, refined, common(False, total), common(True, phrases)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, weights, refined, common_words, common_phrases = shared.value
        mixer = Mixer(table, weights, refined)
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                own = batch.slice(first, len(block))
                found, begins, kept = events(block)
                hashes = block.word_hashes()
                times = look_up(*common_words, hashes.view(np.int64))
                rare = np.concatenate([[0], np.cumsum(times == 0)])[block.word_bounds].astype(np.int32)
                base = np.where(times > 0, np.log10(times + 1), 0)

                bytewise = np.concatenate([[0], np.cumsum(mixer.score(found))])
                cut = Phrases(block, hashes)
                spelling = bytewise[kept[block.ends[cut.ends - 1]] + cut.text] - bytewise[kept[block.starts[cut.starts]] + cut.text]
                # The text itself: how often its phrases repeat, and how often this one came.
                again = np.where(cut.before > 0, (cut.repeats + 0.1) / (cut.before + 1), 0)
                more = np.log10(1 - again) + spelled
                old = np.flatnonzero(cut.same)
                recalled = np.log10(again[old] * cut.same[old] / cut.before[old])
                more[old] = np.logaddexp2((more[old] + spelling[old]) / LOG2, recalled / LOG2) * LOG2 - spelling[old]
                holders = look_up(*common_phrases, cut.hashes.view(np.int64))
                others = holders - ~own.column(2).to_numpy(zero_copy_only=False)[cut.text]
                hit = np.flatnonzero((holders > 0) & (cut.same == 0))
                more[hit] += np.logaddexp2(0, (np.log10(others[hit]) + table_odds - spelling[hit]) / LOG2) * LOG2
                ask = (holders == 0) & (cut.same == 0)
                asked = np.concatenate([[0], np.cumsum(np.bincount(cut.text[ask], minlength=len(block)))]).astype(np.int32)
                columns = {
                    "n_tokens": block.n_words + 1,
                    "known": block.n_words - np.diff(rare) + int(ends > 0),
                    "base": block.totals(base) + np.log10(ends + 1) - (block.n_words + 1) * floor,
                    "score": np.diff(bytewise[np.append(begins, len(found))]) + np.bincount(cut.text, more, len(block)),
                    "bytes": np.diff(np.append(begins, len(found))),
                }
                lists = {
                    "rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[times == 0].view(np.int64))),
                    "phrases": pa.ListArray.from_arrays(pa.array(asked), pa.array(cut.hashes[ask].view(np.int64))),
                    "spellings": pa.ListArray.from_arrays(pa.array(asked), pa.array(spelling[ask].astype(np.float16).astype(np.float32))),
                }
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(2), *map(pa.array, columns.values()), *lists.values()],
                    ["doc_id", "held_out", *columns, *lists],
                )

    result = (
        "doc_id long, held_out boolean, n_tokens long, known long, base double, score double, bytes long, "
        "rare array<long>, phrases array<long>, spellings array<float>"
    )
    scored = texts.select("doc_id", "text", "held_out").mapInArrow(score, result)
    scored = scored.withColumn("row", F.monotonically_increasing_id())

    # A text's totals and all it asks for travel together, so texts are scored once
    # and nothing between is stored.  Totals have no phrase and find no count.
    totals = F.struct("doc_id", "n_tokens", "known", "base", "score", "bytes")
    no_totals, no_spelling = F.lit(None).cast(scored.select(totals.alias("t")).schema["t"].dataType), F.lit(None).cast("float")

    def item(phrase: Column, key: Column, spelling: Column, totals: Column) -> Column:
        return F.struct(phrase.alias("phrase"), key.alias("key"), spelling.alias("spelling"), totals.alias("totals"))

    items = F.concat(
        F.array(item(F.lit(None).cast("boolean"), F.col("row"), no_spelling, totals)),
        F.transform("rare", lambda key: item(F.lit(False), key, no_spelling, no_totals)),
        F.zip_with("phrases", "spellings", lambda key, spelling: item(F.lit(True), key, spelling, no_totals)),
    )
    # Keys that are not shared are rare by definition, so none here is hot.
    found = scored.select("row", "held_out", F.inline(items)).join(counts, ["key", "phrase"], "left")
    others = F.col("n") - F.when(F.col("held_out"), 0).otherwise(1)
    recalled = F.when(F.col("phrase") & (others > 0), gain(F.log10(others) + table_odds - F.col("spelling")))
    texts_found = (
        found.where("n IS NOT NULL OR totals IS NOT NULL")
        .groupBy("row", "held_out")
        .agg(
            F.first("totals", ignorenulls=True).alias("totals"),
            F.count_if(~F.col("phrase") & F.col("n").isNotNull()).alias("more_known"),
            F.coalesce(F.sum(F.when(~F.col("phrase"), F.log10(F.col("n") + 1))), F.lit(0.0)).alias("more"),
            F.coalesce(F.sum(recalled), F.lit(0.0)).alias("recalled"),
        )
    )
    total_score = F.col("totals.score") + F.col("recalled")
    return texts_found.select(
        "totals.doc_id",
        "held_out",
        "totals.n_tokens",
        (F.col("totals.known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("totals.base") + F.col("more")).alias("base_score"),
        total_score.alias("score"),
        (-total_score * float(np.log2(10)) / F.col("totals.bytes")).alias("bits_per_byte"),
    )
