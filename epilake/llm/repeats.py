"""Removal of passages that occur more than once, by relative Lempel-Ziv parsing.

The reference is the corpus itself, indexed in blocks that the text chooses: of
every window of consecutive words, the n-gram with the smallest hash is its seed,
and neighbouring windows with one seed make up a block.  Equal windows have equal
seeds at the same place, so a document need only be held against blocks with its
own seeds, not against every other document.

A document is parsed from left to right into such blocks.  Blocks that the index
holds more than once join into long factors, whatever lies around them.  A factor
ends within a block that differs from all others as a whole.  Only there are the
windows compared one by one, each different block standing for all its copies.
Windows that are found anywhere else are duplicate spans.

Texts are shuffled twice, by themselves: to compare windows and to cut the spans.
Otherwise only hashes and positions travel, and no group of equal blocks is ever
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from epilake.config import run_root
from epilake.llm.joins import broadcast_if_few
from epilake.llm.words import TextBlock, range_hashes, text_blocks

#: Words of a seed.
SEED = 8

#: Rows of one or two numbers that may be broadcast.
FEW_HASHES = 1_000_000

RESULTS = [("text", StringType()), ("n_words", LongType()), ("n_removed", LongType())]


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """For each position, that of the smallest of the ``size`` values from there
    on; of several, the first.  Beyond the end there is nothing."""
    best, reach = np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        ahead = np.concatenate([best[step:], best[len(best) - min(step, len(best)) :]])
        best = np.where(values[ahead] < values[best], ahead, best)
        reach += step
    return best


def windows_with_seeds(block: TextBlock, hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each full window, where its seed stands, and the seeds'
    hashes by position."""
    size = min(SEED, words)
    seeds = range_hashes(hashes, np.arange(len(hashes)), np.minimum(np.arange(len(hashes)) + size, len(hashes)))
    last = np.repeat(block.word_bounds[1:], block.n_words) - words
    starts = np.flatnonzero(np.arange(len(hashes)) <= last)
    return starts, lowest(seeds, words - size + 1)[starts], seeds


def parsed(block: TextBlock, words: int) -> pa.RecordBatch:
    """The blocks of all texts: ``text`` (its number), ``start`` of the first window
    and number of ``windows``, ``seed`` and ``content``, a hash of all words."""
    hashes = block.word_hashes(lower=False)
    starts, places, seeds = windows_with_seeds(block, hashes, words)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    windows = np.diff(first, append=len(places))
    begins = starts[first]
    text = np.searchsorted(block.word_bounds, begins, "right") - 1
    content = range_hashes(hashes, begins, begins + windows + words - 1)
    columns = {
        "text": text, "start": (begins - block.word_bounds[text]).astype(np.int32), "windows": windows.astype(np.int32),
        "seed": seeds[places[first]].view(np.int64), "content": content.view(np.int64),
    }
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _text_key() -> Column:
    """Stands for a row; rows with equal id and text are alike in all that follows."""
    return F.xxhash64("doc_id", "text")


def packed(spans: DataFrame) -> DataFrame:
    """One row per ``key`` with the ``start`` and ``windows`` of its spans in turn."""
    return spans.groupBy("key").agg(F.flatten(F.collect_list(F.array("start", "windows"))).alias("spans"))


def unpacked(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of its list, start and windows of each span."""
    lengths = pc.list_value_length(spans).to_numpy() // 2
    start, windows = spans.flatten().to_numpy().reshape(-1, 2).T
    return np.repeat(np.arange(len(lengths)), lengths), start, windows


def repeated_spans(documents: DataFrame, words: int) -> DataFrame:
    """``key`` of each text with windows that occur elsewhere, and its ``spans``:
    the first word and the number of consecutive windows, one after another."""
    texts = documents.select(_text_key().alias("key"), "text")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                found = parsed(block, words)
                keys = batch.column(0).slice(first).take(found.column(0))
                yield pa.RecordBatch.from_arrays([keys, *found.columns[1:]], ["key", *found.schema.names[1:]])

    def open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                hashes = block.word_hashes(lower=False)
                text, start, windows = unpacked(batch.column(2).slice(first, len(block)))
                start = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                text = np.repeat(text, windows)
                begins = start + block.word_bounds[text]
                content = range_hashes(hashes, begins, begins + words).view(np.int64)
                keys = batch.column(0).slice(first).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(start.astype(np.int32)), pa.array(content)], ["key", "start", "content"]
                )

    root = run_root(documents.sparkSession, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return documents.sparkSession.read.parquet(f"{root}/{name}")

    blocks = texts.mapInArrow(parse, "key long, start int, windows int, seed long, content long")
    common = blocks.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    shared = stored(blocks.join(broadcast_if_few(common, FEW_HASHES), "seed", "left_semi"), "blocks")

    one = F.min(F.struct("key", "start", "windows")).alias("one")
    index = stored(shared.groupBy("seed", "content").agg(F.count("*").alias("n"), one), "index")
    again = index.where("n > 1").select("seed", "content")
    factors = shared.join(broadcast_if_few(again, FEW_HASHES), ["seed", "content"], "left_semi").select("key", "start", "windows")

    # Where several blocks have a seed, and one of them occurs once, its windows may be in the others.
    unsure = index.groupBy("seed").agg(F.count("*").alias("blocks"), F.min("n").alias("least")).where("blocks > 1 AND least = 1")
    opened = index.join(broadcast_if_few(unsure.select("seed"), FEW_HASHES), "seed", "left_semi").select("one.*")
    compared = stored(
        texts.join(packed(opened), "key")
        .select("key", "text", "spans")
        .mapInArrow(open_blocks, "key long, start int, content long"),
        "windows",
    )
    found = compared.groupBy("content").agg(F.count("*").alias("n")).where("n > 1").select("content")
    ends = compared.join(broadcast_if_few(found, FEW_HASHES), "content", "left_semi")
    return packed(factors.union(ends.select("key", "start", F.lit(1).alias("windows"))))


def drop_repeats(documents: DataFrame, words: int = 35) -> DataFrame:
    """``documents`` without the passages of at least ``words`` words that occur
    anywhere else, the same text included; no occurrence stays.

    Words are runs of characters other than the ASCII space and the control
    characters tab to carriage return, compared as they are.  ``text`` becomes the
    words that are left, with one space between them, and ``n_words`` and
    ``n_removed`` count those of the text and those removed; both replace columns
    of that name.  A null text has no words and becomes empty.  Rows that repeat
    are copies of each other and lose what they share.  Other columns stay.
    """
    others = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    rows = documents.select(_text_key().alias("key"), "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))
    spans = repeated_spans(documents, words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, counts, removed = [], [], []
            for text, own in zip(batch.column(0), batch.column(1), strict=True):
                found = (text.as_py() or "").encode().split()  # parts bytes at just these characters
                counts.append(len(found))
                if own.is_valid:
                    start, windows = own.values.to_numpy().reshape(-1, 2).T
                    edges = np.zeros(len(found) + 1, np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + windows + words - 1, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    found = [found[i] for i in np.flatnonzero(stays)]
                removed.append(counts[-1] - len(found))
                left.append(b" ".join(found).decode())
            columns = [batch.column(2), pa.array(left, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["others", "text", "n_words", "n_removed"])

    schema = StructType([rows.schema["others"], *[StructField(*c) for c in RESULTS]])
    found = rows.join(spans, "key", "left").select("text", "spans", "others").mapInArrow(cut, schema)
    return found.select("others.*", "text", "n_words", "n_removed")
