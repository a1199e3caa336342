"""Hard negatives: rows of another label that score nearly as high as a positive.

All vectors are stored in blocks along a Hilbert curve, so that a block's vectors
lie close together, each block with its labels and with the smallest and largest
value of every dimension.  From these bounds, interval arithmetic tells how high
or low an anchor can score within a block.  First the bounds choose the blocks
that can hold one of an anchor's best positives; the positives then set windows of
scores, and the bounds choose the blocks that can reach into them.  Only chosen
blocks are read.

Anchors go through the blocks in bounded groups of neighbours on the curve.  A task
keeps the few best rows for each anchor, so no pairs are ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from epilake.config import run_root
from epilake.llm.joins import broadcast_if_few

#: Vectors of a block, and anchors that are compared with the blocks at a time.
BLOCK, GROUP = 4_096, 16_384

#: Anchors of a group whose scores in a block are held at a time.
SLICE = 512

#: Bits of the curve for each dimension.
BITS = 3

#: Rows sent to a task's result are cut down to the best once there are so many.
PENDING = 1_000_000

#: What a block holds, each a row of numbers: 32-bit for the vectors, else 64-bit.
ARRAYS = ["ids", "labels", "vectors", "low", "high", "kinds", "anchors", "least"]

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def curve_keys(vectors: np.ndarray) -> list[bytes]:
    """Where each vector lies on a Hilbert curve through all dimensions.

    Vectors are brought to one length first, as their direction matters most.
    """
    size = vectors.shape[1]
    if not size:
        return [b""] * len(vectors)
    length = np.sqrt(np.mean(vectors.astype(float) ** 2, axis=1, keepdims=True))
    cells = np.clip((vectors / np.where(length == 0, 1, length) + 2) / 4 * (1 << BITS), 0, (1 << BITS) - 1)
    axes = cells.astype(np.uint8).T.copy()
    # Undo the turns of the curve from the coarsest bit on, then Gray-code the axes.
    for bit in (1 << b for b in range(BITS - 1, 0, -1)):
        for axis in axes:
            turned = (axis & bit) > 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & (bit - 1)).astype(np.uint8)
            axes[0] ^= np.where(turned, bit - 1, swapped).astype(np.uint8)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(len(vectors), np.uint8)
    for bit in (1 << b for b in range(BITS - 1, 0, -1)):
        flips ^= np.where(axes[-1] & bit, bit - 1, 0).astype(np.uint8)
    axes ^= flips
    planes = [np.packbits((axes >> b & 1).T, axis=1) for b in range(BITS - 1, -1, -1)]
    return [x.tobytes() for x in np.concatenate(planes, axis=1)]


def products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; where one side has fewer dimensions, the
    others count as 0."""
    size = min(anchors.shape[1], vectors.shape[1])
    a, b = anchors[:, :size], vectors[:, :size]
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * size
    if most < 2**53:  # exact in floating point, which is much faster
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if most >= 2**63:
        raise OverflowError("components are too large for exact scores")
    return a.astype(np.int64) @ b.astype(np.int64).T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each anchor can have within the bounds."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    bounds = np.stack([low, high])
    at_up, at_down = products(up, bounds), products(down, bounds)
    return at_up[:, 0] + at_down[:, 1], at_up[:, 1] + at_down[:, 0]


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of each group's ``count`` highest scores, ties by smaller id."""
    order = np.lexsort([ids, -scores, groups])
    ordered = groups[order]
    first = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[rank < count]


@dataclass
class Block:
    """Vectors with their ids and labels, or only what is known of a block unread."""

    low: np.ndarray
    high: np.ndarray
    kinds: np.ndarray
    ids: np.ndarray | None = None
    labels: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def of(cls, row: dict) -> Block:
        found = {k: np.frombuffer(row[k], np.int32 if k == "vectors" else np.int64) for k in ARRAYS[:6] if k in row}
        if "vectors" in found:
            found["vectors"] = found["vectors"].reshape(len(found["ids"]), -1)
        return cls(**found)


@dataclass
class Anchors:
    """A group of anchors with the windows of scores that each looks for, from
    ``least`` to ``most``, one column per window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def reaching(self, block: Block, same_label: bool) -> np.ndarray:
        """The anchors for which the block can hold a row that they look for."""
        lowest, highest = score_bounds(self.vectors, block.low, block.high)
        has = np.isin(self.labels, block.kinds)
        if not same_label:
            has = ~has | (len(block.kinds) > 1)
        within = (highest[:, None] >= self.least) & (lowest[:, None] <= self.most) & (self.least <= self.most)
        return np.flatnonzero(within.any(axis=1) & has)

    def hits(self, block: Block, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows, numbered through all anchors, with scores and ids of the block's
        rows within them."""
        reaching, windows = self.reaching(block, same_label), self.least.shape[1]
        for at in range(0, len(reaching), SLICE):
            own = reaching[at : at + SLICE]
            scores = products(self.vectors[own], block.vectors)
            fits = (self.labels[own, None] == block.labels) == same_label
            fits &= (scores >= self.least[own].min(axis=1)[:, None]) & (scores <= self.most[own].max(axis=1)[:, None])
            fits &= self.ids[own, None] != block.ids
            a, b = np.nonzero(fits)
            found, anchor = scores[a, b], own[a]
            for k in range(windows):
                inside = (found >= self.least[anchor, k]) & (found <= self.most[anchor, k])
                yield anchor[inside] * windows + k, found[inside], block.ids[b[inside]]


def pack(keep: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: int) -> dict:
    """A block as a row.  ``anchors`` are the positions of its anchors, and ``least``
    is a score that the last of their positives reaches within the block alone."""
    block = Block(vectors.min(axis=0), vectors.max(axis=0), np.unique(labels), ids, labels, vectors)
    at = np.flatnonzero(keep)
    least = np.full(len(at), LOWEST)
    own = Anchors(ids[at], labels[at], vectors[at], least[:, None], np.full((len(at), 1), HIGHEST))
    for anchor, scores, other in own.hits(block, True):
        chosen = best(anchor, scores, other, positives)
        lowest = np.full(len(at), HIGHEST)
        np.minimum.at(lowest, anchor[chosen], scores[chosen])
        least = np.where(np.bincount(anchor[chosen], minlength=len(at)) == positives, lowest, least)
    arrays = [ids, labels, vectors, block.low, block.high, block.kinds, at, least]
    kinds = {"vectors": np.int32}
    return {k: np.ascontiguousarray(v, kinds.get(k, np.int64)).tobytes() for k, v in zip(ARRAYS, arrays, strict=True)}


def store_blocks(embeddings: DataFrame, anchor: Column, scale: int, positives: int, path: str) -> DataFrame:
    """Write the blocks, a folder for each part of the curve."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce(anchor, F.lit(False)).alias("anchor")
    )

    def whole(column: pa.Array) -> np.ndarray:
        """The scaled components as a table, with 0 after the end of shorter vectors."""
        lengths = np.array([len(x) for x in column], np.int64)
        table = np.zeros((len(lengths), lengths.max(initial=0)))
        table[np.arange(table.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        table = np.floor(table * scale)
        if np.abs(table).max(initial=0) >= 2**31:
            raise OverflowError("components are too large for exact scores")
        return table.astype(np.int32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole(batch.column(2))
            found = [pa.array([x.tobytes() for x in vectors], pa.binary()), pa.array(curve_keys(vectors), pa.binary())]
            columns = [batch.column(0), batch.column(1), batch.column(3), *found]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "anchor", "vector", "key"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, waiting = TaskContext.get().partitionId(), 0, []

        def packed(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            values = [np.frombuffer(x, np.int32) for x in rows.column("vector").to_pylist()]
            vectors = np.zeros((len(values), max(map(len, values))), np.int32)
            for i, x in enumerate(values):
                vectors[i, : len(x)] = x
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            row = pack(rows.column("anchor").to_numpy(), ids, labels, vectors, positives)
            number += 1
            return pa.RecordBatch.from_pylist([{"part": part, "block": part << 32 | number} | row], schema=schema)

        for batch in batches:
            waiting.append(batch)
            table = pa.Table.from_batches(waiting)
            while len(table) >= BLOCK:
                yield packed(table.slice(0, BLOCK))
                table = table.slice(BLOCK)
            waiting = table.to_batches()
        if waiting:
            yield packed(pa.Table.from_batches(waiting))

    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), *[(c, pa.binary()) for c in ARRAYS]])
    keyed = rows.mapInArrow(place, "vec_id long, label long, anchor boolean, vector binary, key binary")
    # Copies of a vector share a key; their ids part them.
    along = keyed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")
    columns = ", ".join(f"{c} binary" for c in ARRAYS)
    along.mapInArrow(gather, f"part int, block long, {columns}").write.partitionBy("part").parquet(path)
    return embeddings.sparkSession.read.schema(f"block long, {columns}, part int").parquet(path)


def anchor_groups(blocks: DataFrame) -> Iterator[Anchors]:
    """All anchors in groups of at least ``GROUP`` and at most a block more, those
    of a part of the curve together."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, at = Block.of(row), np.frombuffer(row["anchors"], np.int64)
                found = [block.ids[at].tobytes(), block.labels[at].tobytes(), block.vectors[at].tobytes(), row["least"]]
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in found], ["ids", "labels", "vectors", "least"])

    def joined(rows: list[Row]) -> Anchors:
        ids, labels, least = (np.concatenate([np.frombuffer(x[c], np.int64) for x in rows]) for c in ("ids", "labels", "least"))
        tables = [np.frombuffer(x["vectors"], np.int32).reshape(len(x["ids"]) // 8, -1) for x in rows]
        size = max(x.shape[1] for x in tables)
        vectors = np.concatenate([np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in tables])
        return Anchors(ids, labels, vectors, least[:, None], np.full((len(ids), 1), HIGHEST))

    rows = blocks.where(F.length("anchors") > 0).drop("part")
    waiting: list[Row] = []
    for row in rows.mapInArrow(unpack, "ids binary, labels binary, vectors binary, least binary").toLocalIterator():
        waiting.append(row)
        if sum(len(x["ids"]) for x in waiting) >= 8 * GROUP:
            yield joined(waiting)
            waiting = []
    if waiting:
        yield joined(waiting)


def search(blocks: DataFrame, anchors: Anchors, same_label: bool, count: int) -> DataFrame:
    """``window``, ``rank`` from 1, ``id`` and ``score`` of the best ``count`` rows in
    every window of the anchors, read from the blocks that can hold them."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = [len(shared.value.reaching(Block.of(row), same_label)) > 0 for row in batch.to_pylist()]
            yield batch.select(["block", "part"]).filter(pa.array(needed, pa.bool_()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3

        def cut(found: list[tuple]) -> list[np.ndarray]:
            window, scores, ids = map(np.concatenate, zip(*found, strict=True))
            chosen = best(window, scores, ids, count)
            return [window[chosen], scores[chosen], ids[chosen]]

        for batch in batches:
            for row in batch.to_pylist():
                waiting = [kept]
                for found in shared.value.hits(Block.of(row), same_label):
                    waiting.append(found)
                    if sum(len(x[0]) for x in waiting[1:]) > PENDING:
                        waiting = [cut(waiting)]
                kept = cut(waiting)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept], ["window", "score", "id"])

    chosen = broadcast_if_few(blocks.select("block", "part", "low", "high", "kinds").mapInArrow(choose, "block long, part int"))
    parts = [part for (part,) in chosen.select("part").distinct().collect()]
    read = blocks.where(F.col("part").isin(parts)).join(chosen, ["part", "block"], "left_semi")
    found = read.select("ids", "labels", "vectors", "low", "high", "kinds").mapInArrow(score, "window long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: int = 256,
) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    Scores are inner products of vectors whose components are multiplied by
    ``scale`` and rounded down.  ``anchor`` tells which rows are anchors.  Their
    positives are the ``positives`` highest-scoring other rows of their label;
    negatives are rows of other labels that score at least ``least_percent`` and
    at most ``most_percent`` of the positive.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id or label, or a
    vector that is null or has a component that is null, infinite or no number,
    take no part.  Shorter vectors count as ending in zeros.  Rows that repeat an
    id count each, but never for one another.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    root = run_root(spark, "hard_negatives")
    blocks = store_blocks(embeddings, anchor, scale, positives, f"{root}/blocks")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined = spark.createDataFrame([], result)
    mined.write.parquet(f"{root}/negatives")
    for anchors in anchor_groups(blocks):
        found = search(blocks, anchors, True, positives).toArrow()  # a few rows per anchor of the group
        window, rank, ids, scores = (found.column(c).to_numpy() for c in ("window", "rank", "id", "score"))
        least, most = np.ones((len(anchors.ids), positives), np.int64), np.zeros((len(anchors.ids), positives), np.int64)
        least[window, rank - 1] = -(-least_percent * scores // 100)
        most[window, rank - 1] = most_percent * scores // 100
        anchors.least, anchors.most = least, most
        pairs = {"window": window * positives + rank - 1, "anchor_id": anchors.ids[window], "positive_id": ids, "positive_score": scores}
        known = F.broadcast(spark.createDataFrame(pa.table(pairs)))
        best_ones = search(blocks, anchors, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        best_ones.join(known, "window").select(mined.columns).write.mode("append").parquet(f"{root}/negatives")
    return spark.read.schema(result).parquet(f"{root}/negatives")
