"""Exact n-gram Jaccard join by vertical partitioning.

The n-grams of all documents have one global order, that of their hashes.  It is
cut into fragments, so that each document's set becomes a row of segments.  Two
sets that are similar enough differ in so few n-grams that several segments are
the same in both.  One of these is among the rarest segments of each set, so only
sets that share such a segment are candidates: passages that many documents quote
do not make candidates of them.  For candidates, the overlap is counted in one
fragment after another and summed per pair.

Exact copies are joined first and count as one set from then on.  Candidates are
gathered in clusters.  Short parities of the sets, of about a bit for each n-gram,
then split the clusters: two parities differ in no more bits than the sets differ
in n-grams, so no link is lost.  Only what is left is compared n-gram by n-gram.
Large clusters are compared block by block, so memory stays bounded however many
near copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, exp, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.components import connected_components, forest
from epilake.llm.joins import broadcast_if_few
from epilake.llm.words import MIX, mixed, text_blocks

#: A block holds about as many documents and n-grams at most.
BLOCK_DOCUMENTS, BLOCK_GRAMS = 1_000, 2_000_000

#: Bytes of parities in a block, and pairs of parities compared at a time.
BLOCK_BYTES, SLICE_PAIRS = 400_000, 2_000_000

#: N-grams whose overlaps are counted at a time.
FRAGMENT = 4_096


def gram_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's position and its distinct hashed word n-grams in global order.

    A text of fewer words than ``size`` has the whole sequence as its only one.
    """
    for first, block in text_blocks(texts):
        words = block.word_hashes()
        grams = block.window_hashes(words, size)
        for i, (a, b) in enumerate(zip(block.word_bounds[:-1].tolist(), block.word_bounds[1:].tolist(), strict=True)):
            if b - a >= size:
                yield first + i, np.unique(grams[a : b - size + 1])
            else:
                yield first + i, mixed(block.window_hashes(words[a:b], b - a)[:1] + MIX[0])


@cache
def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """First set size of each band; linked sets lie in one band or in neighbours."""
    bounds = [1, 2]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] + 1, (bounds[-1] - 1) * 100 // percent + 1))
    return np.array(bounds)


def band_of(size: int, percent: int) -> int:
    return max(0, int(np.searchsorted(size_bands(percent), size, "right")) - 1)


@cache
def fragments(band: int, percent: int) -> tuple[int, int, int]:
    """For sets of a band and the next: the number of fragments, how small a
    segment is weak, and how many weak ones a set may leave out."""
    bounds = size_bands(percent)
    most_differing = int(2 * (bounds[band + 2] - 1) * (100 - percent) // (100 + percent))
    mean = bounds[band] / (most_differing + 1)
    weak = 3 if mean >= 6 else 1
    # As many more fragments stay the same as weak segments are left out.
    share = exp(-mean) * sum(mean**n / factorial(n) for n in range(weak))
    expected = share * (most_differing + 1)
    spare = 1 + ceil(1.5 * expected + 3 * sqrt(expected))
    return most_differing + 1 + spare, weak, spare


def segments(grams: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Hashes of a set's segments, under its own band and the one before, each with
    the number of most frequent ones that it can spare.

    Two linked sets share a segment even if both leave out so many, weak ones
    first.  The hashes of weak segments are odd, those of others even.  Without
    need, weak segments are not returned.
    """
    if not len(grams):
        return []
    own = band_of(len(grams), percent)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams + MIX[1]))])
    found = []
    for band in (own, own - 1) if own else (own,):
        count, weak, spare = fragments(band, percent)
        place = (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        bounds = np.searchsorted(place, np.arange(count + 1, dtype=np.uint64))
        numbers = np.arange(count, dtype=np.uint64) + np.uint64(band << 40)
        keys = mixed((sums[bounds[1:]] - sums[bounds[:-1]]) * MIX[2] + mixed(numbers + MIX[3]))
        strong = np.diff(bounds) >= weak
        keys = keys & ~np.uint64(1) | (~strong).astype(np.uint64)
        most_differing = min(count - 1 - spare, len(grams) * (100 - percent) // percent)
        keys = keys[strong] if strong.sum() > most_differing else keys
        found.append((keys, len(keys) - most_differing - 1))
    return found


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """The hashes of a set's segments under both bands."""
    return np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in segments(grams, percent))])


def segment_lists(found: list[list[tuple[np.ndarray, int]]]) -> pa.Array:
    """The segments of many sets as Arrow lists."""
    flat = [x for one in found for x in one]
    inner = np.cumsum([0, *(len(keys) for keys, _ in flat)]).astype(np.int32)
    keys = np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in flat)]).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(inner), pa.array(keys))
    spare = pa.array([spare for _, spare in flat], pa.int64())
    outer = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(outer), pa.StructArray.from_arrays([spare, lists], ["spare", "keys"]))


def rarest_segments(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` of the segments that make candidates.

    Segments of one set only make none, but they are the rarest: a set that has
    enough of them is linked with no other.
    """
    rows = sets.where("doc_id IS NOT NULL").select("doc_id", F.inline("segments"))
    rows = rows.select("doc_id", "spare", F.explode("keys").alias("key"))
    weak = F.col("key").bitwiseAND(F.lit(1))
    # Sets with the same number to spare under both bands have them taken together,
    # which leaves out no more.
    return (
        rows.withColumn("among", F.count("*").over(Window.partitionBy("key")))
        .where((F.col("among") > 1) | (weak == 1))
        .groupBy("doc_id", "spare")
        .agg(F.sort_array(F.collect_set(F.struct(weak.alias("weak"), "among", "key"))).alias("shared"))
        .where(F.size("shared") > F.col("spare"))
        .select("doc_id", F.explode(F.slice("shared", 1, (F.size("shared") - F.col("spare")).cast("int"))).alias("segment"))
        .select("doc_id", "segment.key")
    )


def parities(grams: np.ndarray, percent: int) -> list[bytes]:
    """For the set's own band and the one before: whether the number of n-grams
    that fall on each bit is odd."""
    found = []
    own = band_of(len(grams), percent)
    for band in (own, own - 1) if own else (own,):
        bits = max(64, 1 << int(size_bands(percent)[band + 2]).bit_length())
        counts = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
        found.append(np.packbits((counts & 1).astype(np.uint8)).tobytes())
    return found


def maybe_linked(sizes: np.ndarray, found: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs, among them all linked ones, from a row of parity bytes
    for each set."""
    signs = np.unpackbits(found, axis=1).astype(np.float32) * 2 - 1
    step = max(1, SLICE_PAIRS // max(1, len(signs)))
    for first in range(0, len(signs), step):
        differing = (signs.shape[1] - signs[first : first + step] @ signs[first:].T) / 2
        most = (sizes[first : first + step, None] + sizes[first:]) * (100 - percent) / (100 + percent)
        a, b = np.nonzero(np.triu(differing <= most + 1e-6, 1))
        yield a + first, b + first


def linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets with at least that similarity.

    N-grams of only one set add to no overlap and are left out.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    use = times[column] > 1
    owner, column = owner[use], shared[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        a, b = np.searchsorted(column, [first, first + FRAGMENT])
        present = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        overlap += present @ present.T
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a in range(len(sets)):  # row by row, as whole tables of pairs take much memory
        both = overlap[a, a + 1 :].astype(np.int64)
        b = np.flatnonzero(100 * both >= percent * (sizes[a] + sizes[a + 1 :] - both)) + a + 1
        found.append((np.full(len(b), a), b))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def jaccard_groups(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents are linked if their sets of lower-cased (A-Z) word n-grams have
    a Jaccard similarity of at least ``percent`` in a hundred.  ``component_id``
    is the smallest ``doc_id`` that links lead to.  Null and wordless texts have
    no n-grams and no links.  Rows that repeat a ``doc_id`` are returned each and
    count as linked.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, band, one, two, keys, bits = [], [], [], [], [], []
            for _, grams in gram_sets(batch.column(1), size):
                count.append(len(grams))
                band.append(band_of(len(grams), percent))
                one.append(int(np.sum(mixed(grams)).view(np.int64)))
                two.append(int(np.sum(mixed(grams + MIX[2])).view(np.int64)))
                bits.append(parities(grams, percent))
                keys.append(segments(grams, percent))
            longs = [pa.array(x, pa.int64()) for x in (count, band, one, two)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *longs, segment_lists(keys), pa.array(bits, pa.list_(pa.binary()))],
                ["doc_id", "n_shingles", "band", "one", "two", "segments", "parities"],
            )

    described = texts.mapInArrow(
        describe,
        "doc_id long, n_shingles long, band long, one long, two long, "
        "segments array<struct<spare:long,keys:array<long>>>, parities array<binary>",
    ).checkpoint()
    same = ["one", "two", "n_shingles"]
    small = described.drop("segments", "parities")
    first = small.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first"))
    classes = small.join(first, same, "left").checkpoint()
    # Later copies are usually few; the segments themselves then stay in place.
    copies = broadcast_if_few(classes.where("doc_id != first").select("doc_id", "one", "two").distinct())
    owners = rarest_segments(described.join(copies, ["doc_id", "one", "two"], "left_anti"))
    before = F.lag("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    clusters = connected_components(owners.select("doc_id", before.alias("before")).where("before IS NOT NULL"))
    split = connected_components(_split(_members(clusters).join(described.drop("segments"), "doc_id"), percent))
    links = connected_components(_verified(texts, _members(split).join(classes, "doc_id"), size, percent))

    roots = links.withColumnRenamed("node", "first")
    return classes.join(roots, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id")
    )


def _members(components: DataFrame) -> DataFrame:
    return components.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")).union(
        components.select("root", "root").distinct()
    )


def _split(members: DataFrame, percent: int) -> DataFrame:
    """Links between documents of a cluster whose parities allow a link."""
    groups = members.select("doc_id", "cluster", "n_shingles", "band", F.posexplode("parities").alias("before", "parity"))
    groups = groups.withColumn("band", F.col("band") - F.col("before"))
    blocks = F.ceil(F.sum(F.length("parity")) / BLOCK_BYTES).cast("int")
    sizes = groups.groupBy("cluster", "band").agg(blocks.alias("blocks"), F.count("*").alias("n")).where("n > 1")

    def compare(group: pa.Table) -> pa.Table:
        ids, counts = group.column("doc_id").to_numpy(), group.column("n_shingles").to_numpy()
        found = np.frombuffer(b"".join(group.column("parity").to_pylist()), np.uint8).reshape(len(ids), -1)
        node, root = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for a, b in maybe_linked(counts, found, percent):
            node, root = forest(np.concatenate([node, ids[a]]), np.concatenate([root, ids[b]]))
        return pa.table({"node": pa.array(node, pa.int64()), "root": pa.array(root, pa.int64())})

    pairs = _block_pairs(groups.join(sizes, ["cluster", "band"]), "n_shingles", "parity")
    return pairs.groupBy("cluster", "band", "a", "b").applyInArrow(compare, "node long, root long")


def _block_pairs(rows: DataFrame, *columns: str) -> DataFrame:
    """Each row once for every pair of blocks, ``a`` and ``b``, that has its own."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        rows.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "cluster", "band", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "doc_id", *columns
        )
    )


def _verified(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join the similar documents of each cluster.

    A document is compared within its own band of sizes and the one before, if
    its cluster has others there.
    """
    bands = F.when(F.col("band") > 0, F.array(F.col("band"), F.col("band") - 1)).otherwise(F.array("band"))
    groups = members.select("doc_id", "cluster", "n_shingles", F.explode(bands).alias("band"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_GRAMS))
    sizes = groups.groupBy("cluster", "band").agg(blocks.cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    targets = (
        groups.join(sizes, ["cluster", "band"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("cluster", "band", "blocks")).alias("targets"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([found.tobytes() for _, found in gram_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), grams], ["doc_id", "targets", "grams"])

    rows = (
        texts.join(targets, "doc_id")
        .select("doc_id", "text", "targets")
        .mapInArrow(cut, "doc_id long, targets array<struct<cluster:long,band:long,blocks:int>>, grams binary")
        .select("doc_id", "grams", F.inline("targets"))
    )
    pairs = _block_pairs(rows, "grams")

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        a, b = linked([np.frombuffer(x.as_py(), np.uint64) for x in group.column("grams")], percent)
        node, root = forest(ids[a], ids[b])
        return pa.table({"node": pa.array(node, pa.int64()), "root": pa.array(root, pa.int64())})

    return pairs.groupBy("cluster", "band", "a", "b").applyInArrow(compare, "node long, root long")
