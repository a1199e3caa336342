"""Balanced, stable placement of rows on shards through a lookup table.

The table has a prime number of slots.  Each shard visits the slots in an order
of its own, and the shards take turns claiming the next free slot of their
order until none is left.  All shards thus hold nearly equally many slots, and
adding or removing a shard moves few of the others' slots.  A row goes to the
shard that owns the slot of its key's hash.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that owns it."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every order visits each slot")
    place, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        place.append(int.from_bytes(digest[:8], "little") % slots)
        step.append(int.from_bytes(digest[8:], "little") % (slots - 1) + 1)
    owner = [-1] * slots
    free = slots
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the column ``shard``, which replaces one of that name.

    Equal keys share a shard; so do all null keys.  The lookup table has one
    small row per slot and is broadcast, so rows are placed without a shuffle.
    """
    taken = {name.lower() for name in rows.columns}
    slot = next(name for n in range(len(taken) + 1) if (name := f"slot_{n}") not in taken)
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = (
        rows.sparkSession.range(1)
        .select(F.posexplode(owners).alias(slot, "owner"))
        .select(slot, F.get(names, F.col("owner").cast("int")).alias("found_shard"))
        .select(slot, F.struct("found_shard").alias(f"{slot}_owner"))
    )
    return (
        rows.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
        .join(F.broadcast(table), slot, "left")
        .withColumn("shard", F.col(f"{slot}_owner.found_shard"))
        .drop(slot, f"{slot}_owner")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard; large shards get several files."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
