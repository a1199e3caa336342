"""Balance and stability of the lookup table, and placement of odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from epilake.llm.sharding import assign_shards, slot_owners

SHARDS = [f"shard-{n}" for n in range(10)]


def test_slots_are_balanced_and_mostly_stay():
    before = [SHARDS[n] for n in slot_owners(SHARDS)]
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    fewer = SHARDS[:4] + SHARDS[5:]
    after = [fewer[n] for n in slot_owners(fewer)]
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != SHARDS[4])
    assert moved < 0.1 * len(before)


@pytest.mark.parametrize(("shards", "slots"), [([], 7), (["a", "a"], 7), (["a", "b"], 8), (list("abcd"), 3)])
def test_impossible_tables(shards, slots):
    with pytest.raises(ValueError, match="must be"):
        slot_owners(shards, slots)


def test_rows_stay_whole(spark):
    rows = [(n % 500, "old", n) for n in range(2_000)] + [(None, None, None)] * 3
    table = spark.createDataFrame(rows, "doc_id long, Shard string, slot_0 long")
    found = assign_shards(table, F.col("doc_id"), SHARDS).select("doc_id", "slot_0", "shard").collect()
    assert sorted(x.slot_0 for x in found if x.slot_0 is not None) == list(range(2_000))
    assert len(found) == len(rows)
    assert len({(x.doc_id, x.shard) for x in found}) == 501
    assert {x.shard for x in found} == set(SHARDS)
    assert assign_shards(table.where("false"), F.col("doc_id"), SHARDS).count() == 0
