"""Verdicts on URLs by a sort-merge range join with nested host rules.

A host's labels are reversed (``www.example.net`` becomes ``net.example.www.``),
so a host and all its subdomains form one interval of sorted keys, and the
intervals of two rules either nest or lie apart.  URLs and rules are sorted
together and split into ranges; a sweep over each range keeps a stack of the
rules whose interval is open.  Rules opened in an earlier range reach the later
ones through a summary of one stack per range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in
    lower-case ASCII; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class OpenRules:
    """The stack of rules whose host interval holds the current key.

    An entry has a host key and that host's rules by path.
    """

    def __init__(self, entries: Iterable[tuple[str, dict[str, tuple[str, str]]]] = ()):
        self.entries = [(key, dict(paths)) for key, paths in entries]

    def move_to(self, key: str) -> None:
        while self.entries and not key.startswith(self.entries[-1][0]):
            self.entries.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.entries or self.entries[-1][0] != key:
            self.entries.append((key, {}))
        paths = self.entries[-1][1]
        if path not in paths or verdict == "block":
            paths[path] = (rule, verdict)

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = (None, None)
        for _, paths in reversed(self.entries):
            for size in sorted({len(p) for p in paths if len(p) <= len(path)}, reverse=True):
                if found := paths.get(path[:size]):
                    if best[0] is None or len(found[0]) > len(best[0]):
                        best = found
                    break
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has the text columns ``rule`` (host and path, like
    ``example.net/en/``) and ``verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's path.  The longest rule
    that fits decides; between equally long ones, the one of the longer host;
    of two verdicts for one rule, ``block``.  Without a fitting rule, ``rule``
    is null and ``default`` decides.  Rows with a null ``rule`` or ``verdict``
    are no rules.  Columns of ``pages`` named like a result column are replaced;
    all other columns and repeated rows stay.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    url = F.col("url")
    rows = pages.select(
        host_key(url_host(url)).alias("key"),
        F.lit(1).alias("kind"),
        F.xxhash64(url, F.monotonically_increasing_id()).alias("tie"),
        url_path(url).alias("path"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("verdict"),
        F.struct(*kept, url_host(url).alias("host"), url_path(url).alias("path")).alias("row"),
    )
    starts = (
        rules.select("rule", "verdict")
        .na.drop()
        .select(
            host_key(F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)).alias("key"),
            F.lit(0).alias("kind"),
            F.lit(0).cast("long").alias("tie"),
            F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1).alias("path"),
            "rule",
            "verdict",
            F.lit(None).cast(rows.schema["row"].dataType).alias("row"),
        )
    )
    # Both passes below must see the same ranges, also after an executor is lost.
    ranges = (
        rows.union(starts)
        .repartitionByRange("key", "kind", "tie")
        .sortWithinPartitions("key", "kind", "tie")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )

    def last_stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, number, first, last = OpenRules(), None, "", ""
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key")
            if number is None:
                number, first = batch.column("range")[0].as_py(), keys[0].as_py()
            last = keys[-1].as_py()
            starting = batch.filter(pa.compute.equal(batch.column("kind"), 0))
            for x in starting.select(["key", "path", "rule", "verdict"]).to_pylist():
                opened.add(*x.values())
            opened.move_to(last)
        if number is not None:
            flat = [(k, p, *found) for k, paths in opened.entries for p, found in paths.items()]
            columns = [[number], [first], [last], [[list(x) for x in flat]]]
            kinds = [pa.int32(), pa.string(), pa.string(), pa.list_(pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["range", "first", "last", "open"]
            )

    summary = (
        ranges.select("range", "key", "kind", "path", "rule", "verdict")
        .mapInArrow(last_stack, "range int, first string, last string, open array<array<string>>")
        .collect()
    )
    inherited: dict[int, list] = {}
    opened = OpenRules()
    for part in sorted(summary, key=lambda x: x.range):
        opened.move_to(part.first)
        inherited[part.range] = [(key, dict(paths)) for key, paths in opened.entries]
        opened.move_to(part.last)
        for start in part.open:
            opened.add(*start)

    result = ranges.schema["row"].dataType.simpleString()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if stack is None:
                stack = OpenRules(inherited[batch.column("range")[0].as_py()])
            found = []
            columns = (batch.column(c).to_pylist() for c in ("key", "kind", "path", "rule", "verdict"))
            for key, kind, path, rule, verdict in zip(*columns, strict=True):
                if kind:
                    stack.move_to(key)
                    found.append(stack.longest(path))
                else:
                    stack.add(key, path, rule, verdict)
            urls = batch.filter(pa.compute.equal(batch.column("kind"), 1))
            yield pa.RecordBatch.from_arrays(
                [urls.column("row"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string())],
                ["row", "rule", "verdict"],
            )

    return ranges.mapInArrow(sweep, f"row {result}, rule string, verdict string").select(
        "row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
