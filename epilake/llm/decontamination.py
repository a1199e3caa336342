"""Benchmark passages in documents, also with changed numbers, names and units.

Numbers, capitalised words and units become typed placeholders, so a question
keeps its template when its parameters change.  Windows of template words are
joined by hash; where they meet, the passage is laid beside the document word by
word, and each old value must stand for one new value throughout.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.joins import broadcast_if_few

#: Units of measure, time and money that are no common words.
UNITS = (
    "kg km cm mm ml mg lb lbs oz ft mph kmh hz khz mhz ghz kb mb gb tb kw kwh usd eur gbp "
    "gram grams kilogram kilograms litre litres liter liters metre metres meter meters kilometre kilometres "
    "kilometer kilometers mile miles inch inches pound pounds ounce ounces gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()

NUMBER, NAME, UNIT = "0", "1", "2"

#: Template words in a window.  A run of so many words in common is always found.
WINDOW = 6

#: Share of a passage's words that must be found in a document.
LEAST_COVERAGE = 0.6

#: Unchanged words in a row that are a leak whatever their share of the passage.
#: Shorter runs also stand in other questions of the same template.
VERBATIM = 14


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not anew in every step of
    a function over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII; separators inside a
    number do not split it."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[0-9])[.,](?=[0-9])", "")
    return F.filter(F.split(joined, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda x: x != "")


def template(found: Column) -> Column:
    """The words in lower case, with placeholders for numbers, names and units."""

    def typed(word: Column) -> Column:
        lower = F.lower(word)
        return (
            F.when((word >= "0") & (word < ":"), NUMBER)
            .when(lower.isin(UNITS), UNIT)
            .when((word >= "A") & (word < "["), NAME)
            .otherwise(lower)
        )

    return F.transform(found, typed)


def plain(found: Column) -> Column:
    """The words in lower case, each marked as no placeholder."""
    return F.transform(found, lambda word: F.concat(F.lit("="), F.lower(word)))


def is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _windows(found: Column) -> Column:
    """Position and hash of every window of words."""

    def cut(found: Column) -> Column:
        starts = F.when(F.size(found) >= WINDOW, F.sequence(F.lit(0), F.size(found) - WINDOW))
        return F.transform(
            starts,
            lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(found, at + 1, WINDOW)).alias("window")),
        )

    return once(found, cut)


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it holds.

    An item is held if ``least_coverage`` of its words are there, with values
    replaced consistently, or if 14 of its words stand there in a row unchanged.
    ``coverage`` is the share of the item's words found, in order, in the
    document; ``changed`` counts the numbers, names and units whose value
    differs.  Where six words in a row
    are mostly numbers, names and units, only the same words are looked for, and
    passages of fewer than six words not at all: they can't be told from chance.  Rows with a
    null id or text yield nothing; repeated rows yield one result.
    """
    items = (
        benchmark.where("item_id IS NOT NULL")
        .select("item_id", words(F.col("text")).alias("item_words"))
        .dropDuplicates()
        .withColumn("item_template", template(F.col("item_words")))
    )
    literal = F.size(F.filter(F.slice("item_template", F.col("hit.at") + 1, WINDOW), lambda x: ~is_slot(x)))
    # Windows that are mostly placeholders would fit by chance; there the words must be the same.
    at = items.withColumn("hit", F.explode(_windows(F.col("item_template")))).withColumn("typed", 2 * literal >= WINDOW)
    same = F.xxhash64(F.slice(plain(F.col("item_words")), F.col("hit.at") + 1, WINDOW))
    keys = broadcast_if_few(
        at.select(
            "item_id", F.col("hit.at").alias("item_at"), F.when(F.col("typed"), F.col("hit.window")).otherwise(same).alias("window"), "typed"
        )
    )
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    looked_up = [_windows(template(words(F.col("text"))))]
    if keys.where("NOT typed").take(1):
        looked_up.append(_windows(plain(words(F.col("text")))))
    candidates = (
        texts.select("doc_id", F.explode(F.array(*looked_up)).alias("hits"))
        .select("doc_id", F.inline("hits"))
        .join(keys, "window")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count("*").alias("windows"))
        .drop("windows")
    )
    # All shifts at which an item meets a document, so that inserted or missing
    # words only interrupt a passage.
    aligned = broadcast_if_few(candidates.groupBy("doc_id", "item_id").agg(F.sort_array(F.collect_set("shift")).alias("shifts")))
    beside = texts.join(aligned, "doc_id").join(items, "item_id")

    def pairs(found: Column) -> Column:
        """What meets each of the item's words in the document."""
        places = F.sequence(F.lit(0), F.size("item_words") - 1)

        def meets(at: Column, shift: Column) -> Column:
            return F.coalesce(F.get(found["template"], at + shift) == F.get("item_template", at), F.lit(False))

        def fit(shift: Column) -> Column:
            """How many words the shift explains; unchanged ones count twice."""

            def unchanged(at: Column) -> Column:
                return F.coalesce(F.get(found["words"], at + shift) == F.get("item_words", at), F.lit(False))

            return F.size(F.filter(places, lambda at: meets(at, shift))) + F.size(F.filter(places, unchanged))

        def pair(at: Column, ranked: Column) -> Column:
            shift = F.get(F.filter(ranked, lambda s: meets(at, s["shift"])), F.lit(0))["shift"]
            return F.struct(
                shift.isNotNull().alias("met"),
                is_slot(F.get("item_template", at)).alias("slot"),
                F.get("item_words", at).alias("old"),
                F.get(found["words"], at + shift).alias("new"),
            )

        # Of several shifts that explain a word, the one that explains most others holds.
        best_first = F.array_sort(F.transform("shifts", lambda s: F.struct((-fit(s)).alias("fit"), s.alias("shift"))))
        return F.struct(
            once(best_first, lambda ranked: F.transform(places, lambda at: pair(at, ranked))).alias("pair"),
            F.exists("shifts", lambda shift: verbatim(found["words"], shift)).alias("verbatim"),
        )

    def verbatim(found: Column, shift: Column) -> Column:
        """Whether a long enough run of the item stands unchanged at the shift."""

        def same(at: Column) -> Column:
            there = F.greatest(at + shift, F.lit(0))
            first = F.coalesce(F.get(found, there) == F.get("item_words", at), F.lit(False))
            return first & (F.slice(found, there + 1, VERBATIM) == F.slice("item_words", at + 1, VERBATIM))

        starts = F.when(F.size("item_words") >= VERBATIM, F.sequence(F.lit(0), F.size("item_words") - VERBATIM))
        return F.coalesce(F.exists(starts, same), F.lit(False))

    laid = once(
        words(F.col("text")),
        lambda found: once(F.struct(found.alias("words"), template(found).alias("template")), pairs),
    )

    def distinct(pairs: Column, *fields: str) -> Column:
        return F.size(F.array_distinct(F.transform(pairs, lambda x: F.struct(*[x[f] for f in fields]))))

    slots = F.filter("pair", lambda x: x["met"] & x["slot"])
    return (
        beside.select("doc_id", "item_id", "item_words", F.inline(F.array(laid)))
        .select(
            "doc_id",
            "item_id",
            (F.size(F.filter("pair", lambda x: x["met"])) / F.size("item_words")).alias("coverage"),
            F.size(F.filter(slots, lambda x: x["old"] != x["new"])).alias("changed"),
            (distinct(slots, "old", "new") == distinct(slots, "old")).alias("consistent"),
            "verbatim",
        )
        .where(F.col("verbatim") | F.col("consistent") & (F.col("coverage") >= least_coverage))
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.min("changed").alias("changed"))
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
