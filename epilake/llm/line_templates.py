"""Removal of lines that recur across documents, by a tree of line templates.

Each line is led to a leaf by its number of words and its first words.  There, the
words that most documents have at the same position make up the line's template;
other words and all numbers are variable fields.  Words are ranked within their
line, so a field stays a field however often its values recur in a large corpus.
Lines of one template that recurs in enough documents are dropped, except in the
first document.

Everything runs as DataFrame expressions.  Lines are counted before they are
shuffled, and only their hashes travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.joins import broadcast_if_few

#: Leading words that choose the leaf.  Words are what single spaces part.
DEPTH = 3

#: Documents from which on a template recurs.
LEAST_DOCUMENTS = 10

#: Words from which on a line does not recur by chance: two documents are enough.
LONG_WORDS = 50

#: Share of a line's words that its template fixes.
LEAST_FIXED = 0.75

#: Shorter lines recur by chance and are left alone.
LEAST_WORDS = 3


def masked_lines(text: Column) -> Column:
    """The text's lines, trimmed, with one 0 for every run of digits."""
    lines = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "[0-9]+", "0"), "\n")
    return F.transform(lines, lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")))


def recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Hashes of the masked lines of recurring templates, each with the smallest
    ``doc_id`` among the template's documents."""
    lines = documents.select("doc_id", F.explode(F.array_distinct(masked_lines(F.col("text")))).alias("line")).where(
        F.col("line").contains(" ")
    )
    start = F.split(F.col("line"), " ", DEPTH + 1)
    size = F.length("line") - F.length(F.replace(F.col("line"), F.lit(" "), F.lit(""))) + 1
    counted = (
        lines.withColumn("size", size)
        .where(F.col("size") >= LEAST_WORDS)
        .groupBy(
            F.xxhash64("line").alias("hash"), F.xxhash64("size", F.slice(start, 1, DEPTH)).alias("leaf"), "size"
        )
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
        .checkpoint()
    )
    often = F.col("documents") >= least_documents
    long = (F.col("size") >= LONG_WORDS) & (F.col("documents") > 1)
    same = counted.where(often | long).select("hash", "first")

    # Different lines can only share a template where their leaf has enough of them.
    busy = (
        counted.where(F.col("size") > DEPTH)
        .groupBy("leaf")
        .agg(F.sum("documents").alias("documents"), F.count("*").alias("lines"))
        .where(often & (F.col("lines") > 1))
        .select("leaf")
    )
    mixed = broadcast_if_few(counted.where(F.col("size") > DEPTH).join(busy, "leaf", "left_semi"))
    # Each line is read from its first document only, however many have it.
    words = (
        lines.select("doc_id", F.xxhash64("line").alias("line_hash"), "line")
        .join(mixed, (F.col("line_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("hash", "leaf", "size", "documents", "first")
        .agg(F.min("line").alias("line"))
        .select("hash", "leaf", "size", "documents", "first", F.posexplode(F.split("line", " ")).alias("at", "word"))
    )
    shared = words.groupBy("leaf", "at", "word").agg(F.sum("documents").alias("among")).where(F.col("among") >= least_documents)
    least = F.ceil(LEAST_FIXED * F.col("size")).cast("int")
    templates = (
        words.join(shared, ["leaf", "at", "word"])
        .groupBy("hash", "leaf", "size", "documents", "first")
        .agg(F.sort_array(F.collect_list(F.struct("among", "at", "word")), asc=False).alias("shared"))
        .where(F.size("shared") >= least)
        .withColumn("among", F.get("shared", least - 1)["among"])
        .withColumn("template", F.xxhash64(F.filter("shared", lambda x: x["among"] >= F.col("among"))))
    )
    general = (
        templates.groupBy("leaf", "template")
        .agg(F.sum("documents").alias("among"), F.min("first").alias("least"))
        .where(F.col("among") >= least_documents)
    )
    return same.union(templates.join(general, ["leaf", "template"]).select("hash", "least"))


def drop_recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``documents`` without the lines whose template recurs across documents.

    Lines of 50 words or more that differ in numbers at most recur from two
    documents on, others and templates with fields from ``least_documents`` on.
    The document with the smallest ``doc_id`` keeps a recurring line.  Lines of
    fewer than three words stay, and so do all lines of rows with a null
    ``doc_id``.  Null texts stay null; a text may become empty.  Other columns,
    repeated rows and the order of lines stay as they are; ``lines_dropped``
    counts the lines removed and replaces a column of that name.
    """
    recurring = recurring_lines(documents, least_documents)
    hits = (
        documents.where("doc_id IS NOT NULL")
        .select("doc_id", F.explode(F.array_distinct(masked_lines(F.col("text")))).alias("line"))
        .select(F.col("doc_id").alias("hit_id"), F.xxhash64("line").alias("hash"))
        .distinct()
        .join(recurring, "hash")
        .where("hit_id > first")
        .groupBy("hit_id")
        .agg(F.collect_set("hash").alias("hit_hashes"))
    )
    kept = F.filter(
        F.arrays_zip(F.split("text", "\n").alias("raw"), masked_lines(F.col("text")).alias("masked")),
        lambda x: ~F.array_contains(F.col("hit_hashes"), F.xxhash64(x["masked"])),
    )
    left = F.when(F.col("hit_hashes").isNotNull() & F.col("text").isNotNull(), kept)
    documents = documents.drop("lines_dropped")
    joined = F.array_join(F.transform("left_lines", lambda x: x["raw"]), "\n")
    # The other columns travel as one, so that none can clash with a helper.
    return (
        documents.select("doc_id", "text", F.struct("*").alias("row"))
        .join(hits, F.col("doc_id") == F.col("hit_id"), "left")
        .withColumn("left_lines", left)
        .withColumn("new_text", F.when(F.col("left_lines").isNull(), F.col("text")).otherwise(joined))
        .select(
            *[F.col("new_text").alias(c) if c.lower() == "text" else F.col(f"row.`{c}`") for c in documents.columns],
            F.coalesce(
                F.size(F.split("text", "\n")) - F.when(F.col("left_lines").isNotNull(), F.size("left_lines")), F.lit(0)
            ).alias("lines_dropped"),
        )
    )
