"""Leak search on questions and documents that the tests make up."""

import random

from epilake.llm.decontamination import drop_leaks, find_leaks

ITEM = "Alice has 5 apples and buys 12 more apples at the market for Alice before the 5 friends arrive in 3 hours."
OTHER = "the quick brown fox jumps over the lazy dog while seven tired wizards quietly watch from the old tower"

DOCUMENTS = {
    1: f"Some words before it. {ITEM} And some words after it.",
    2: ITEM.replace("Alice", "Carol").replace("5", "7").replace("12", "1,300").replace("hours", "days").lower().replace("carol", "Carol"),
    3: ITEM.replace("for Alice", "for Bob"),  # one name for two: another question
    4: "alice reads a book about apples and markets and friends who arrive late in the evening after many hours",
    5: f"It says that {OTHER.replace('while', 'and while')}.",
    6: OTHER[:45],
    7: "",
    8: None,
    9: " ".join(["word"] * 40_000) + " " + OTHER.upper().lower(),
}


def tables(spark):
    rows = [(n, text, "x") for n, text in DOCUMENTS.items()] + [(1, DOCUMENTS[1], "x"), (None, ITEM, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(1, ITEM), (2, OTHER), (2, OTHER), (3, None), (None, ITEM), (4, "")], "item_id long, text string"
    )
    return documents, benchmark


def test_finds_changed_and_interrupted_passages(spark):
    documents, benchmark = tables(spark)
    found = {(r.doc_id, r.item_id): r for r in find_leaks(documents.drop("item_id"), benchmark).collect()}
    assert sorted(found) == [(1, 1), (2, 1), (5, 2), (9, 2)]
    assert found[1, 1].coverage == 1 and found[1, 1].changed == 0
    assert found[2, 1].coverage == 1 and found[2, 1].changed == 6
    assert found[5, 2].coverage == 1


def test_finds_unchanged_parts_of_long_passages(spark):
    item = " ".join(f"{a}{b}" for a in "klmnp" for b in ("ab", "eb", "ib", "ob", "ub", "ad", "ed", "id"))
    words = item.split()
    texts = {1: words[:20], 2: ["so", *words[20:34], "Then"], 3: words[:13], 4: [*words[:7], "or", *words[7:14]]}
    documents = spark.createDataFrame([(n, " ".join(x)) for n, x in texts.items()], "doc_id long, text string")
    found = find_leaks(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.coverage) for r in found) == [(1, 0.5), (2, 0.35)]


def test_finds_short_passages_at_every_place(spark):
    item = "which river flows through seven towns"
    documents = spark.createDataFrame([(n, "so " * n + item) for n in range(8)], "doc_id long, text string")
    found = find_leaks(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(8))


def test_unchanged_passages_with_repeated_words_and_names(spark):
    items = {
        1: "roll 1 then roll 2 then roll 1 then roll 2 now",
        2: "In Paris London Rome Berlin and Madrid Alice met Bob",
        3: "Ann met Tom on day 3 and Tom met Ann on day 5 and Ann met Joe on day 7",
    }
    documents = spark.createDataFrame([(n, f"So {text} and so on") for n, text in items.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.changed) for r in find_leaks(documents, benchmark).collect()}
    assert found == {(n, n): (1.0, 0) for n in items}


def test_every_copy_of_any_window_of_words_is_found(spark):
    """Items of mixed words, names and numbers, copied whole into other texts."""
    draw = random.Random(2)
    words = "apple river walks 3 17 Oslo Ann km seven under bridge Tom".split()
    items = {n: " ".join(draw.choices(words, k=draw.randrange(6, 30))) for n in range(40)}
    texts = {n: " ".join([*draw.choices("so it goes on".split(), k=n % 7), text, "end"]) for n, text in items.items()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_leaks(documents, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    held = {(d, i) for d, text in texts.items() for i, item in items.items() if f" {item} " in f" {text} "}
    assert held <= {(r.doc_id, r.item_id) for r in found if r.coverage == 1 and r.changed == 0}


def test_documents_without_leaks_stay_as_they_are(spark):
    documents, benchmark = tables(spark)
    kept = drop_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "6", "7", "8", "None"]


def test_empty_tables(spark):
    documents, benchmark = tables(spark)
    assert find_leaks(documents.limit(0), benchmark).count() == 0
    assert drop_leaks(documents, benchmark.limit(0)).count() == documents.count()
