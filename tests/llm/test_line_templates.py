"""Line deduplication on texts that the tests make up."""

import pytest

from epilake.llm.line_templates import drop_recurring_lines

NAMES = "ash birch cedar elm fir hazel larch maple oak pine rowan willow".split()


def test_drops_templates_but_keeps_the_first_and_all_other_lines(spark):
    rows = [
        (
            n,
            f"own line {name} {name[1:]} {name[2:]}\nAll rights reserved.\nPage {n} of 12 in this book\n"
            f"Posted under the topic {name} by the editors of this page\nYes.\n\n{name} {name[::-1]} {name * 2} ends",
            "x",
        )
        for n, name in enumerate(NAMES)
    ]
    rows += [(50, None, "x"), (51, "", "x"), (52, "only here\r\n  Page 9 of 12 in this book ", "x"), (None, "All rights reserved.", "x")]
    table = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, hash string")
    found = drop_recurring_lines(table).collect()
    texts = {r.doc_id: r.text for r in found}
    assert len(found) == len(rows) + 1 and found[0].__fields__ == ["doc_id", "text", "hash", "lines_dropped"]
    assert texts[0] == rows[0][1]
    for n, name in list(enumerate(NAMES))[1:]:
        assert texts[n] == f"own line {name} {name[1:]} {name[2:]}\nYes.\n\n{name} {name[::-1]} {name * 2} ends"
    assert texts[50] is None and texts[51] == "" and texts[52] == "only here\r" and texts[None] == "All rights reserved."
    assert {r.doc_id: r.lines_dropped for r in found}[3] == 3


@pytest.mark.parametrize("size", [100, 1_000, 20_000])
def test_field_values_may_recur(spark, size):
    rows = [
        (n, f"This page was last edited by user{'x' * (n * 7 % 60)} from town{'y' * (n * 11 // 60 % 60)} for the site")
        for n in range(size)
    ]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_dropped = 0")
    assert [r.doc_id for r in found.collect()] == [0]


def test_lines_of_few_documents_stay(spark):
    rows = [(n, f"a line that a few documents share\nand {name} here alone") for n, name in enumerate(NAMES[:9])]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in found.collect()} == set(rows)


def test_long_lines_recur_from_two_documents_on(spark):
    passage = " ".join(f"{a} {b}" for a in NAMES[:5] for b in NAMES[5:10])
    rows = [(1, f"one\n{passage}"), (2, f"two\n{passage}"), (3, passage.rpartition(" ")[0]), (4, passage.rpartition(" ")[0])]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in found.collect()} == {rows[0], (2, "two"), *rows[2:]}


def test_long_text_and_empty_table(spark):
    table = spark.createDataFrame([(1, "word " * 100_000 + "\n" * 1000)], "doc_id long, text string")
    assert drop_recurring_lines(table).first().text == table.first().text
    assert drop_recurring_lines(table.limit(0)).count() == 0
