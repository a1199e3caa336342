"""Edited counts against counting the edited text anew."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from epilake.llm.token_counts import TokenTree, count_tokens
from epilake.llm.tokens import text_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = st.sampled_from(["word ", " ", "\n", "don't", "12", "é", "...", "\x1c", "\t\t", "a longer piece of text, "])
TEXTS = st.lists(PIECES, max_size=120).map("".join)


def count(text):
    return len(text_tokenizer(PATH).encode(text))


@settings(deadline=None, max_examples=150)
@given(TEXTS, st.lists(st.tuples(st.integers(-5, 2500), st.integers(-1, 900), TEXTS), max_size=5))
def test_tree_equals_counting_anew(text, edits):
    tree = TokenTree(text, count)
    assert tree.total == count(text)
    for at, removed, inserted in edits:
        tree.replace(at, removed, inserted)
        at = min(max(at, 0), len(text))
        text = text[:at] + inserted + text[at + max(removed, 0) :]
        assert "".join(tree.texts) == text
        assert (tree.total, tree.chars[1]) == (count(text), len(text))


def test_encodes_little_of_a_long_text():
    tree = TokenTree("some words of a long text " * 20_000, count)
    before = tree.encoded
    tree.replace(260_000, 4, "other")
    assert tree.encoded - before < 2_000


def test_table_with_nulls(spark):
    rows = [(1, "one two three", [(4, 3, "2"), (None, None, None)]), (2, None, [(0, 0, "new text")]), (3, "a b", None), (None, "", [])]
    table = spark.createDataFrame(
        rows, "doc_id long, text string, edits array<struct<at:long,removed:long,inserted:string>>"
    )
    found = {r.doc_id: (r.tokens, r.tokens_after) for r in count_tokens(table, PATH).collect()}
    assert found == {1: (3, count("one 2 three")), 2: (0, 2), 3: (2, 2), None: (0, 0)}
    assert count_tokens(table.limit(0), PATH).count() == 0
