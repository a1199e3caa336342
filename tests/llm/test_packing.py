"""Packing: exact round trip of the ids, power-of-two pieces, odd texts."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epilake.llm.packing import binary_lengths, pack_documents
from epilake.llm.tokens import text_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
EXACT = Tokenizer.from_file(PATH)

ODD = ["", None, " ", "a  b\n\n c", "it's IT'S", "é" * 3000, " " * 30_000 + "x", "<|endoftext|> x", "one two " * 3000, "a\x1c \x85b"]


@given(st.integers(0, 10_000), st.integers(0, 11))
def test_lengths_are_powers_of_two_that_sum_up(total, bits):
    lengths = binary_lengths(total, 1 << bits)
    assert sum(lengths) == total
    assert all(n & (n - 1) == 0 and n <= 1 << bits for n in lengths)
    assert lengths == sorted(lengths, reverse=True)


@settings(deadline=None)
@given(st.text())
def test_ids_equal_those_of_the_tokenizer(text):
    assert text_tokenizer(PATH).encode(text) == EXACT.encode(text, add_special_tokens=False).ids


def test_pieces_rebuild_every_document(spark):
    rows = [(n, text, "clash") for n, text in enumerate(ODD)] + [(0, "", "clash")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    pieces = pack_documents(documents, PATH).collect()
    for n, text in enumerate(ODD[1:], 1):
        own = sorted((p for p in pieces if p.doc_id == n), key=lambda p: p.start)
        ids = EXACT.encode(text or "", add_special_tokens=False).ids + [0]
        joined = b"".join(p.token_ids for p in own)
        assert [int.from_bytes(joined[i : i + 4], "little") for i in range(0, len(joined), 4)] == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert sum(p.doc_id == 0 for p in pieces) == 2
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length == 1 << p.bucket and p.length <= 1024 and p.offset == 0 for p in pieces)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
