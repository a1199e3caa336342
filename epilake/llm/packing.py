"""Training sequences by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of two:
as many full-length pieces as fit, then the binary digits of the rest, largest
first.  Every piece is a sequence of its own, so no sequence mixes documents
and none needs padding.  Sequences of equal length share a ``bucket``, from
which a trainer draws batches of one shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.tokens import text_groups, text_tokenizer

PIECES = "doc_id long, start long, length long, doc_tokens long, bucket int, token_ids binary"


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two up to ``longest``, in falling order, that sum to ``total``."""
    lengths = [longest] * (total // longest)
    rest = total % longest
    return lengths + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    documents: DataFrame, tokenizer_path: str, longest: int = 1024, end_id: int = 0
) -> DataFrame:
    """One row per piece of every document.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit
    integers; ``start`` counts the document's ids before the piece.  Each
    document ends with ``end_id``; a null or empty text is that id alone.
    ``longest`` must be a power of two.  Repeated rows are packed each for
    itself.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(tokenizer_path)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), (x.as_py() for x in batch.column(1)), strict=True)
            for group in text_groups(rows):
                columns: list[list] = [[], [], [], [], [], []]
                for doc_id, text in group:
                    encoded = tokenizer.encode_bytes(text) + end
                    total, start = len(encoded) // 4, 0
                    for length in binary_lengths(total, longest):
                        piece = encoded[4 * start : 4 * (start + length)]
                        row = (doc_id, start, length, total, length.bit_length() - 1, piece)
                        for column, value in zip(columns, row, strict=True):
                            column.append(value)
                        start += length
                kinds = [pa.int64()] * 4 + [pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "start", "length", "doc_tokens", "bucket", "token_ids"],
                )

    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(pieces, PIECES)
        .select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
