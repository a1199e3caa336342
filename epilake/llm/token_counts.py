"""Token counts that follow edits without encoding a document anew.

A text is cut between pre-tokens into leaves of a few hundred characters, and a
segment tree holds the characters and tokens below each node.  An edit encodes
only the leaves it touches, and the neighbour where it moves a boundary, and then
updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.tokens import text_tokenizer

#: Characters in a leaf, before the next place where a text may be cut.
LEAF = 400

#: A place between two pre-tokens: white space after any other character.  The
#: characters \x1c-\x1f are white space to Python alone.
CUT = re.compile(r"(?<=[\S])(?<![\x1c-\x1f])(?=[^\S\x1c-\x1f])")


def leaves(text: str) -> list[str]:
    found, start = [], 0
    while start < len(text):
        cut = CUT.search(text, min(start + LEAF, len(text)))
        end = cut.start() if cut else len(text)
        found.append(text[start:end])
        start = end
    return found


class TokenTree:
    """Segment tree over a text's leaves; ``count`` returns a text's tokens.

    Node 1 is the root, nodes 2n and 2n + 1 are below node n, and the leaves are
    the nodes from ``width`` on.
    """

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        self.encoded = 0
        self._build(leaves(text))

    def _build(self, texts: list[str]) -> None:
        self.texts = texts or [""]
        self.width = 1 << (len(self.texts) - 1).bit_length()
        self.chars = [0] * (2 * self.width)
        self.tokens = [0] * (2 * self.width)
        for i, text in enumerate(self.texts):
            self._encode(i, text)
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _encode(self, leaf: int, text: str) -> None:
        self.texts[leaf] = text
        self.chars[self.width + leaf] = len(text)
        self.tokens[self.width + leaf] = self.count(text) if text else 0
        self.encoded += len(text)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the characters before it there."""
        node = 1
        at = min(max(at, 0), self.chars[1])
        while node < self.width:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return min(node - self.width, len(self.texts) - 1), at

    def replace(self, at: int, removed: int, inserted: str) -> None:
        """Replaces ``removed`` characters from ``at`` on; what lies beyond the end
        of the text is ignored."""
        at = min(max(at, 0), self.chars[1])
        removed = min(max(removed, 0), self.chars[1] - at)
        first, before = self.find(at)
        last, after = self.find(at + removed)
        text = self.texts[first][:before] + inserted + self.texts[last][after:]
        # The ends must still be cuts; else the neighbour is encoded as well.
        while first and not self._is_cut("".join(self.texts[:first][-1:]), text):
            first -= 1
            text = self.texts[first] + text
        while last + 1 < len(self.texts) and not self._is_cut(text, self.texts[last + 1]):
            last += 1
            text += self.texts[last]
        if len(text) > 8 * LEAF:  # a large insertion gets leaves of its own
            known = {x: self.tokens[self.width + i] for i, x in enumerate(self.texts)}
            count = self.count
            self.count = lambda x: known[x] if x in known else count(x)
            spent = self.encoded + len(text)
            self._build([x for x in [*self.texts[:first], *leaves(text), *self.texts[last + 1 :]] if x])
            self.count, self.encoded = count, spent
            return
        self._encode(first, text)
        for leaf in range(first + 1, last + 1):
            self._encode(leaf, "")
        touched = {(self.width + leaf) // 2 for leaf in range(first, last + 1)}
        while touched - {0}:
            for node in touched:
                self._sum(node)
            touched = {node // 2 for node in touched if node > 1}

    @staticmethod
    def _is_cut(left: str, right: str) -> bool:
        return bool(left and right) and CUT.match(left[-1] + right[0], 1) is not None


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of every row before and after its edits.

    ``documents`` has ``doc_id``, ``text`` and ``edits``, an array of structs of
    ``at`` and ``removed`` (characters) and ``inserted`` (text), applied in order.
    The result has ``doc_id``, ``tokens``, ``tokens_after`` and ``chars_encoded``,
    the characters that the edits made it encode again.  Null texts are empty;
    null edits, and nulls in an edit, change nothing.
    """
    edits = F.transform(
        F.coalesce("edits", F.array()),
        lambda x: F.struct(
            F.coalesce(x["at"], F.lit(0)).cast("long").alias("at"),
            F.coalesce(x["removed"], F.lit(0)).cast("long").alias("removed"),
            F.coalesce(x["inserted"], F.lit("")).alias("inserted"),
        ),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1), batch.column(2), strict=True):
                tree = TokenTree(text.as_py() or "", lambda x: len(tokenizer.encode(x)))
                tokens, encoded = tree.total, tree.encoded
                for edit in edits.as_py():
                    tree.replace(edit["at"], edit["removed"], edit["inserted"])
                rows.append((tokens, tree.total, tree.encoded - encoded))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "tokens", "tokens_after", "chars_encoded"])

    return documents.select(F.col("doc_id").cast("long"), "text", edits.alias("edits")).mapInArrow(
        count, "doc_id long, tokens long, tokens_after long, chars_encoded long"
    )
