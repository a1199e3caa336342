"""Token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

#: How byte-level BPE splits a text before merging, as published with its ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space overflow the stack of the fast encoder.
LONG_SPACE = re.compile(r"\s{20000}")

_loaded: dict[str, TextTokenizer] = {}


class TextTokenizer:
    """The ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``path`` is a byte-level BPE tokenizer file.  Beside it lies the same
    vocabulary as ranks, with the ending ``.tiktoken``, which encodes several
    times faster; texts that it can't take go to the tokenizer itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        self.special = [x.content for x in self.exact.get_added_tokens_decoder().values()]
        lines = Path(path).with_suffix(".tiktoken").read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(x in text for x in self.special) or len(text) > 20_000 and LONG_SPACE.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode_bytes(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return array("I", self.encode(text)).tobytes()


def text_tokenizer(path: str) -> TextTokenizer:
    """The process's tokenizer for ``path``, loaded once."""
    if path not in _loaded:
        _loaded[path] = TextTokenizer(path)
    return _loaded[path]


def text_groups(rows: Iterable[tuple[int | None, str | None]], most_chars: int = 2_000_000) -> Iterator[list]:
    """Consecutive ids and texts in groups of about ``most_chars``, a longer text
    in one of its own; null counts as empty."""
    group: list[tuple[int | None, str]] = []
    size = 0
    for key, text in rows:
        text = text or ""
        if group and size + len(text) > most_chars:
            yield group
            group, size = [], 0
        group.append((key, text))
        size += len(text)
    if group:
        yield group
