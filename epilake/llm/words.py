"""Words of many texts at once, as arrays of positions and hashes.

A word is a run of characters other than the ASCII space and the control
characters tab to carriage return.  Texts are taken as UTF-8 bytes straight from
Arrow, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Odd multipliers for mixing 64-bit values; any odd constants would do.
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX[0]
    values = (values ^ (values >> np.uint64(29))) * MIX[1]
    return values ^ (values >> np.uint64(32))


@cache
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * MIX[2])


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15 & ~7 | 3
    inverse = pow(base, -1, 1 << 64)
    found = []
    for factor in (base, inverse):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


class TextBlock:
    """Some texts as one array of bytes; a null text counts as empty.

    ``bounds[i]`` to ``bounds[i + 1]`` are the bytes of text ``i``.  ``starts``
    and ``ends`` are the words' bounds, and ``word_bounds`` tells which words a
    text has.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        inside = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.empty(len(data), bool)
        before[:1] = False
        before[1:] = inside[:-1]
        self.inside = inside
        begins = inside & (edge[:-1] | ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        self.word_bounds = np.searchsorted(self.starts, bounds)
        self.n_words = np.diff(self.word_bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def word_hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        data = LOWER[self.data] if lower else self.data
        size = max(1 << 16, 1 << int(len(data)).bit_length())
        powers, inverses = _powers(size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * powers[: len(data)], out=sums[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * inverses[self.starts])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sums of per-byte or per-word values over each text."""
        sums = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64))
        np.cumsum(values, out=sums[1:])
        return np.diff(sums[self.bounds if len(values) == len(self.data) else self.word_bounds])

    def window_hashes(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on; the last ones of a
        text run into the next text and are for the caller to leave out."""
        found = np.zeros(len(hashes), np.uint64)
        for at in range(size):
            found[: max(0, len(hashes) - at)] += hashes[at:]
            found = mixed(found + MIX[3])
        return found


def text_blocks(texts: pa.Array, most_bytes: int = 1_000_000) -> Iterator[tuple[int, TextBlock]]:
    """Consecutive texts in blocks of about ``most_bytes``, with the position of
    each block's first text.  A longer text is a block of its own."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
        yield first, TextBlock(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words from each start up to its end, the same wherever these
    words stand."""
    powers, inverses = _powers(max(1 << 16, 1 << len(hashes).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mixed(hashes) * powers[: len(hashes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64) * MIX[1])
