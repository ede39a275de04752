"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A text is UTF-8; A-Z count as a-z. Texts are taken in blocks of about
``BLOCK_BYTES``, so memory follows the longest single text, not the batch. The
hash of a word is a polynomial in its bytes modulo 2**64 with a scrambled value
per byte, read off a running sum over the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_SHINGLE_FACTOR = np.uint64(0xD1B54A32D192ED03)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = scramble(_LOWER.astype(np.uint64) + np.uint64(1))

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Every ASCII byte that is no letter; for words without their punctuation.
NO_LETTER = np.ones(256, bool)
NO_LETTER[128:] = NO_LETTER[65:91] = NO_LETTER[97:123] = False

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the factor and of its inverse; kept while of block size."""
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    made = []
    for factor in (_FACTOR, _INVERSE):
        x = np.full(max(n, 2 * BLOCK_BYTES), factor)
        x[0] = 1
        made.append(np.multiply.accumulate(x))
    if n <= 2 * BLOCK_BYTES:
        _powers[:] = made
    return made[0][:n], made[1][:n]


class Block(NamedTuple):
    """Consecutive texts: words of text ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    #: UTF-8 bytes of the block, and where each word starts and ends in them.
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Where each text starts in ``data``; one more entry for the end.
    offsets: np.ndarray
    #: Running sum of the hash terms.
    total: np.ndarray

    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        """For each word, its text's place in the block."""
        return np.repeat(np.arange(self.texts()), np.diff(self.bounds))

    def prefixes(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word (of all, if it has fewer)."""
        return _hashed(self.total, self.starts, np.minimum(self.ends, self.starts + length))


def _hashed(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return scramble((total[ends] - total[starts]) * _powers_to(len(total))[1][starts])


def text_blocks(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[Block]:
    """Blocks of the words of ``texts``; null counts as empty.

    ``separators`` marks the bytes between words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        at = offsets[first:last + 1]
        yield _block(first, data[at[0]:at[-1]], at - at[0], separators)
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Block:
    n = len(data)
    gap = np.ones(n + 2, bool)
    gap[1:-1] = separators[data]
    full = np.flatnonzero(np.diff(offsets))  # texts that hold any byte
    before, after = gap[:-2].copy(), gap[2:].copy()
    before[offsets[full]] = True
    after[offsets[full + 1] - 1] = True
    inside = ~gap[1:-1]
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[data] * _powers_to(n + 1)[0][:n], out=total[1:])
    return Block(first, _hashed(total, starts, ends), np.searchsorted(starts, offsets), data, starts, ends,
                 offsets, total)


def shingles(block: Block, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles, and each text's bounds in them.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = len(block.hashes)
    count = np.diff(block.bounds)
    left = np.repeat(block.bounds[1:], count) - np.arange(words)
    made = np.zeros(words, np.uint64)
    for k in range(width):
        made *= _SHINGLE_FACTOR
        made[:words - k] += np.where(left[:words - k] > k, block.hashes[k:], np.uint64(0))
    starts = np.zeros(words, bool)
    starts[block.bounds[:-1][count > 0]] = True
    keep = (left >= width) | starts
    return scramble(made[keep]), np.concatenate([[0], np.cumsum(keep)])[block.bounds]
