"""Words of whole texts as hashes, computed with numpy over Arrow string batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Each word becomes a 64-bit hash of its UTF-8 bytes, equal for equal words in every task and run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of a batch of texts, in order; those of text ``i`` are ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def string(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, BLOCK * 2), powers(BASE_INVERSE, BLOCK * 2)


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """Polynomial hash of each word: differences of running sums, taken block by block."""
    out, values = np.empty(len(start), np.uint64), _byte_values(lower)
    up, down = _block_powers()
    i = 0
    while i < len(start):
        a = start[i]
        j = max(i + 1, int(np.searchsorted(end, a + BLOCK, "right")))
        n = int(end[j - 1] - a)
        if n > len(up):  # a single word longer than a block
            up, down = powers(BASE, n), powers(BASE_INVERSE, n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[a:a + n]] * up[:n], out=sums[1:])
        s = start[i:j] - a
        out[i:j] = (sums[end[i:j] - a] - sums[s]) * down[s]
        i = j
    return mix(out)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the n + 1 offsets into them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


#: For each byte, whether it lies between words.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def scan_words(texts: pa.Array, lower: bool = False, between: np.ndarray = WHITE_SPACE) -> Words:
    """Split every whole text into words; ``lower`` makes A-Z equal to a-z in the hashes."""
    data, offsets = text_buffers(texts)
    space = between[data]
    breaks = np.ones(len(data) + 1, bool)  # a word never runs from one text into the next
    breaks[1:] = False
    breaks[offsets] = True
    after_space = np.concatenate([[True], space])
    before_space = np.concatenate([space, [True]])
    start = np.flatnonzero(~space & (after_space | breaks)[:-1])
    end = np.flatnonzero(~space & (before_space | breaks)[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _hashes(data, start, end, lower))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window of ``size`` consecutive words of one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words.hash[i:i + n]
    text = words.text_of
    inside = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(total[inside]), inside
