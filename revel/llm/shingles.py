"""Hashes of word shingles, computed for a whole column of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words stand between these characters.
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text to hash at once; the work needs some fifty times as many.
SLICE_BYTES = 1 << 18
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so they have inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and base ** -i modulo 2 ** 64, for i below 2 ** bits."""
    out = []
    for b in base, pow(base, -1, 1 << 64):
        row = np.full(1 << bits, b, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row, dtype=np.uint64))
    return out[0], out[1]


def range_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[begin:end]`` for each pair, wherever it stands."""
    up, down = _powers(base, max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of every text, in order.

    A-Z count as a-z.  A text with fewer words has one shingle, its whole
    sequence of words; one without words, or null, has none.  Returns the
    hashes and the offsets at which each text's begin.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[limits[0]:limits[-1]]
    limits = limits - limits[0]
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    visible = np.ones(256, bool)
    visible[list(SEPARATORS)] = False
    inside = visible[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[limits] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    begin = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    words = range_hashes(lower[data].astype(np.uint64) + np.uint64(1), begin, end, BYTE_BASE)

    first = np.searchsorted(begin, limits)
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], counts)
    return range_hashes(words, at, at + np.repeat(np.minimum(n_words, size), counts), WORD_BASE), offsets
