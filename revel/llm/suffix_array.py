"""Suffix arrays by two-stage sorting, and the repeats that they show."""

from __future__ import annotations

import numpy as np


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly.  The rest
    follows from scanning the buckets of first bytes in ascending order: each
    suffix that is already placed puts the one before it, if that is the
    larger, at the end of its own bucket.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix compares with its successor as at the next change of byte.
    change = np.flatnonzero(data[1:] != data[:-1])
    following = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, bool)
    inner = following < len(change)
    at = change[following[inner]]
    smaller[inner] = data[at] < data[at + 1]

    direct = np.flatnonzero(smaller)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    keys = np.ascontiguousarray(windows[direct]).view(f"S{depth}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[data[-1]].append(np.array([n - 1]))  # larger than the empty suffix
    placed = []

    def induce(front: np.ndarray, byte: int) -> np.ndarray:
        before = front[front > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        for value, part in zip(np.unique(first), np.split(before, np.flatnonzero(np.diff(first)) + 1)):
            if value != byte:
                buckets[value].append(part)
        return before[first == byte]

    for byte in range(256):
        if buckets[byte]:
            front = np.concatenate(buckets[byte])
            while len(front):
                placed.append(front)
                front = induce(front, byte)
        front = direct[bounds[byte]:bounds[byte + 1]]
        if len(front):
            placed.append(front)
            induce(front, byte)
    return np.concatenate(placed)


def equal_neighbours(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each sorted suffix, whether its common prefix with the one before
    is at least ``length`` bytes."""
    equal = np.zeros(len(order), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    for start in range(1, len(order), 1 << 16):
        stop = min(start + (1 << 16), len(order))
        equal[start:stop] = (windows[order[start:stop]] == windows[order[start - 1:stop - 1]]).all(axis=1)
    return equal
