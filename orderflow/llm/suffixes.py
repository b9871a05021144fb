"""Repeated substrings from a Burrows-Wheeler transform.

Starting from the empty string, the interval of suffixes that start with a string
is extended backwards by one byte at a time, all strings of one length before the
next. The right end of each interval met for the first time is a place where
neighbouring suffixes agree in just that many bytes. After ``length`` steps the
places not yet met are those where neighbours agree in ``length`` bytes or more;
longer common prefixes are never worked out.
"""

from __future__ import annotations

import numpy as np

# Ends each string; occurs in no UTF-8 text.
END = b"\xff"


def sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all rotations, in order of their first ``depth`` bytes or more."""
    size, width = len(text), 8
    around = np.concatenate([text, np.resize(text, 8)]).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | around[i : i + size]
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        changes = np.cumsum(np.diff(ordered, prepend=ordered[0]) != 0)
        if width >= depth or changes[-1] == size - 1:
            return order
        rank = np.empty(size, np.uint64)
        rank[order] = changes
        keys = (rank << np.uint64(32)) | np.roll(rank, -width)
        width *= 2


def common_prefix_cuts(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each sorted suffix differs from the one before within ``length`` bytes."""
    size = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    moved = np.empty(size, np.int64)  # where the suffix one byte longer stands
    moved[by_byte] = np.arange(size)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    later, earlier = np.full(size, size), np.full(size, -1)
    later[by_byte[:-1][same]] = by_byte[1:][same]
    earlier[by_byte[1:][same]] = by_byte[:-1][same]

    cut = np.zeros(size + 1, bool)
    cut[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        widths = high - low
        ends = np.cumsum(widths)
        inside = np.arange(ends[-1]) + np.repeat(low - ends + widths, widths)
        # The first and last suffix that a byte precedes bound the new interval.
        first = moved[inside[earlier[inside] < np.repeat(low, widths)]]
        last = moved[inside[later[inside] >= np.repeat(high, widths)]]
        low, high = np.sort(first), np.sort(last) + 1
        new = ~cut[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        cut[high] = True
    return cut[:size]


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """Per string: where a substring of ``length`` bytes starts that also starts
    elsewhere in these strings."""
    text = np.frombuffer(END.join([*strings, b""]), np.uint8)
    order = sorted_rotations(text, length)
    cut = common_prefix_cuts(text, order, length)
    group = np.cumsum(cut) - 1
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.bincount(group)[group] > 1
    out, start = [], 0
    for s in strings:
        out.append(np.flatnonzero(repeated[start : start + max(0, len(s) - length + 1)]))
        start += len(s) + 1
    return out
