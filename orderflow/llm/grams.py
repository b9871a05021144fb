"""Hashes of windows over a sequence, and choosing a few of them to compare.

Works on whole arrays: the hash of a window is built by doubling, from the
hashes of its two halves.
"""

from __future__ import annotations

import numpy as np

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows from their hashes."""
    mixed = left * _M1
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _M2
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of the window of ``length`` units starting at each position."""
    if len(units) < length:
        return np.array([], np.uint64)
    return extended(units * _M3, 1, length)


def extended(hashes: np.ndarray, width: int, length: int) -> np.ndarray:
    """Hashes of windows of ``length`` from those of ``width``."""
    while width < length:
        step = min(width, length - width)
        hashes = paired(hashes[: len(hashes) - step], hashes[step:])
        width += step
    return hashes


def least_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of its least one.

    Equal runs pick the same place, wherever they stand: the leftmost of equal
    hashes. At most 2^24 hashes at once.
    """
    keys = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[: len(keys) - step], keys[step:])
        span += step
    return (keys & np.uint64(0xFFFFFF)).astype(np.int64)
