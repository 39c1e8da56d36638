"""Suffix order of a text by two-stage sorting.

A suffix is *rising* when it sorts before the suffix that starts one byte
later.  Only rising suffixes are compared with each other; the others follow
from one pass over the buckets of first bytes, because a falling suffix sorts
by its first byte and then by the suffix after it, which is already placed.
The end of the text counts as a byte above all others.
"""

from __future__ import annotations

import numpy as np


def rising(text: np.ndarray) -> np.ndarray:
    """True where a suffix sorts before its successor; the last one counts as rising."""
    step = np.sign(np.diff(text.astype(np.int16), append=np.int16(256)))
    change = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    return step[np.minimum.accumulate(change[::-1])[::-1]] > 0


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions where ``wanted`` is true, in the order of their first ``depth`` bytes."""
    up = rising(text)
    n = len(text)
    # A falling suffix is placed by its successors up to the next rising one.
    need = wanted.copy()
    ahead = np.where(up, np.arange(n), n - 1)
    ahead = np.minimum.accumulate(ahead[::-1])[::-1]
    last = np.flatnonzero(wanted & ~up & ~np.append(wanted[1:], False))
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, last, 1)
    np.add.at(cover, ahead[last] + 1, -1)
    need |= np.cumsum(cover[:-1]) > 0

    raw = text.tobytes() + b"\xff"
    direct = np.array(sorted(np.flatnonzero(need & up).tolist(), key=lambda p: raw[p : p + depth]), np.int64)
    falling = need & ~up
    by_byte = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        waves = waiting[byte]
        k = 0
        while k < len(waves):  # runs of one byte place each other, one step at a time
            before = waves[k] - 1
            before = before[(before >= 0) & falling[before] & (text[before] == byte)]
            if len(before):
                waves.append(before)
            k += 1
        placed = np.concatenate([*waves, by_byte[byte]]) if waves else by_byte[byte]
        if not len(placed):
            continue
        order.append(placed)
        before = placed - 1
        before = before[(before >= 0) & falling[before]]
        first = text[before]
        for later in np.unique(first[first > byte]):
            waiting[later].append(before[first == later])
    order = np.concatenate(order) if order else direct
    return order[wanted[order]]


def common_prefix_reaches(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each neighbouring pair in ``order``, whether the first ``length`` bytes agree."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view(np.uint64).ravel()
    same = np.arange(len(order) - 1) if len(order) else np.zeros(0, np.int64)
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    out = np.zeros(max(0, len(order) - 1), bool)
    out[same] = True
    return out
