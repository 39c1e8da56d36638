"""Text columns as numpy byte blocks, with vectorised word and n-gram hashing.

Arrow hands a task its texts as one byte buffer with offsets.  The helpers
here cut such a column into blocks of bounded size and hash words without a
Python loop over them.  Hashes depend on nothing but the bytes, so every task
on every machine computes the same ones.

Words are runs of bytes other than the ASCII white space ``\\x20`` and
``\\x09``-``\\x0d``; a null text counts as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
_SPAN_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
MULTIPLIERS = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Rows ``start``..``stop`` of a column: their bytes and ``stop - start + 1`` offsets."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of rows of about ``max_bytes``; a longer text stands alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, index, values = column.buffers()
    offsets = np.frombuffer(index, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(n, max(stop, start + 1))
        own = offsets[start : stop + 1]
        yield Block(start, stop, data[own[0] : own[-1]], own - own[0])
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    known = _powers[kind]
    if len(known) < n:
        factors = np.full(max(n, _SPAN_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        known = _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and per text the index of its first word (with a final total)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1]
    after = np.concatenate((solid[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``lower`` folds A-Z to a-z first.

    Spans must be sorted.  Works through about a megabyte at a time, so
    memory beyond the result does not grow with the text.
    """
    table = _LOWER if lower else _BYTE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SPAN_BYTES, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(table[data[lo:hi]] * _power("up", hi - lo), out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = mix((sums[e] - sums[s]) * _power("down", hi - lo + 1)[s] + (e - s).astype(np.uint64))
        i = j
    return out


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and the index of each window's first word.

    ``first`` holds each text's first word; windows never cross texts.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words[:n] * MULTIPLIERS[0]
    for k in range(1, size):
        h += words[k : k + n] * MULTIPLIERS[k]
    inside = np.ones(len(words), bool)
    for k in range(1, size):
        ends = first[1:] - k
        inside[ends[(ends >= first[:-1])]] = False
    at = np.flatnonzero(inside[:n])
    return mix(h[at]), at


def text_of(first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Index of the text that each of the sorted word positions ``at`` belongs to."""
    return np.searchsorted(first, at, "right") - 1


def text_function(compute: Callable[[Block], list], returns: str):
    """A column function from a text to a struct, computed block by block.

    ``compute`` gives one array (numpy or Arrow) per field of ``returns``, a
    DDL list such as ``"n long, kept boolean"``.  Marked non-deterministic so
    that Spark evaluates it once, however often its fields are used.
    """
    names = [field.split()[0] for field in re.split(r",(?![^<]*>)", returns)]

    def apply(column: pa.Array) -> pa.Array:
        parts = [compute(block) for block in text_blocks(column)] or [compute(EMPTY)]
        arrays = [pa.chunked_array([pa.array(x) for x in field]).combine_chunks() for field in zip(*parts)]
        return pa.StructArray.from_arrays(arrays, names=names)

    return F.arrow_udf(apply, returns).asNondeterministic()


EMPTY = Block(0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one per word or byte) over each text; ``first`` has the bounds of the texts."""
    sums = np.concatenate((np.zeros(1, values.dtype if values.dtype != bool else np.int64), np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]
