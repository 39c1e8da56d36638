"""Pearson's correlation of every pair of features, in one pass over the rows.

Each task keeps the row count, the means and the matrix of centred
cross-products of its rows, and the matrices of all tasks are merged by way of
their means.  Nothing is subtracted that is large compared with the result, as
it would be with plain sums of products.  All numbers are held as multiples of a
power of two near the feature's largest value, so neither huge nor tiny
features overflow or vanish.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STATE = "n double, scale array<double>, mean array<double>, cross array<double>, low array<double>, high array<double>"


class Moments(NamedTuple):
    """Rows, means and centred cross-products (both in units of ``scale``), and bounds."""

    n: float
    scale: np.ndarray
    mean: np.ndarray
    cross: np.ndarray
    low: np.ndarray
    high: np.ndarray


def moments(x: np.ndarray) -> Moments:
    """The moments of a block of rows."""
    low, high = x.min(0), x.max(0)
    scale = np.ldexp(1.0, np.frexp(np.maximum(np.abs(low), np.abs(high)))[1] - 1)
    x = x / scale
    mean = x.mean(0)
    x -= mean
    return Moments(float(len(x)), scale, mean, x.T @ x, low, high)


def merge(a: Moments, b: Moments) -> Moments:
    """The moments of the rows of both."""
    n, scale = a.n + b.n, np.maximum(a.scale, b.scale)
    fa, fb = a.scale / scale, b.scale / scale
    gap = b.mean * fb - a.mean * fa
    cross = a.cross * np.outer(fa, fa) + b.cross * np.outer(fb, fb) + np.outer(gap, gap) * (a.n * b.n / n)
    return Moments(n, scale, a.mean * fa + gap * (b.n / n), cross, np.minimum(a.low, b.low), np.maximum(a.high, b.high))


def _pack(state: Moments) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{k: v if k == "n" else v.ravel() for k, v in state._asdict().items()}])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for row in batch.to_pylist():
            state = Moments(row["n"], *(np.array(row[k]) for k in Moments._fields[1:]))
            yield state._replace(cross=state.cross.reshape(len(state.mean), -1))


def feature_correlations(df: DataFrame, features: str, width: int) -> DataFrame:
    """``feature_a`` < ``feature_b`` from 1 to ``width``, and their ``correlation`` over all rows.

    ``features`` is an array column with at least ``width`` finite numbers in
    every row.  The correlation is null when a feature never changes or there are
    fewer than two rows; all pairs are returned in any case.
    """
    def per_task(batches):
        blocks = (
            moments(b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(b), width)) for b in batches if len(b)
        )
        first = next(blocks, None)
        if first is not None:
            yield _pack(reduce(merge, blocks, first))

    def merged(batches):
        states = _unpack(batches)
        first = next(states, None)
        if first is not None:
            yield _pack(reduce(merge, states, first))

    def pairs(batches):
        for s in _unpack(batches):
            a, b = np.triu_indices(width, 1)
            spread = np.sqrt(np.diag(s.cross))
            with np.errstate(invalid="ignore", divide="ignore"):
                r = np.clip(s.cross[a, b] / spread[a] / spread[b], -1.0, 1.0)
            constant = s.low == s.high
            yield pa.RecordBatch.from_arrays(
                [pa.array(a + 1, pa.int32()), pa.array(b + 1, pa.int32()), pa.array(r, mask=constant[a] | constant[b])],
                ["feature_a", "feature_b", "correlation"],
            )

    tasks = df.select(F.slice(features, 1, width).alias("x")).mapInArrow(per_task, _STATE)
    # Tasks merge their states in two steps, each of them as a stream.
    states = tasks.repartition(F.rand(0)).mapInArrow(merged, _STATE).repartition(1).mapInArrow(merged, _STATE)
    found = states.mapInArrow(pairs, "feature_a int, feature_b int, correlation double")
    a = df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(width - 1))).alias("feature_a"))
    grid = a.select("feature_a", F.explode(F.sequence(F.col("feature_a") + 1, F.lit(width))).alias("feature_b"))
    return grid.join(found, ["feature_a", "feature_b"], "left")
