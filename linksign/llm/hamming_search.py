"""Exact nearest neighbours among binary codes by multi-index hashing.

A code is cut into segments of 16 bits, each with its own table from segment
value to rows.  A query looks up its own segments, then those one bit away,
two bits away and so on, one segment at a time, and verifies each row it meets
on the full code.  Once segments 0..j were searched to radius r and the others
to r - 1, every row not met yet is at least (j + 1)(r + 1) + (s - j - 1) r bits
away; the search ends when the k-th verified distance is below that.

Rows and queries are dealt into blocks of bounded size and every block of
queries meets every block of rows, so no task holds more than one of each.

A row is never its own neighbour (nor any row with its id).  Ties go to the
smaller id.  Rows without an id or a code are left out; a table with fewer
than ``k`` other rows gives as many neighbours as there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536
BLOCK_QUERIES = 8_192

_MASKS = [
    np.array([sum(1 << b for b in flips) for flips in combinations(range(16), r)], np.int64) for r in range(17)
]


def sign_code(vector: Column | str, dimensions: int = 64) -> Column:
    """One bit per dimension, set where the value is positive; null for vectors of another length.

    ``dimensions`` must be a multiple of 64.
    """
    def apply(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
        good = sizes == dimensions
        flat = vectors.filter(pa.array(good)).flatten().fill_null(0.0).to_numpy(zero_copy_only=False)
        packed = iter(np.packbits(flat.reshape(-1, dimensions) > 0, axis=1))
        return pa.array([next(packed).tobytes() if ok else None for ok in good], pa.binary())

    return F.arrow_udf(apply, "binary")(F.col(vector).cast("array<double>") if isinstance(vector, str) else vector)


class SegmentIndex:
    """Segment tables over one block of codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.codes = ids[order], codes[order]
        segments = self.codes.view(np.uint16)
        self.rows = [np.argsort(s, kind="stable") for s in segments.T]
        self.bounds = [np.searchsorted(s[rows], np.arange(65_537)) for s, rows in zip(segments.T, self.rows)]

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows, nearest first."""
        met = np.zeros(len(self.ids), bool)
        met[np.searchsorted(self.ids, query_id) : np.searchsorted(self.ids, query_id, "right")] = True
        segments, count = query.view(np.uint16).astype(np.int64), len(self.rows)
        found, distances = [], []
        at_distance = np.zeros(16 * count + 1, np.int64)
        for radius, masks in enumerate(_MASKS):
            for j in range(count):
                values = segments[j] ^ masks
                begins, ends = self.bounds[j][values], self.bounds[j][values + 1]
                sizes = ends - begins
                places = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                rows = self.rows[j][places]
                rows = rows[~met[rows]]
                met[rows] = True
                apart = np.bitwise_count(self.codes[rows] ^ query).sum(axis=1, dtype=np.int64)
                found.append(rows)
                distances.append(apart)
                at_distance += np.bincount(apart, minlength=len(at_distance))
                unseen = (j + 1) * (radius + 1) + (count - j - 1) * radius
                if at_distance[:unseen].sum() >= k:
                    return self._closest(found, distances, k)
        return self._closest(found, distances, k)

    def _closest(self, found, distances, k):
        rows, apart = np.concatenate(found), np.concatenate(distances)
        best = np.lexsort((rows, apart))[:k]
        return self.ids[rows[best]], apart[best]


def _codes(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(table.num_rows, -1)


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of every query; both have ``id`` (long) and ``code`` (binary).

    Returns ``query_id``, ``rank`` from 1, ``neighbour_id`` and ``distance`` in bits.
    """
    rows, queries = (df.select("id", "code").dropna() for df in (rows, queries))
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id", "code"), F.lit(blocks)).cast("long").alias(own)
        return df.select("*", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "neighbour_id": [], "distance": []}
        if table.num_rows and asked.num_rows:
            index = SegmentIndex(table["id"].to_numpy(), _codes(table))
            for query_id, code in zip(asked["id"].to_pylist(), _codes(asked)):
                ids, apart = index.nearest(query_id, code, k)
                out["query_id"].append(np.full(len(ids), query_id))
                out["neighbour_id"].append(ids)
                out["distance"].append(apart)
        none = np.zeros(0, np.int64)
        return pa.table({name: np.concatenate([none, *parts]) for name, parts in out.items()})

    per_block = (
        dealt(rows, "rows", row_blocks, "queries", query_blocks).groupBy("rows", "queries")
        .cogroup(dealt(queries.dropDuplicates(["id"]), "queries", query_blocks, "rows", row_blocks).groupBy("rows", "queries"))
        .applyInArrow(search, "query_id long, neighbour_id long, distance long")
    )
    nearest_first = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    ranked = per_block.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "neighbour_id", "distance")
