"""Quality classifier: hashed word n-grams, logistic regression, FTRL-proximal training.

A text becomes a sparse vector of hashed n-gram shares.  The n-grams are
taken over its tokens (runs of letters and digits, and runs of punctuation)
and over the shapes of its tokens (lower case, capitalised, all capitals,
digits, punctuation, same as the token before), because layout says much
about quality.  Scoring is one sparse dot product per text.

Training reads a bounded sample of labelled rows, ``sample_rows``, dealt over
``SHARDS`` tasks; each follows the regularised leader over its share and the
weights are averaged.  Null and empty texts have no n-grams and get the score
of the bias alone.  Only the text is an input.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksign.llm.blocks import MULTIPLIERS, SPACE, Block, mix, span_hashes, text_blocks, text_function

BUCKETS = 1 << 18
SAMPLE_ROWS = 16_000
SHARDS = 8
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 0.1, 1e-4, 1e-4
SCALE = 10.0

_KIND = np.ones(256, np.uint8)  # 0 space, 1 punctuation, 2 letters and digits
_KIND[SPACE] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[128:] = 2
_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams, and the bounds of each text's part."""
    data, offsets = block.data, block.offsets
    texts = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(texts + 1, np.int64)
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    full = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][full], cuts[1:][full]
    first = np.searchsorted(starts, offsets)
    n = len(starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(texts + 1, np.int64)
    tokens = span_hashes(data, starts, ends, lower=True)
    upper = np.concatenate(([0], np.cumsum(_UPPER[data])))
    upper = upper[ends] - upper[starts]
    shape = np.where(kind[starts] == 1, 1, np.where(_DIGIT[data[starts]] > 0, 2, 3)).astype(np.uint64)
    shape[(upper > 0)] = 4
    shape[(upper > 1) & (2 * upper > ends - starts)] = 5
    again = np.zeros(n, bool)
    again[1:] = tokens[1:] == tokens[:-1]
    again[2:] |= tokens[2:] == tokens[:-2]
    shape += again * np.uint64(8)
    nxt = np.concatenate((tokens[1:], tokens[:1]))
    shapes = shape * np.uint64(16) + np.concatenate((shape[1:], shape[:1])) + np.uint64(1 << 20)
    grams = np.stack((tokens, mix(tokens * MULTIPLIERS[1] + nxt), mix(shape + np.uint64(1)), mix(shapes)), 1)
    last = first[1:][first[1:] > first[:-1]] - 1
    grams[last, 1] = grams[last, 0]  # the last token of a text has no successor
    grams[last, 3] = grams[last, 2]
    return (grams.ravel() & np.uint64(BUCKETS - 1)).astype(np.int64), first * 4


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def _follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int) -> np.ndarray:
    """FTRL-proximal over sparse rows of (buckets, values, label); the bias is the last weight."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0.0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            i, x, label = rows[k]
            w = weights(i)
            g = (_logistic(w @ x) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(np.arange(BUCKETS + 1))


def fit_quality_model(
    labelled: DataFrame, text: str = "text", label: str = "label", epochs: int = EPOCHS
) -> QualityModel:
    """Fit on rows of text and 0/1 label; rows without a label are left out.

    The caller bounds the rows; see :func:`labelled_sample`.  Without any
    rows the model scores every text 0.5.
    """

    def shard(batches):
        rows = []
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for block in text_blocks(batch.column(0)):
                grams, first = ngrams(block)
                for k, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
                    buckets, counts = np.unique(grams[lo:hi], return_counts=True)
                    values = counts * (SCALE / max(1, hi - lo))
                    rows.append((np.append(buckets, BUCKETS), np.append(values, 1.0), labels[block.start + k]))
        if rows:
            yield pa.RecordBatch.from_pydict({"w": [_follow_leader(rows, epochs).astype(np.float32).tobytes()], "n": [len(rows)]})

    rows = labelled.select(F.col(text).cast("string"), F.col(label).cast("int")).where(F.col(label).isNotNull())
    fitted = rows.repartition(SHARDS).mapInArrow(shard, "w binary, n long").collect()
    if not fitted:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    total = np.average([np.frombuffer(row["w"], np.float32) for row in fitted], axis=0, weights=[row["n"] for row in fitted])
    return QualityModel(total[:-1].astype(np.float32), float(total[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts with labels for at most ``sample_rows`` labelled rows, chosen by a hash of their key."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key), F.col(label).alias("label"))
        .orderBy(F.xxhash64(key), key)
        .limit(sample_rows)
    )
    return docs.select(key, text).join(F.broadcast(chosen), key).select(text, "label")


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Struct with ``score``, the probability of label 1."""
    weights, bias = model

    def compute(block: Block) -> list:
        grams, first = ngrams(block)
        sums = np.concatenate(([0.0], np.cumsum(weights[grams], dtype=np.float64)))
        shares = (sums[first[1:]] - sums[first[:-1]]) * SCALE / np.maximum(1, np.diff(first))
        return [_logistic(shares + bias)]

    return text_function(compute, "score double")(text)
