"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte n-grams (one to three bytes,
of its lower-cased letters and the spaces between words), scaled to length
one.  Each language has several centroids, found by spherical k-means, so
that different kinds of text in one language need not share one.  A text gets
the language of the centroid with the highest cosine; it is *far* when even
that cosine is below the model's reach, taken from the training texts.

Texts without a letter, empty and null ones get the language ``und``, score 0
and are far.  Ties go to the language that sorts first.  Document frequencies
cover all training rows; the centroids are fitted on a bounded sample of
``per_language`` rows of each language.  Only the text is an input.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksign.llm.blocks import Block, per_text, text_blocks, text_function

BUCKETS = 1 << 13
PER_LANGUAGE = 1_000
CENTROIDS = 4
ROUNDS = 6
UNKNOWN = "und"

#: Letters are a-z and every character beyond ASCII that is not white space or punctuation.
_PLAIN = np.zeros(256, np.uint8)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    reach: float


def _buckets(data: np.ndarray) -> np.ndarray:
    """Hash buckets of the one- to three-byte n-grams of one text."""
    plain = _PLAIN[data]
    keep = plain > 0
    keep[1:] |= keep[:-1]  # one separator after each word
    a = plain[keep].astype(np.uint32)
    pairs = a[:-1] << np.uint32(8) | a[1:]
    triples = pairs[:-1] << np.uint32(8) | a[2:]
    grams = np.concatenate((a, pairs + np.uint32(1 << 25), triples + np.uint32(1 << 26)))
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - 13)


def _counts(block: Block) -> np.ndarray:
    """One row of n-gram counts per text."""
    out = np.zeros((len(block.offsets) - 1, BUCKETS), np.float32)
    for k, (lo, hi) in enumerate(zip(block.offsets, block.offsets[1:])):
        out[k] = np.bincount(_buckets(block.data[lo:hi]), minlength=BUCKETS)
    return out


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _has_ascii_letter(block: Block) -> np.ndarray:
    letters = (_PLAIN[block.data] > 0) & (block.data < 128)
    return per_text(letters, block.offsets) > 0


def _rows(block: Block, size: int = 256):
    """Parts of a block of at most ``size`` texts, to bound the dense count matrix."""
    for lo in range(0, len(block.offsets) - 1, size):
        own = block.offsets[lo : lo + size + 1]
        yield Block(lo, lo + len(own) - 1, block.data[own[0] : own[-1]], own - own[0])


def _spherical_kmeans(x: np.ndarray, k: int) -> np.ndarray:
    chosen = [0]
    nearest = x @ x[0]
    for _ in range(1, min(k, len(x))):  # farthest-first start
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    centres = x[chosen]
    for _ in range(ROUNDS):
        own = np.argmax(x @ centres.T, axis=1)
        sums = np.stack([x[own == j].sum(0) for j in range(len(centres))])
        centres = sums[np.linalg.norm(sums, axis=1) > 0]
        centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    return centres


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang",
    per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS,
) -> LanguageModel:
    """Fit on every row that has a language and a text.

    One pass counts in how many texts each n-gram occurs; a second clusters
    about ``per_language`` rows of each language.  A table without such rows
    gives a model that answers ``und`` for every text.
    """
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("lang")).dropna()

    def frequencies(batches):
        seen, total = np.zeros(BUCKETS, np.int64), {}
        for batch in batches:
            for name in batch.column(1).to_pylist():
                total[name] = total.get(name, 0) + 1
            for block in text_blocks(batch.column(0)):
                for lo, hi in zip(block.offsets, block.offsets[1:]):
                    seen += np.bincount(_buckets(block.data[lo:hi]), minlength=BUCKETS) > 0
        if total:
            yield pa.RecordBatch.from_pydict({"lang": list(total), "n": list(total.values()), "seen": [None] * len(total)}, schema=_SEEN)
            yield pa.RecordBatch.from_pydict({"lang": [None], "n": [0], "seen": [seen.tolist()]}, schema=_SEEN)

    found = rows.mapInArrow(frequencies, "lang string, n long, seen array<long>")
    by_bucket = found.where("seen is not null").select(F.posexplode("seen").alias("bucket", "n"))
    found = found.where("seen is null").select("lang", F.lit(-1).alias("bucket"), "n").unionByName(
        by_bucket.select(F.lit(None).cast("string").alias("lang"), "bucket", "n"))
    seen, total = np.zeros(BUCKETS), {}
    for name, bucket, n in found.groupBy("lang", "bucket").agg(F.sum("n")).collect():
        if bucket < 0:
            total[name] = n
        else:
            seen[bucket] = n
    if not total:
        return LanguageModel([], np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.int64), 1.0)
    idf = np.log((1 + sum(total.values())) / (1 + seen)).astype(np.float32) + np.float32(0.01)

    def cluster(table: pa.Table) -> pa.Table:
        x = np.concatenate([_vectors(_counts(part), idf) for block in text_blocks(table["text"]) for part in _rows(block)])
        x = x[np.linalg.norm(x, axis=1) > 0]
        if not len(x):
            return pa.table({"lang": [], "centres": [], "reach": []}, schema=_CENTRES)
        centres = _spherical_kmeans(x, centroids)
        reach = float(np.quantile((x @ centres.T).max(1), 0.01))
        return pa.table({"lang": table["lang"][:1], "centres": [centres.astype(np.float32).tobytes()], "reach": [reach]}, schema=_CENTRES)

    share = {name: min(1.0, per_language / n) for name, n in total.items()}
    fitted = rows.sampleBy("lang", share, seed=11).groupBy("lang").applyInArrow(cluster, "lang string, centres binary, reach double")
    fitted = sorted(fitted.collect(), key=lambda row: row["lang"])
    blocks = [np.frombuffer(row["centres"], np.float32).reshape(-1, BUCKETS) for row in fitted]
    owner = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    reach = min((row["reach"] for row in fitted), default=1.0) / 2
    return LanguageModel([row["lang"] for row in fitted], idf, np.concatenate(blocks or [np.zeros((0, BUCKETS), np.float32)]), owner, reach)


_SEEN = pa.schema([("lang", pa.string()), ("n", pa.int64()), ("seen", pa.list_(pa.int64()))])
_CENTRES = pa.schema([("lang", pa.string()), ("centres", pa.binary()), ("reach", pa.float64())])


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang``, its cosine ``score`` (0 to 1) and ``far``, true beyond the model's reach."""
    names = np.array([*model.languages, UNKNOWN], object)

    def compute(block: Block) -> list:
        best, score = [], []
        for part in _rows(block):
            x = _vectors(_counts(part), model.idf)
            cosines = x @ model.centroids.T if len(model.centroids) else np.zeros((len(x), 1), np.float32)
            top = np.argmax(cosines, axis=1)
            empty = ~x.any(axis=1)
            for k in np.flatnonzero(~empty & ~_has_ascii_letter(part)):
                own = part.data[part.offsets[k] : part.offsets[k + 1]].tobytes().decode("utf-8", "replace")
                empty[k] = not any(map(str.isalpha, own))
            best.append(np.where(empty | (not len(model.owner)), len(names) - 1, model.owner[top] if len(model.owner) else 0))
            score.append(np.where(empty, 0.0, np.clip(cosines[np.arange(len(x)), top], 0, 1)))
        best = np.concatenate(best or [np.zeros(0, np.int64)]).astype(np.int64)
        score = np.concatenate(score or [np.zeros(0)]).astype(np.float64)
        return [pa.array(names[best], pa.string()), score, (score < model.reach) | (best == len(names) - 1)]

    return text_function(compute, "lang string, score double, far boolean")(F.col(text) if isinstance(text, str) else text)
