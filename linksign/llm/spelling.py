"""Spelling variants: words one edit apart, and the common form that a rare one probably stands for.

Words are compared by their letter counts.  One inserted, deleted or replaced letter
changes the vector of counts by a squared distance of one or two, so a product of
two blocks of such vectors (a Gram matrix) finds all candidates of the blocks at once,
and only those are compared letter by letter.

A block holds words of equal length, and more closely of equal numbers of letters in
each of four groups of the alphabet.  One edit changes these numbers by one letter, so
each block is compared with itself and ten neighbours, whatever the size of the
vocabulary.  Blocks are cut at about 2,000 words and each pair of them is a row of its
own, which spreads the comparisons over the cluster even if most words are alike.
No pair is left out.

Null words are ignored and repeated ones counted.  Words may be of any length and
alphabet; an empty table gives an empty result, and other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksign.llm.storage import stored

BLOCK_WORDS = 2000
GROUPS = 4
_LETTERS = 64
_VERIFY = 1 << 16

#: How the letters per group of a word's neighbours differ from its own, one direction of each.
SHIFTS = [
    (0,) * GROUPS,
    *(tuple(int(g == i) for g in range(GROUPS)) for i in range(GROUPS)),
    *(tuple(int(g == i) - int(g == j) for g in range(GROUPS)) for i, j in combinations(range(GROUPS), 2)),
]


class Block:
    """Words as numbers: letter counts, and letters aligned at the start and at the end."""

    def __init__(self, words: pa.StringArray):
        self.words = words
        self.sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_py()
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        row = np.repeat(np.arange(len(words)), self.sizes)
        counts = np.bincount(row * _LETTERS + letters % _LETTERS, minlength=len(words) * _LETTERS)
        self.counts = counts.reshape(-1, _LETTERS).astype(np.float32)
        self.norms = np.einsum("ij,ij->i", self.counts, self.counts)[:, None]
        width = int(self.sizes.max())
        at = np.arange(len(letters)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.from_start, self.from_end = np.zeros((2, len(words), width), np.uint32)
        self.from_start[row, at] = letters
        self.from_end[row, self.sizes[row] - 1 - at] = letters


def squared_distances(a: Block, b: Block) -> np.ndarray:
    """Squared distances between the letter counts of all words of two blocks, as one product."""
    ones = [np.ones_like(x.norms) for x in (a, b)]
    return np.hstack((a.counts, a.norms, ones[0])) @ np.hstack((-2 * b.counts, ones[1], b.norms)).T


def _equal_run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Letters that two aligned words share before the first difference."""
    width = min(a.shape[1], b.shape[1])
    differ = np.concatenate((a[:, :width] != b[:, :width], np.ones((len(a), 1), bool)), 1)
    return differ.argmax(1)


def near_pairs(a: Block, b: Block, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the words of ``a`` and ``b`` that are exactly one edit apart, each pair once.

    ``same`` says that both are the same block.
    """
    i, j = np.divmod(np.flatnonzero(squared_distances(a, b) <= 2), len(b.sizes))
    if same:
        i, j = i[i < j], j[i < j]
    keep = np.zeros(len(i), bool)
    for start in range(0, len(i), _VERIFY):
        s = slice(start, start + _VERIFY)
        x, y = i[s], j[s]
        longer, shorter = np.maximum(a.sizes[x], b.sizes[y]), np.minimum(a.sizes[x], b.sizes[y])
        shared = _equal_run(a.from_start[x], b.from_start[y]) + _equal_run(a.from_end[x], b.from_end[y])
        # All letters but one of the longer word lie before or after the edit; equal words share more.
        equal = (longer == shorter) & (shared >= 2 * longer)
        keep[s] = (longer - shorter <= 1) & (shared >= longer - 1) & ~equal
    return i[keep], j[keep]


def _lists(column: pa.ListArray) -> Iterator[pa.Array]:
    """Each row's list, without a Python object per element."""
    bounds = column.offsets.to_pylist()
    return (column.values.slice(start, stop - start) for start, stop in zip(bounds, bounds[1:]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["word", "near", "near_n"]
    for batch in batches:
        *lists, same = batch.columns
        for left, left_n, right, right_n, itself in zip(*map(_lists, lists), same.to_pylist()):
            i, j = (pa.array(x) for x in near_pairs(Block(left), Block(right), itself))
            one, two = left.take(i), right.take(j)
            yield pa.RecordBatch.from_arrays([one, two, right_n.take(j)], names)
            yield pa.RecordBatch.from_arrays([two, one, left_n.take(i)], names)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words one edit apart, in both directions.

    ``words`` has distinct values in ``word`` and their number ``n``.
    """
    groups = [f"g{i}" for i in range(GROUPS)]
    of_letter = F.transform(F.split("word", ""), lambda c: F.ascii(c) % GROUPS)
    keyed = words.select("word", "n", of_letter.alias("of_letter")).select("word", "n", *[
        (F.size("of_letter") - F.size(F.array_remove("of_letter", i))).alias(g) for i, g in enumerate(groups)
    ])
    sizes = keyed.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias("chunks"))
    sizes = stored(sizes, "spelling-sizes")
    chunk = F.pmod(F.xxhash64("word"), "chunks").cast("int")
    blocks = keyed.join(sizes, groups).groupBy(*groups, chunk.alias("chunk")).agg(
        F.collect_list(F.struct("word", "n")).alias("words")
    )
    blocks = stored(blocks, "spelling-blocks")

    shifts = F.array(*[F.struct(*[F.lit(d).alias(f"d{i}") for i, d in enumerate(shift)]) for shift in SHIFTS])
    left = blocks.withColumnRenamed("words", "left_words").select("*", F.inline(shifts))
    itself = F.forall(F.array(*[F.col(f"d{i}") for i in range(GROUPS)]), lambda d: d == 0)
    left = left.select(
        *[(F.col(g) + F.col(f"d{i}")).alias(g) for i, g in enumerate(groups)], "left_words",
        F.when(itself, F.col("chunk")).alias("own"),
    )
    # One row per pair of blocks: within one length and group pattern, each two chunks meet once.
    left = left.join(sizes, groups).select("*", F.explode(F.sequence(F.coalesce("own", F.lit(0)), F.col("chunks") - 1)).alias("chunk"))
    pairs = left.join(blocks, [*groups, "chunk"]).select(
        F.col("left_words.word").alias("left"), F.col("left_words.n").alias("left_n"),
        F.col("words.word").alias("right"), F.col("words.n").alias("right_n"), F.coalesce(F.col("own") == F.col("chunk"), F.lit(False)).alias("same")
    )
    return pairs.mapInArrow(_compare, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts with the word.

    ``forms`` has ``word`` and ``form``.  Each round doubles the steps taken.
    """
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = now.join(further, "root", "left")
        now = stored(after.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not now.where("moved").limit(1).count():
            return now.select("word", "root")
        now = now.drop("moved")


def spelling_variants(occurrences: DataFrame, column: str = "word", letters: int = 5, least: int = 3, factor: int = 2) -> DataFrame:
    """Every word of at least ``letters`` letters found ``least`` times, with its near words and form.

    ``n``: its occurrences.  ``n_near``: words one edit apart.  ``form``: the most
    frequent of them, the first in code-point order among equals, if it has at least
    ``factor`` times as many occurrences (``form_n``), else null.  ``root``: the last
    form in the chain, or the word itself.
    """
    words = occurrences.select(F.col(column).alias("word")).where(F.length("word") >= letters)
    words = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = stored(words.join(near, "word", "left"), "spelling-near")
    is_form = -F.col("best.less") >= factor * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
