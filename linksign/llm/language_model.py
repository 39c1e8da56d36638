"""Text scoring with a hashed maximum-entropy model over class-factored words.

Tokens are words (A-Z in lower case) and one end token per text.  A token is
chosen step by step given the tokens before it: its class, its member group
within the class, and then, digit by digit of the word's hash, its bucket within
the group.  Each step is a softmax over hashed features: the group of each of
the three tokens before (the further ones skip what lies between) and the last
word itself.  Classes come from how a word ends, groups from how it begins.

The digits grow in number with the words that occur often enough to learn their
contexts, so that such a word has a bucket nearly to itself.  Each digit starts
from the smoothed counts of the words behind it, and training adds what the
context says.  Words that share a bucket are told apart by their smoothed
counts.  Each bucket keeps room for one unseen word, and all probabilities sum
to one.

Training makes distributed gradient updates: in every round each task follows
the gradient over its share of the texts and the weights are averaged.  The
word counts cover all training texts; they are never gathered in one place but
joined to cells of documents.

Null and empty texts have the end token alone.  Without any training text the
weights are zero and every word is unseen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksign.llm.blocks import Block, mix, span_hashes, text_blocks, word_spans
from linksign.llm.storage import stored

CLASSES, MEMBERS = 32, 16
GROUPS = CLASSES * MEMBERS
END_GROUP = GROUPS - 1
END_WORD = np.uint64(0x1234567)
BEFORE = GROUPS + 1  # groups that can precede a token: all of them, or the start of the text
WORDS = 1 << 13
DIGIT = 4  # bits of a word's hash that one softmax decides
DIGIT_ROWS = 1 << 16
OFTEN = 16  # occurrences from which a word counts as one with contexts to learn
CLASS_ROWS, MEMBER_ROWS = 3 * BEFORE + WORDS, 2 * BEFORE * CLASSES

ROUNDS = 2
TASK_TOKENS = 1 << 20  # training tasks have about as many tokens at least; each returns a whole set of weights
BATCH = 16_384
RATE = 0.1
CELL_TEXTS = 8_192
PARTS = 16
HELD_COUNTS = 1 << 21

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


class Weights(NamedTuple):
    classes: np.ndarray  # a row per feature, a column per class
    members: np.ndarray  # a row per feature and class, a column per member
    digits: np.ndarray  # for each digit, hashed rows of features and what is decided before it

    @classmethod
    def of(cls, flat: np.ndarray) -> Weights:
        cut = CLASS_ROWS * CLASSES
        return cls(
            flat[:cut].reshape(-1, CLASSES), flat[cut:SIZE].reshape(-1, MEMBERS), flat[SIZE:].reshape(-1, DIGIT_ROWS, 1 << DIGIT)
        )

    def tables(self) -> list[np.ndarray]:
        return [self.classes, self.members, *self.digits]


SIZE = CLASS_ROWS * CLASSES + MEMBER_ROWS * MEMBERS


class LanguageModel(NamedTuple):
    counts: DataFrame  # word (hash) and n
    tokens: int
    words: int
    bucket_share: np.ndarray  # smoothed tokens of each bucket
    weights: np.ndarray


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and groups of all tokens, and the bounds of each text."""
    data = block.data
    starts, ends, first = word_spans(data, block.offsets)
    words = span_hashes(data, starts, ends, lower=True)
    if len(starts):
        ending = _FOLD[data[ends - 1]] * np.uint32(257) + _FOLD[data[np.maximum(ends - 2, starts)]]
        opening = _FOLD[data[starts]] * np.uint32(257) + _FOLD[data[np.minimum(starts + 1, ends - 1)]]
        classes = (ending * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(CLASSES - 1)
        groups = classes * np.uint32(MEMBERS) + (opening * np.uint32(2246822519) >> np.uint32(28))
    else:
        groups = np.zeros(0, np.uint32)
    return (
        np.insert(words, first[1:], END_WORD),
        np.insert(groups.astype(np.int64), first[1:], END_GROUP),
        first + np.arange(len(first)),
    )


def _features(words: np.ndarray, groups: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Feature rows of every token: three groups before it, and the word before it."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    rows = np.empty((4, len(words)), np.uint16)  # numbers this short sort fastest
    for k in (1, 2, 3):
        rows[k - 1] = np.where(place >= k, np.roll(groups, k), GROUPS) + (k - 1) * BEFORE
    last = (np.roll(words, 1) >> np.uint64(51)).astype(np.int64)
    rows[3] = np.where(place >= 1, last, 0) + 3 * BEFORE
    return rows


def _member_rows(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return (rows[:2] * np.uint16(CLASSES) + classes.astype(np.uint16)).astype(np.uint16)


def _digit_rows(rows: np.ndarray, decided: np.ndarray) -> np.ndarray:
    """Hashed rows of the last group and the last word, each together with what is decided already."""
    mixed = rows[[0, 3]].astype(np.uint32) * np.uint32(2654435761) + decided.astype(np.uint32) * np.uint32(2246822519)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(3266489917) >> np.uint32(16)).astype(np.uint16)


def _buckets(words: np.ndarray, groups: np.ndarray, digits: int) -> np.ndarray:
    bits = DIGIT * digits
    return groups << bits | (words & np.uint64((1 << bits) - 1)).astype(np.int64)


def _starts(share: np.ndarray) -> list[np.ndarray]:
    """For each digit, the scores that smoothed counts alone give it: a row per way to get there."""
    starts = []
    while len(share) > GROUPS:
        share = share.reshape(-1, 1 << DIGIT)
        total = share.sum(1)
        starts.insert(0, np.log(share / total[:, None]).astype(np.float32))
        share = total
    return starts


def _steps(rows: np.ndarray, buckets: np.ndarray, starts: list[np.ndarray]):
    """Feature rows, choice and first scores of every softmax that leads to the tokens' buckets."""
    groups = buckets >> DIGIT * len(starts)
    classes = groups // MEMBERS
    yield rows, classes, None
    yield _member_rows(rows, classes), groups % MEMBERS, None
    for k, start in enumerate(starts, 1):
        place = buckets >> DIGIT * (len(starts) - k)
        decided = place >> DIGIT
        yield _digit_rows(rows, decided), place & (1 << DIGIT) - 1, start.take(decided, 0)


def _odds(table: np.ndarray, rows: np.ndarray, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """What each choice weighs, and the sum over all choices."""
    scores = table.take(rows[0], 0)
    for row in rows[1:]:
        scores += table.take(row, 0)
    if start is not None:
        scores += start
    np.clip(scores, -80, 80, out=scores)  # so that neither the exponentials nor their sum leave the range of floats
    np.exp(scores, out=scores)
    return scores, np.einsum("ij->i", scores)


def _softmax(table: np.ndarray, rows: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    odds, total = _odds(table, rows, start)
    odds /= total[:, None]
    return odds


def _descend(
    table: np.ndarray, squares: np.ndarray, rows: np.ndarray, target: np.ndarray, start: np.ndarray | None
) -> None:
    """One gradient step over a batch; rows that several tokens share get the sum of their gradients."""
    gradient = _softmax(table, rows, start)
    gradient[np.arange(len(target)), target] -= 1.0
    for own in rows:
        order = np.argsort(own, kind="stable")
        ranked = own[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        # As complex numbers, two columns are added at once.
        pairs = np.add.reduceat(gradient.take(order, 0).view(np.complex64), first, axis=0)
        total, touched = pairs.view(np.float32), ranked[first].astype(np.intp)
        squared = squares.take(touched, 0)
        squared += total * total
        squares[touched] = squared
        squared += 1e-6
        table[touched] = table.take(touched, 0) - RATE * total / np.sqrt(squared)


def _train(docs: DataFrame, text: str, start: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Weights after one pass over ``docs``, averaged over its tasks, which send them as 16-bit numbers."""

    def follow(batches):
        flat, squares, seen = start.copy(), np.zeros(len(start), np.float32), 0
        tables, sums, starts = Weights.of(flat).tables(), Weights.of(squares).tables(), _starts(share)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                words, groups, bounds = tokens_of(block)
                rows, buckets = _features(words, groups, bounds), _buckets(words, groups, len(starts))
                for lo in range(0, len(words), BATCH):
                    steps = _steps(rows[:, lo : lo + BATCH], buckets[lo : lo + BATCH], starts)
                    for table, squared, step in zip(tables, sums, steps):
                        _descend(table, squared, *step)
                seen += len(words)
        if seen:
            parts = [p.astype(np.float16).tobytes() for p in np.array_split(flat, PARTS)]
            salt = int(mix(words[:1])[0] % np.uint64(64))
            yield pa.RecordBatch.from_pydict({"part": list(range(PARTS)), "salt": [salt] * PARTS, "seen": [seen] * PARTS, "w": parts})

    def average(table: pa.Table) -> pa.Table:
        seen, total = table["seen"].to_pylist(), 0.0
        for n, w in zip(seen, table["w"]):
            total = total + np.frombuffer(w.as_buffer(), np.float16).astype(np.float32) * (n / sum(seen))
        return pa.table({"part": table["part"][:1], "salt": table["salt"][:1], "seen": [sum(seen)], "w": [total.astype(np.float16).tobytes()]})

    schema = "part long, salt long, seen long, w binary"
    trained = docs.select(F.col(text).cast("string")).mapInArrow(follow, schema)
    trained = trained.groupBy("part", "salt").applyInArrow(average, schema).groupBy("part").applyInArrow(average, schema)
    parts = sorted(trained.collect(), key=lambda row: row["part"])
    return np.concatenate([np.frombuffer(row["w"], np.float16) for row in parts]).astype(np.float32) if parts else start


def _count_words(batches):
    """Words of a task with their groups and counts, combined now and then."""
    held, size = [], 0

    def combined():
        words, groups, counts = (np.concatenate(x) for x in zip(*held))
        words, at, which = np.unique(words, return_index=True, return_inverse=True)
        return words, groups[at], np.bincount(which, weights=counts).astype(np.int64)

    def table(words, groups, counts):
        return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "grp": groups, "n": counts})

    for batch in batches:
        for block in text_blocks(batch.column(0)):
            words, groups, _ = tokens_of(block)
            words, at, counts = np.unique(words, return_index=True, return_counts=True)
            held.append((words, groups[at], counts))
            size += len(words)
            if size > HELD_COUNTS:
                held, size = [combined()], 0
                if len(held[0][0]) > HELD_COUNTS // 2:
                    yield table(*held.pop())
    if held:
        yield table(*combined())


def fit_language_model(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> LanguageModel:
    """Count the words of all rows and train on them; each round takes its own share of the rows."""
    own = docs.select(F.col(text).cast("string").alias("text"))
    counts = own.mapInArrow(_count_words, "word long, grp long, n long").groupBy("word", "grp").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    tokens, words, often = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") >= OFTEN)
    ).first()
    digits = 0
    while GROUPS << DIGIT * digits < often:
        digits += 1
    bits = DIGIT * digits
    bucket = F.shiftleft(F.col("grp"), bits).bitwiseOR(F.col("word").bitwiseAND(F.lit((1 << bits) - 1)))
    sums = counts.groupBy(bucket.alias("bucket")).agg((F.sum("n") + 0.5 * F.count("*")).alias("share")).toArrow()
    share = np.full(GROUPS << bits, 0.5)
    share[sums["bucket"].to_numpy()] += sums["share"].to_numpy()
    weights = np.zeros(SIZE + digits * (DIGIT_ROWS << DIGIT), np.float32)
    own = own.coalesce(max(1, tokens // TASK_TOKENS))
    for k in range(rounds):
        weights = _train(own.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k), "text", weights, share)
    return LanguageModel(counts.select("word", "n"), tokens, words, share, weights)


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` by word counts alone, and the model's ``score``.

    Scores are log10 probabilities of whole texts.
    """
    cells = F.lit(max(1, -(-docs.count() // CELL_TEXTS)))
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text"), cells))
    total, share, flat = np.log10(model.tokens + 0.5 * (model.words + 1)), model.bucket_share, model.weights

    def distinct_words(table: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([np.unique(tokens_of(b)[0]) for b in text_blocks(table["text"])]))
        return pa.table({"cell": pa.repeat(table["cell"][0], len(found)), "word": found.view(np.int64)})

    asked = rows.groupBy("cell").applyInArrow(distinct_words, "cell long, word long")
    known = asked.join(model.counts, "word").select("cell", "word", "n")

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        tables, starts = Weights.of(flat).tables(), _starts(share)
        words = np.append(counts["word"].to_numpy().view(np.uint64), np.uint64(2**64 - 1))
        order = np.argsort(words)
        words, seen = words[order], np.append(counts["n"].to_numpy(), 0)[order]
        out = []
        for block in text_blocks(table["text"]):
            own, groups, bounds = tokens_of(block)
            at = np.searchsorted(words, own)
            n = np.where(words[at] == own, seen[at], 0)
            rows, buckets = _features(own, groups, bounds), _buckets(own, groups, len(starts))
            chance = np.zeros(len(own))
            for lo in range(0, len(own), BATCH):
                steps = _steps(rows[:, lo : lo + BATCH], buckets[lo : lo + BATCH], starts)
                for weights, (part, target, start) in zip(tables, steps):
                    odds, all_odds = _odds(weights, part, start)
                    found = odds[np.arange(len(target)), target] / all_odds
                    chance[lo : lo + BATCH] += np.log10(np.maximum(found, 1e-30))
            smoothed = np.log10(n + 0.5)
            first = bounds[:-1]
            base = np.add.reduceat(smoothed, first) - np.diff(bounds) * total
            out.append((np.diff(bounds), np.add.reduceat((n > 0).astype(np.int64), first), base,
                        np.add.reduceat(smoothed + chance - np.log10(share[buckets]), first)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 4
        return pa.table([table["doc_id"], *map(pa.array, columns)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("cell").cogroup(known.groupBy("cell")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
