"""Quality rules as a short-circuit cascade ordered by what each rule earns.

A document is kept when no rule rejects it.  The verdict does not depend on
the order of the rules, the cost does: :func:`order_rules` times every rule
on a sample, counts what it rejects, and puts the rules with the most
rejections per second first.  A rule then only sees the documents that all
rules before it let through.

Words are runs of anything but ASCII white space.  Null and empty texts have
no words and are rejected by the default rules.  Repeated rows get the same
verdict each; other columns are never read.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksign.llm.blocks import (
    Block,
    mix,
    per_text,
    span_hashes,
    text_blocks,
    text_function,
    text_of,
    window_hashes,
    word_spans,
)

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_LETTER[128:] = True


class Texts:
    """Measures of a block of texts, each computed when first asked for."""

    def __init__(self, block: Block):
        self.data, self.offsets = block.data, block.offsets

    def take(self, chosen: np.ndarray) -> Texts:
        """The chosen texts alone."""
        if len(chosen) == len(self.offsets) - 1:
            return self
        lengths = np.diff(self.offsets)
        mask = np.zeros(len(lengths), bool)
        mask[chosen] = True
        data = self.data[np.repeat(mask, lengths)]
        return Texts(Block(0, len(chosen), data, np.concatenate(([0], np.cumsum(lengths[mask])))))

    @cached_property
    def spans(self):
        return word_spans(self.data, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.spans[2])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words."""
        starts, ends, first = self.spans
        codes = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))
        return per_text(codes[ends] - codes[starts], first)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Characters of ``#*$%&|<>``."""
        return per_text(_SYMBOL[self.data], self.offsets)

    @cached_property
    def n_upper(self) -> np.ndarray:
        return per_text(_UPPER[self.data], self.offsets)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """ASCII letters, and bytes of other characters."""
        return per_text(_LETTER[self.data], self.offsets)

    @cached_property
    def lettered_words(self) -> np.ndarray:
        starts, ends, first = self.spans
        letters = np.concatenate(([0], np.cumsum(_LETTER[self.data])))
        return per_text(letters[ends] > letters[starts], first)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        raw, at = self.data.tobytes(), self.offsets.tolist()
        filled, repeated = [], []
        for lo, hi in zip(at, at[1:]):
            lines = [line for line in raw[lo:hi].split(b"\n") if line.strip()]
            filled.append(len(lines))
            repeated.append(len(lines) - len(set(lines)))
        return np.array(filled, np.int64), np.array(repeated, np.int64)

    @property
    def n_lines(self) -> np.ndarray:
        """Lines that hold a word."""
        return self._lines[0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        return self._lines[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside windows of eight that occur at least twice in the text."""
        starts, ends, first = self.spans
        windows, at = window_hashes(span_hashes(self.data, starts, ends), first, REPEAT_WINDOW)
        windows = mix(windows + text_of(first, at).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(windows)
        ranked = windows[order]
        same = np.concatenate(([False], ranked[1:] == ranked[:-1], [False]))
        twice = at[order[same[1:] | same[:-1]]]
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + REPEAT_WINDOW, -1)
        return per_text(np.cumsum(cover[:-1]) > 0, first)


class Rule(NamedTuple):
    """``rejects`` gives one boolean per text."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.n_lines),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("shouting", lambda t: 2 * t.n_upper > t.n_letters),
    Rule("few_lettered_words", lambda t: 10 * t.lettered_words < 7 * t.n_words),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 20 * t.n_words)),
)


def cascade(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """Indices of the texts that every rule lets through."""
    alive = np.arange(len(texts.offsets) - 1)
    for rule in rules:
        passed = np.flatnonzero(~rule.rejects(texts))
        texts, alive = texts.take(passed), alive[passed]
        if not len(alive):
            break
    return alive


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """The rules by rejections per second on a sample of ``sample_rows`` documents, best first."""
    names = [rule.name for rule in rules]

    def trial(batches):
        import pyarrow as pa

        spent, rejected = dict.fromkeys(names, 0.0), dict.fromkeys(names, 0)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                for rule in rules:
                    began = time.perf_counter()
                    rejected[rule.name] += int(rule.rejects(Texts(block)).sum())
                    spent[rule.name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict(
            {"rule": names, "spent": [spent[n] for n in names], "rejected": [rejected[n] for n in names]}
        )

    sample = docs.select(F.col(text).cast("string")).limit(sample_rows)
    totals = (
        sample.mapInArrow(trial, "rule string, spent double, rejected long")
        .groupBy("rule")
        .agg(F.sum("rejected") / F.greatest(F.sum("spent"), F.lit(1e-9)))
    )
    earns = dict(map(tuple, totals.collect()))
    return sorted(rules, key=lambda rule: -(earns.get(rule.name) or 0.0))


def quality_verdict(text: Column | str, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()) -> Column:
    """Struct of ``kept`` and the named measures of :class:`Texts` for every text."""

    def compute(block: Block) -> list:
        texts = Texts(block)
        figures = [getattr(texts, name).astype(np.int64) for name in measures]
        kept = np.zeros(len(block.offsets) - 1, bool)
        kept[cascade(texts, rules)] = True
        return [kept, *figures]

    returns = ", ".join(["kept boolean", *(f"{name} long" for name in measures)])
    return text_function(compute, returns)(text)
