"""Short document fingerprints whose likeness estimates how many shingles two texts share.

One-permutation min-hashing: every shingle of five words is hashed once, and the
top bits of the hash choose one of :data:`BINS` bins, which keeps its least hash.  A
bin that stays empty takes the value of another: bins are tried in an order that
depends only on the empty one, so two texts that fill the same bins borrow alike.
Only the low four bits of each value are stored; unlike values agree in them once
in sixteen times, which :func:`likeness` corrects.

A fingerprint has 128 bytes whatever the length of its text, and the standard
error of a likeness is at most 0.034.  Words are runs of anything but ASCII white
space, A-Z in lower case; with fewer than five, all of them are one shingle.  Null and
empty texts, and those of white space alone, have an empty fingerprint, like each
other and unlike all others.  Rows are judged one by one, so repeated rows and other
columns do not matter.  Everything is an expression of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BINS = 256
BITS = 4
_PER_LONG = 64 // BITS
_TRIES = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _shingles(text: Column) -> Column:
    """A hash of every run of five words, repeats included."""
    words = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), r"[\x20\x09-\x0D]+"), "")

    def runs(h: Column) -> Column:
        following = F.slice(h, 1, F.size(h) - (SHINGLE - 1))
        each = F.transform(following, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, SHINGLE))))
        return F.when(F.size(h) >= SHINGLE, each).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _bin(h: Column) -> Column:
    return F.shiftright(h, 56) + BINS // 2


def _least_per_bin(hashes: Column) -> Column:
    """The least hash of every bin that has one, in the order of the bins."""
    return _let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))
    ))


def _placed(least: Column) -> Column:
    """One value per bin, null where it is empty."""
    def gap(size: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("bigint"), size.cast("int"))

    before = F.transform(least, lambda h, i: F.concat(
        gap(_bin(h) - F.when(i == 0, 0).otherwise(_bin(F.get(least, i - 1)) + 1)), F.array(h)
    ))
    return F.concat(F.flatten(before), gap(BINS - 1 - _bin(F.element_at(least, -1))))


def _filled(least: Column) -> Column:
    """One value per bin; an empty bin takes that of the first filled one in its own order of the bins.

    The order starts with a few hashed places, of which one is nearly always
    filled, and goes on with all bins by their hash.
    """
    def borrowed(bins: Column, b: Column) -> list[Column]:
        tries = [F.get(bins, F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_TRIES)]
        ranked = F.transform(least, lambda h: F.struct(F.xxhash64(b, _bin(h), F.lit(_TRIES)).alias("rank"), h.alias("h")))
        return [*tries, F.array_min(ranked)["h"]]

    return _let(_placed(least), lambda bins: F.transform(bins, lambda h, b: F.coalesce(h, *borrowed(bins, b))))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text as an array of longs, sixteen values of four bits in each."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def packed(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(_PER_LONG)), lambda start: F.aggregate(
            F.slice(values, start, _PER_LONG), F.lit(0).cast("bigint"),
            lambda all_, h: F.shiftleft(all_, BITS).bitwiseOR(h.bitwiseAND(2**BITS - 1)),
        ))

    return _let(_least_per_bin(_shingles(text)), lambda least: F.when(
        F.size(least) > 0, _let(_filled(least), packed)
    ).otherwise(F.array().cast("array<bigint>")))


def as_text(print_: Column | str) -> Column:
    """A fingerprint in hexadecimal digits, one per bin."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), _PER_LONG, "0")), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles, 0 to 1, from two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))

    def unlike(x: Column, y: Column) -> Column:
        """Values that differ among those of two longs: one bit is left of each."""
        d = x.bitwiseXOR(y)
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2))
        return F.bit_count(d.bitwiseAND(0x1111111111111111))

    differing = F.aggregate(F.zip_with(a, b, unlike), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-BITS
    estimate = F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))
    return F.when(F.size(a) != F.size(b), 0.0).when(F.size(a) == 0, 1.0).otherwise(estimate)
