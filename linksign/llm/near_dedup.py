"""Near-duplicate documents by min-max hashing, with every link confirmed on full sets.

A document's set holds its distinct shingles of five consecutive words (A-Z
in lower case); fewer words make one shingle, no words an empty set that links
with nothing.  Two documents are linked when their sets have a Jaccard
similarity of ``SIMILARITY`` percent or more, and a group is everything
reachable over links.

Each permutation of the shingles gives two values, the least and the greatest,
so half the permutations make a signature of the same length.  Documents whose
signatures agree on a whole band become candidates.  With 32 bands of four
values a pair at the threshold is missed with a probability of 5 in a million.

Copies with equal sets collapse into one representative first.  Within a band
value, every document meets the most popular one; those in groups still apart
meet the next 16, the next 256 and so on, until no two documents from different
groups are left untried.  Popular is what shares bands with the most others: in
a family of edited copies that is the text they were made from, which is closer
to each copy than they are to each other.  A large group of copies thus costs
about one comparison per copy.

Texts that only share a common passage also meet in a band.  A sketch of two
bits per signature value tells most of them apart before their texts are
fetched: a pair at the threshold differs in 32 of its 256 bits on average, and
pairs are dropped from 6.5 standard deviations above that, which loses fewer
than the bands do by orders of magnitude.

Copies that were edited too much to match their original still share bands with
all of its other copies.  After the first round the documents still apart are
therefore grouped anew, by their rarest shingles: with shingles ordered from
rare to common, two sets similar enough must share one among the first few, and
a copy's own edits come first.  This loses no link.

Rows without a key take no part and stay alone; rows with the same key count as
one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksign.llm.blocks import (
    MULTIPLIERS, Block, mix, span_hashes, text_blocks, text_function, window_hashes, word_spans,
)
from linksign.llm.components import components
from linksign.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 75
BANDS, PER_BAND = 32, 2  # permutations per band; each gives two values
WIDEN = 16
SKETCH = ["s0", "s1", "s2", "s3"]

_rng = np.random.default_rng(99)
_SCALE = _rng.integers(0, 2**31, BANDS * PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, BANDS * PER_BAND, dtype=np.uint32)


def shingle_sets(block: Block) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    starts, ends, first = word_spans(block.data, block.offsets)
    words = span_hashes(block.data, starts, ends, lower=True)
    shingles, at = window_hashes(words, first, SHINGLE_WORDS)
    bounds = np.searchsorted(at, first)
    sets = []
    for lo, hi, begin, end in zip(bounds, bounds[1:], first, first[1:]):
        if hi > lo:
            sets.append(np.unique(shingles[lo:hi]))
        elif end > begin:
            few = words[begin:end]
            sets.append(mix(np.array([np.sum(few * MULTIPLIERS[8 : 8 + len(few)]) + np.uint64(len(few))], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signature(text: Column | str) -> Column:
    """Struct of ``n_shingles``, two sums that identify the set, one value per band, and the sketch."""

    def compute(block: Block) -> list:
        sets = shingle_sets(block)
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        one, two = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        sketch, bit = np.zeros((len(SKETCH), len(sets)), np.uint64), 0
        if len(full):
            members = np.concatenate(sets)
            at = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            one[full] = np.add.reduceat(members, at)
            two[full] = np.add.reduceat(mix(members ^ MULTIPLIERS[40]), at)
            short = (members >> np.uint64(32)).astype(np.uint32)
            for band in range(BANDS):
                value = np.full(len(full), band + 1, np.uint64)
                for k in range(band * PER_BAND, (band + 1) * PER_BAND):
                    permuted = short * _SCALE[k] + _SHIFT[k]
                    for extreme in (np.minimum, np.maximum):
                        found = extreme.reduceat(permuted, at)
                        value = mix(value * MULTIPLIERS[41] + found)
                        sketch[bit // 64, full] |= (found >> np.uint32(5) & np.uint32(3)).astype(np.uint64) << np.uint64(bit % 64)
                        bit += 2
                bands[full, band] = value
        flat = pa.array(bands.ravel().view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), flat)
        return [sizes, one.view(np.int64), two.view(np.int64), lists, *sketch.view(np.int64)]

    fields = "n_shingles long, one long, two long, bands array<long>, " + ", ".join(f"{name} long" for name in SKETCH)
    return text_function(compute, fields)(text)


def shingles(text: Column | str) -> Column:
    """Struct with ``shingles``, the distinct shingle hashes of a text."""

    def compute(block: Block) -> list:
        sets = shingle_sets(block)
        ends = np.cumsum([0, *map(len, sets)])
        members = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(members.view(np.int64)))]

    return text_function(compute, "shingles array<long>")(text)


def _rarest_shingles(texts: DataFrame, similarity: int) -> DataFrame:
    """The ``shingle`` values by which each ``id`` can be found by similar sets.

    Sets with m <= n members that are similar enough share at least
    2m * s / (1 + s) of them, and at least s * n.  So they agree on one of the
    first shingles of both, in any common order, where "first" leaves out one
    less than the shared number.  ``short`` marks the shingles that suffice for
    the smaller set.
    """
    each = texts.select("id", shingles("text").alias("v"))
    each = stored(each.select("id", F.size("v.shingles").alias("size"), F.explode("v.shingles").alias("shingle")), "shingles")
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    common = each.join(shared, "shingle").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("list"))
    # Shingles of one text alone come first in the order, and match nothing.
    ranked = common.select("id", "size", (F.col("size") - F.size("list")).alias("own"), F.posexplode("list").alias("at", "v"))
    place = F.col("own") + F.col("at")
    needed = F.ceil(F.col("size") * similarity / 100)
    needed_by_smaller = F.ceil(F.col("size") * (2 * similarity) / (100 + similarity))
    return ranked.where(place <= F.col("size") - needed).select(
        "id", F.col("v.shingle").alias("shingle"), (place <= F.col("size") - needed_by_smaller).alias("short")
    )


def _linked(similarity: int):
    """Whether two texts have similar enough sets."""

    def apply(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for lo in range(0, len(left), 64):  # bounds the sets held at once
            sets = [[s for b in text_blocks(side.slice(lo, 64), 1 << 20) for s in shingle_sets(b)] for side in (left, right)]
            for a, b in zip(*sets):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                out.append(shared > 0 and 100 * shared >= similarity * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(apply, "boolean").asNondeterministic()


def _may_link(similarity: int) -> Column:
    """Whether sizes and sketches leave it possible that ``p`` and ``q`` are similar enough."""
    sizes = F.col("p.n_shingles"), F.col("q.n_shingles")
    bits = 64 * len(SKETCH)
    apart = 1 - similarity / 100  # share of signature values that differ, half of whose bits then differ
    most = bits / 2 * apart + 6.5 * (bits / 2 * (1.5 * apart - apart**2)) ** 0.5
    differ = sum((F.bit_count(F.col(f"p.{s}").bitwiseXOR(F.col(f"q.{s}"))) for s in SKETCH), F.lit(0))
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * similarity) & (differ <= most)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id of the document's group."""
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    signed = stored(texts.select("id", signature("text").alias("v")).select("id", "v.*"), "signatures")
    full = signed.where("n_shingles > 0 and id is not null")
    classes = stored(full.groupBy("one", "two").agg(F.min("id").alias("id")), "classes")

    spread = full.join(classes, ["id", "one", "two"], "left_semi").dropDuplicates(["id"])
    spread = spread.select("id", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(spread.join(shared, "band"), "band-members")
    popular = members.groupBy("id").agg(F.sum("n").alias("popularity"))
    profiles = full.join(popular, "id").dropDuplicates(["id"]).select("id", "popularity", "n_shingles", *SKETCH)
    profiles = stored(profiles, "profiles")
    members = members.join(profiles.select("id", "popularity"), "id")
    centres = members.groupBy("band").agg(F.max_by("id", "popularity").alias("centre"))
    members = stored(members.join(centres, "band"), "candidates")
    candidates = stored(texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        both = pairs.join(candidates.withColumnsRenamed({"id": "a", "text": "text_a"}), "a").join(
            candidates.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"
        )
        return both.where(_linked(similarity)("text_a", "text_b")).select("a", "b")

    possible = _may_link(similarity)
    first = members.where("id <> centre").select("centre", "id").distinct()
    first = first.join(profiles.alias("p"), "id").join(
        profiles.withColumnRenamed("id", "centre").alias("q"), "centre").where(possible).select("centre", "id")
    links = stored(confirmed(first.select(F.col("centre").alias("a"), F.col("id").alias("b"))), "links")
    groups = components(links)

    def still_apart(placed: DataFrame, by: str) -> DataFrame:
        """The rows whose value of ``by`` is shared by documents of different groups."""
        placed = placed.join(groups.withColumnRenamed("node", "id"), "id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "id"))
        apart = placed.groupBy(by).agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
        return placed.join(apart.select(by), by, "left_semi")

    undecided = still_apart(members.where("n > 2 and id <> centre").select("band", "id"), "band").select("id").distinct()
    rare = _rarest_shingles(candidates.join(undecided, "id", "left_semi"), similarity)
    order = F.row_number().over(Window.partitionBy("shingle").orderBy(F.desc("popularity"), "id"))
    others = still_apart(rare, "shingle").drop("component").join(profiles, "id").withColumn("place", order)

    smaller = F.col("p.n_shingles") <= F.col("q.n_shingles"), F.col("q.n_shingles") <= F.col("p.n_shingles")
    findable = (~smaller[0] | F.col("p.short")) & (~smaller[1] | F.col("q.short"))
    untried = (F.col("q.place") > F.col("p.place")) & (F.col("p.component") != F.col("q.component"))
    done, width = 0, WIDEN
    while True:
        others = stored(still_apart(others.where(F.col("place") > done), "shingle"), "apart")
        if others.isEmpty():
            break
        near = others.where(F.col("place") <= done + width)
        pairs = near.alias("p").join(others.alias("q"), (F.col("p.shingle") == F.col("q.shingle")) & untried & findable & possible)
        more = stored(confirmed(pairs.select(F.col("p.id").alias("a"), F.col("q.id").alias("b"))), "links")
        if not more.isEmpty():
            groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
        others = others.drop("component")
        done, width = done + width, width * WIDEN

    named = classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("one", "two", F.coalesce("component", "id").alias("component"))
    found = signed.join(named, ["one", "two"], "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), own).alias("component_id"))
