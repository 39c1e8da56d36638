"""Removal of passages that occur more than once, in the same or another document.

A byte goes when it lies in a string of ``PASSAGE`` bytes that also starts
anywhere else.  Overlaps count, matches never cross documents, and everything
is judged on the input, not on what is left.

All strings of that length are sorted into groups that hold equal ones
together: every string belongs to its *anchor*, the 64-byte gram of least hash
inside it, and neighbouring strings with one anchor form a span.  Anchors seen
once need no further work.  Where all spans of an anchor are equal, every byte
of them repeats.  Only spans that share an anchor but differ, at the edges of
copied passages, are compared byte by byte: their strings are put in suffix
order by two-stage sorting, and neighbours with a common prefix of the full
length are repeats.

Equal spans collapse into one before anything is compared, so a passage copied
into any share of the documents costs as much as one copied twice.  Anchors
with very many different spans are not sorted by one task: each of their
strings is counted by its own hash.

Null texts are empty.  Documents are told apart by their key: exact copies of
a row are fine, but different texts must not share a key.  A row without a key
takes no part and keeps its text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksign.llm.blocks import _BYTE, _power, Block, mix, text_blocks, text_function
from linksign.llm.storage import stored
from linksign.llm.suffixes import common_prefix_reaches, sorted_suffixes

PASSAGE = 200
ANCHOR = 64
STRETCH = 1 << 20
#: Different spans of one anchor beyond which its strings are counted by hash, and spans sorted together.
CROWDED = 2_048
SORTED_SPANS = 4_096




def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power("down", len(data) + 1)[: len(data) - size + 1])


def _spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, span hash, and first and last string start of every span of one stretch of text."""
    grams = _gram_hashes(data, ANCHOR)
    ranked = (grams >> np.uint64(22) << np.uint64(22)) | np.arange(len(grams), dtype=np.uint64)
    width, size = PASSAGE - ANCHOR + 1, 1
    while size * 2 <= width:
        ranked = np.minimum(ranked[:-size], ranked[size:])
        size *= 2
    ranked = np.minimum(ranked[: len(ranked) - (width - size)], ranked[width - size :])
    at = (ranked & np.uint64((1 << 22) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", len(data)), out=sums[1:])
    whole = (sums[last + PASSAGE] - sums[first]) * _power("down", len(data) + 1)[first]
    return grams[at[first]], mix(whole + (last - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first, last


def spans(text: Column | str) -> Column:
    """Struct with ``places``: anchor, span and place of every span; a place packs its start and length."""

    def compute(block: Block) -> list:
        bounds, parts = [0], [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)]
        for lo, hi in zip(block.offsets.tolist(), block.offsets[1:].tolist()):
            count = 0
            for begin in range(lo, hi - PASSAGE + 1, STRETCH):
                anchor, span, first, last = _spans(block.data[begin : min(hi, begin + STRETCH + PASSAGE - 1)])
                parts.append((anchor, span, (first + begin - lo) << 8 | (last - first)))
                count += len(anchor)
            bounds.append(bounds[-1] + count)
        anchor, span, place = (np.concatenate(p) for p in zip(*parts))
        rows = pa.StructArray.from_arrays(
            [pa.array(x) for x in (anchor.view(np.int64), span.view(np.int64), place)], names=["anchor", "span", "place"]
        )
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)]

    return text_function(compute, "places array<struct<anchor:long,span:long,place:long>>")(text)


def _contexts(text: pa.Array, places: pa.Array) -> pa.Array:
    """The bytes of each listed span."""
    flat, starts = places.flatten().to_numpy(), places.offsets.to_numpy() - places.offsets[0].as_py()
    out = []
    for block in text_blocks(text):
        for k, lo in enumerate(block.offsets[:-1].tolist()):
            for place in flat[starts[block.start + k] : starts[block.start + k + 1]].tolist():
                begin = lo + (place >> 8)
                out.append(block.data[begin : begin + (place & 255) + PASSAGE].tobytes())
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(out, pa.binary()))


def _runs(repeated: np.ndarray) -> list[int]:
    """Runs of true values, each packed as start and length."""
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    return (edges[::2] << 8 | (edges[1::2] - edges[::2] - 1)).tolist()


def _repeats_by_order(table: pa.Table) -> pa.Table:
    """Which strings of the spans in one bucket occur in more than one of them."""
    contexts = table["bytes"].to_pylist()
    text = np.frombuffer(b"\xff".join([*contexts, b""]), np.uint8) + np.uint8(1)  # separators become 0
    sizes = np.array([len(c) for c in contexts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    counts = sizes - PASSAGE + 1
    wanted = np.zeros(len(text) + 1, np.int64)
    wanted[begins] += 1
    wanted[begins + counts] -= 1
    order = sorted_suffixes(text, np.cumsum(wanted[:-1]) > 0, PASSAGE)
    same = common_prefix_reaches(text, order, PASSAGE)
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    runs = [_runs(repeated[b : b + c]) for b, c in zip(begins, counts)]
    return pa.table({"anchor": table["anchor"], "span": table["span"], "runs": pa.array(runs, pa.list_(pa.int64()))})


def _string_hashes(contexts: pa.Array) -> pa.Array:
    return pa.array([_gram_hashes(np.frombuffer(c, np.uint8), PASSAGE).view(np.int64) for c in contexts.to_pylist()], pa.list_(pa.int64()))


def _cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
    """What is left of each text without the strings that start in ``ranges``."""
    columns = [[], [], [], []]
    listed = ranges.to_pylist()
    for block in text_blocks(text):
        for k, (lo, hi) in enumerate(zip(block.offsets.tolist(), block.offsets[1:].tolist())):
            own = block.data[lo:hi]
            cover = np.zeros(len(own) + 1, np.int32)
            places = np.array(listed[block.start + k] or [], np.int64)
            np.add.at(cover, places >> 8, 1)
            np.add.at(cover, (places >> 8) + (places & 255) + PASSAGE, -1)
            gone = np.cumsum(cover[:-1]) > 0
            columns[0].append(len(own))
            columns[1].append(int(gone.sum()))
            columns[2].append(int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()))
            columns[3].append(own[~gone].tobytes())
    return pa.StructArray.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
        names=["n_bytes", "n_removed", "n_spans", "kept"],
    )


def _digest(text: pa.Array, ranges: pa.Array) -> pa.Array:
    cut = _cut(text, ranges)
    digests = [hashlib.sha256(kept).hexdigest() for kept in cut.field("kept").to_pylist()]
    return pa.StructArray.from_arrays(
        [*(cut.field(n) for n in ("n_bytes", "n_removed", "n_spans")), pa.array(digests, pa.string())],
        names=["n_bytes", "n_removed", "n_spans", "kept_sha256"],
    )


_DIGEST = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def repeated_ranges(docs: DataFrame, finish, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``v``, the result of ``finish(text, ranges)`` for every document.

    ``finish`` is a column function; each range packs the first start of
    repeated strings (shifted left by 8) with the number of further ones.
    Texts are shuffled once; those with undecided spans are kept until these
    are compared.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    places = texts.where("id is not null").select("id", spans("text").alias("v")).select("id", F.inline("v.places"))
    shared = places.groupBy("anchor").agg(F.count("*").alias("n"), F.min("span").alias("lo"), F.max("span").alias("hi"))
    shared = shared.where("n > 1").select("anchor", (F.col("lo") != F.col("hi")).alias("mixed"))
    found = places.join(shared, "anchor")
    listed = found.groupBy("id").agg(F.collect_list(F.struct("anchor", "span", "place", "mixed")).alias("places"))

    sure = F.transform(F.filter("places", lambda p: ~p["mixed"]), lambda p: p["place"])
    open_places = F.filter("places", lambda p: p["mixed"])
    first = stored(
        texts.join(listed, "id", "left").withColumn("open", F.coalesce(F.exists("places", lambda p: p["mixed"]), F.lit(False)))
        .select(
            "id", finish("text", F.coalesce(sure, F.array().cast("array<bigint>"))).alias("v"), "open",
            F.when(F.col("open"), F.col("text")).alias("text"), F.when(F.col("open"), sure).alias("sure"),
            F.when(F.col("open"), open_places).alias("places"),
        ),
        "repeats",
    )
    undecided = first.where("open").select("id", "text", "sure", "places")
    pieces = undecided.select("id", F.inline("places")).drop("mixed")
    kinds = pieces.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(F.struct("id", "place")).alias("at"))
    kinds = stored(kinds, "span-kinds")
    crowd = kinds.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded"))
    asked = kinds.join(crowd, "anchor").groupBy(F.col("at.id").alias("id")).agg(
        F.collect_list(F.struct("anchor", "span", "crowded")).alias("spans"), F.collect_list("at.place").alias("at")
    )
    context = F.arrow_udf(_contexts, "array<binary>").asNondeterministic()("text", "at")
    contexts = undecided.select("id", "text").dropDuplicates(["id"]).join(asked, "id").select("spans", context.alias("bytes"))
    contexts = contexts.select(F.inline(F.arrays_zip("spans", "bytes"))).select("spans.*", "bytes")
    contexts = stored(contexts, "span-texts")

    buckets = max(1, -(-kinds.count() // SORTED_SPANS))
    ordered = contexts.where("not crowded").groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInArrow(
        _repeats_by_order, "anchor long, span long, runs array<long>"
    )
    hashes = F.arrow_udf(_string_hashes, "array<long>").asNondeterministic()("bytes")
    strings = contexts.where("crowded").select("anchor", "span", F.posexplode(hashes).alias("start", "string"))
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    counted = strings.join(twice, "string").groupBy("anchor", "span").agg(
        F.collect_list(F.col("start").cast("long") * 256).alias("runs")
    )
    decided = ordered.unionByName(counted)
    whole = F.array(F.col("place"))
    shifted = F.transform("runs", lambda r: r + F.shiftleft(F.shiftright("place", 8), 8))
    ranges = (
        pieces.join(kinds.select("anchor", "span", "n"), ["anchor", "span"]).join(decided, ["anchor", "span"], "left")
        .select("id", F.explode(F.when(F.col("n") > 1, whole).otherwise(shifted)).alias("range"))
        .groupBy("id").agg(F.collect_list("range").alias("more"))
    )
    last = undecided.join(ranges, "id", "left")
    every = F.concat("sure", F.coalesce("more", F.array().cast("array<bigint>")))
    return first.where("not open").select("id", "v").unionByName(last.select("id", finish("text", every).alias("v")))


def removal_digest(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: bytes, removed bytes, removed runs, and the SHA-256 of what is left."""
    found = repeated_ranges(docs, F.arrow_udf(_digest, _DIGEST).asNondeterministic(), key, text)
    return found.select(F.col("id").alias("doc_id"), "v.*")


def _text_left(text: pa.Array, ranges: pa.Array) -> pa.Array:
    cut = _cut(text, ranges)
    kept = [k.decode("utf-8", "ignore") for k in cut.field("kept").to_pylist()]
    names = ["n_bytes", "n_removed", "n_spans"]
    return pa.StructArray.from_arrays([*(cut.field(n) for n in names), pa.array(kept, pa.string())], names=[*names, "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: bytes, removed bytes, removed runs, and ``kept``, the text that is left.

    Characters of which a cut leaves only some bytes go as well.
    """
    finish = F.arrow_udf(_text_left, "n_bytes long, n_removed long, n_spans long, kept string").asNondeterministic()
    found = repeated_ranges(docs, finish, key, text)
    return found.select(F.col("id").alias("doc_id"), "v.*")
