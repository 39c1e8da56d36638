"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and one shorter
first piece; everything else stays whole.  Pieces are dealt into cells of
about ``CELL_TEXTS`` documents by a hash, and each cell is packed by itself:
pieces go where they fit most tightly, longest first, and then a local search
empties bins.  It takes the emptiest bin and moves documents out of it, or
exchanges one or two of them for one or two shorter ones, whichever shifts the
most tokens.  Bins are looked up by their room and by the lengths that they can
give back, so every bin and every pair is considered however many there are.
Every step increases the sum of squared fills, so the search ends: at the
smallest number of bins that the tokens allow, or when no exchange is left.

Null and empty texts are documents with the end token alone.  Repeated rows
are packed once each.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksign.llm.blocks import Block, text_function
from linksign.llm.bpe import codec, encoded_texts

SEQUENCE = 1024
END_TOKEN = 2
CELL_TEXTS = 16_384


def token_pieces(text: Column | str, vocabulary: str, size: int = SEQUENCE, end: int = END_TOKEN) -> Column:
    """Struct with ``pieces``: start, length and CRC-32 of the ids of every piece of a text."""
    stop = np.array([end], "<u4").tobytes()

    def compute(block: Block) -> list:
        bounds, starts, lengths, sums = [0], [], [], []
        for packed in encoded_texts(block, codec(vocabulary)):
            packed += stop
            n = len(packed) // 4
            cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
            starts += cuts[:-1]
            lengths += [b - a for a, b in zip(cuts, cuts[1:])]
            sums += [zlib.crc32(packed[4 * a : 4 * b]) for a, b in zip(cuts, cuts[1:])]
            bounds.append(len(starts))
        pieces = pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (starts, lengths, sums)], names=["start", "length", "crc"]
        )
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces)]

    return text_function(compute, "pieces array<struct<start:long,length:long,crc:long>>")(text)


def _best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of item numbers, longest items first, each into the fullest bin that takes it."""
    bins, by_room, rooms = [], [[] for _ in range(size + 1)], 0  # ``rooms`` has a bit for each room some bin has
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[k].append(item)
        else:
            room, k = size, len(bins)
            bins.append([item])
        if left := room - need:
            by_room[left].append(k)
            rooms |= 1 << left
    return bins


def _totals(items: list[int], lengths: list[int]) -> int:
    """A bit for each total length of none, one or two of the items."""
    one = two = 0
    for i in items:
        two |= one << lengths[i]
        one |= 1 << lengths[i]
    return 1 | one | two


def _with_total(items: list[int], total: int, lengths: list[int]) -> list[int]:
    """None, one or two of the items, of that total length."""
    seen = {0: None}
    for i in items if total else []:
        if total - lengths[i] in seen:
            other = seen[total - lengths[i]]
            return [i] if other is None else [other, i]
        seen.setdefault(lengths[i], i)
    return []


class _OpenBins:
    """Bins with room left, by their room and by the totals that they can give back."""

    def __init__(self) -> None:
        self.bins: dict[int, dict[int, set[int]]] = {}
        self.any: dict[int, int] = {}  # per room, the totals of all its bins together

    def add(self, k: int, room: int, totals: int) -> None:
        if room:
            self.bins.setdefault(room, {}).setdefault(totals, set()).add(k)
            self.any[room] = self.any.get(room, 0) | totals

    def remove(self, k: int, room: int, totals: int) -> None:
        alike = self.bins[room]
        alike[totals].remove(k)
        if not alike[totals]:
            del alike[totals]
            self.any[room] = 0
            for other in alike:
                self.any[room] |= other
        if not alike:
            del self.bins[room], self.any[room]

    def best_exchange(self, given: list[int], source_room: int) -> tuple[int, int, int, int] | None:
        """The exchange that shifts most: total given, total taken back, the other bin's room and its totals."""
        gain, best = 0, None
        for room in sorted(self.any, reverse=True):
            if room <= gain:
                break
            totals, least = self.any[room], max(gain, room - source_room)
            for total in given:
                skip = max(0, total - room)
                if possible := totals >> skip:
                    back = skip + (possible & -possible).bit_length() - 1
                    if total - back > least:
                        gain = least = total - back
                        best = total, back, room
                        if gain == room:
                            break
        if best:
            return *best, next(t for t in self.bins[best[2]] if t >> best[1] & 1)
        return None


def pack(lengths: np.ndarray, size: int = SEQUENCE) -> list[list[int]]:
    """Item numbers of each bin; no bin's lengths sum to more than ``size``."""
    bins, least = _best_fit(lengths, size), -(-int(lengths.sum()) // size)
    used = len(bins)
    if used == least:
        return bins
    lengths = lengths.tolist()
    rooms = [size - sum(lengths[i] for i in b) for b in bins]
    totals = [_totals(b, lengths) for b in bins]
    others = _OpenBins()
    for k in range(len(bins)):
        others.add(k, rooms[k], totals[k])
    moved = True
    while moved:
        moved, fruitless = False, set()  # bins with the same room and totals fail alike
        for source in sorted(range(len(bins)), key=lambda k: -rooms[k]):
            if not bins[source] or not rooms[source] or (rooms[source], totals[source]) in fruitless:
                continue
            others.remove(source, rooms[source], totals[source])
            while bins[source]:
                given = [n for n in range(1, totals[source].bit_length()) if totals[source] >> n & 1]
                found = others.best_exchange(given, rooms[source])
                if not found:
                    fruitless.add((rooms[source], totals[source]))
                    break
                total, back, room, alike = found
                k = next(iter(others.bins[room][alike]))
                others.remove(k, room, alike)
                there, here = _with_total(bins[source], total, lengths), _with_total(bins[k], back, lengths)
                bins[source] = [i for i in bins[source] if i not in there] + here
                bins[k] = [i for i in bins[k] if i not in here] + there
                rooms[source], rooms[k] = rooms[source] + total - back, room - total + back
                totals[source], totals[k] = _totals(bins[source], lengths), _totals(bins[k], lengths)
                others.add(k, rooms[k], totals[k])
                moved = True
                fruitless.clear()
            if bins[source]:
                others.add(source, rooms[source], totals[source])
            else:
                used -= 1
                if used == least:
                    return [b for b in bins if b]
    return [b for b in bins if b]


def pack_documents(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE
) -> DataFrame:
    """One row per piece: its document, place in the document, sequence and place in the sequence."""
    cells = F.lit(max(1, -(-docs.count() // CELL_TEXTS)))
    pieces = (
        docs.select(F.col(key).alias("doc_id"), token_pieces(text, vocabulary, size).alias("v"))
        .select("doc_id", F.pmod(F.xxhash64("doc_id", "v.pieces"), cells).alias("cell"), F.posexplode("v.pieces").alias("piece", "p"))
        .select("doc_id", "cell", "piece", "p.start", "p.length", F.col("p.crc").alias("ids_crc32"))
    )

    def fill(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins = pack(lengths, size)
        order = np.array([i for b in bins for i in b], np.int64)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        first = begins[np.searchsorted(number, np.arange(len(bins)))]
        sequence = (table["cell"][0].as_py() << 32) + number
        return (
            table.take(pa.array(order)).drop_columns(["cell"])
            .append_column("sequence_id", pa.array(sequence))
            .append_column("offset", pa.array(begins - first[number]))
        )

    key_type = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("cell").applyInArrow(
        fill, f"doc_id {key_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
