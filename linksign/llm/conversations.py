"""Repair of conversations whose turns are damaged or out of order.

A repaired conversation may open with a system turn, and then the user and the
assistant take turns, the assistant last.  Each turn is kept, given another role
or deleted, and empty turns can be inserted; the cheapest edits are chosen.

The edits come from a lightest derivation: an item says how far the turns are
read and what the conversation so far ends with, each possible edit derives a new
item from one, and an agenda pops the lightest item first.  Weights are the cost
and then the edits' initials, neither of which gets less by another edit, so a
popped item is final and the search ends with the first complete one.

Rows without a turn number come first; rows of the same turn are ordered by role
and text.  Null roles and texts count as empty, repeated rows as duplicates, and a
null key as a conversation of its own.  A task reads a conversation as a stream:
of its turns it keeps one byte each, and no text, so very long ones are no
exception.  Empty tables give empty results, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksign.llm.storage import stored

DELETE, REROLE, INSERT, UNFINISHED = 3, 2, 2, 1

#: What a repaired conversation can end with so far: nothing, the system, the user, the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_KEEP = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that an inserted or changed turn must have after each state.
_DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

#: One letter per turn: the role's initial (``o`` for others), and after it the fault.
_INITIALS, _FAULTS = "suao", ("fine", "truncated", "duplicate", "blank")
CODES = {(role, fault): "sSbkuUclaAdmoOen"[4 * i + j] for i, role in enumerate(_INITIALS) for j, fault in enumerate(_FAULTS)}
_MEANING = {code: meaning for meaning, code in CODES.items()}
_LEGAL = ("su", "ua", "au")
_BLOCK = 64

_SPACE = "[\\x20\\x09-\\x0D]"


def _edits(state: int, code: str) -> Iterator[tuple[int, str, int]]:
    """Cost, initial and next state of everything that can be done with a turn."""
    role, fault = _MEANING[code]
    yield DELETE, "D", state
    if fault in ("fine", "truncated"):
        extra = UNFINISHED if fault == "truncated" else 0
        yield REROLE + extra, "R", _DUE[state]
        if (state, role) in _KEEP:
            yield extra, "K", _KEEP[state, role]


@lru_cache(1 << 16)
def derive(codes: str, start: int, goals: tuple[int, ...]) -> dict[int, tuple[int, str]]:
    """Lightest edits of some turns after state ``start``: cost and initials per final state.

    Stops with the first of ``goals`` that is complete if there are two of them,
    the whole conversation's ends, and else when all are known.
    """
    agenda, final, found = [(0, "", 0, start)], set(), {}
    wanted = 1 if len(goals) == 2 else len(goals)
    while agenda:
        cost, audit, at, state = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(codes) and state in goals:
            found[state] = cost, audit
            if len(found) == wanted:
                break
        heapq.heappush(agenda, (cost + INSERT, audit + "I", at, _DUE[state]))
        if at < len(codes):
            for more, letter, after in _edits(state, codes[at]):
                heapq.heappush(agenda, (cost + more, audit + letter, at + 1, after))
    return found


def _joined(left: dict, right: dict) -> dict:
    """Derivations over two neighbouring runs of turns, from those over each."""
    out: dict = {}
    for (p, q), (cost, audit) in left.items():
        for (start, end), (more, rest) in right.items():
            if start == q:
                out[p, end] = min(out.get((p, end), (float("inf"), "")), (cost + more, audit + rest))
    return out


def cheapest_repair(codes: str) -> tuple[int, str]:
    """Cost and edits of a conversation given as one letter of :data:`CODES` per turn.

    Long conversations are derived in runs of turns, from every state to every
    state, and neighbouring runs are joined pair by pair, so that the time grows
    with their length and not with its square.
    """
    if len(codes) <= _BLOCK:
        return min(derive(codes, NOTHING, (NOTHING, ASSISTANT)).values())
    every = (NOTHING, SYSTEM, USER, ASSISTANT)
    runs = [
        {(p, q): w for p in every for q, w in derive(codes[i : i + _BLOCK], p, every).items()}
        for i in range(0, len(codes), _BLOCK)
    ]
    while len(runs) > 1:
        runs = [reduce(_joined, runs[i : i + 2]) for i in range(0, len(runs), 2)]
    return min(runs[0][NOTHING, end] for end in (NOTHING, ASSISTANT) if (NOTHING, end) in runs[0])


def _illegal(codes: str) -> int:
    roles = "".join(_MEANING[c][0] for c in codes)
    return max(len(roles) - 1, 0) - sum(roles.count(pair) for pair in _LEGAL)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows of sorted batches by their first column, each group as a stream to be read in turn."""
    from itertools import groupby

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded length and text size."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == size or weight > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _turns(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    return rows.select(
        F.col(key).cast("long").alias("key"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _in_order(df: DataFrame, *first: str) -> DataFrame:
    """All rows of a conversation in one task, in order."""
    return df.repartition("key").sortWithinPartitions("key", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def _code(fault: Column) -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*_INITIALS[:3]), initial).otherwise("o")
    table = F.create_map(*(F.lit(x) for (r, f), code in CODES.items() for x in (f"{r} {f}", code)))
    return table[F.concat(known, F.lit(" "), fault)]


def find_repairs(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Returns ``key``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` successions of roles, the repair's ``cost`` and
    its ``audit``: one initial per edit in order, of keep, rerole, delete and insert.
    Turns are compared by role and a digest of their text.
    """
    last = F.regexp_extract("text", f"([^\\x20\\x09-\\x0D]){_SPACE}*\\z", 1)
    alike = _turns(rows, key, turn, role, text).groupBy("key", "turn", "role", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.first(last).alias("last")
    )
    # The least turn with a role and text has the original; with a null turn it comes first.
    first = alike.groupBy("key", "role", "digest").agg(F.min(F.struct("turn")).alias("original"))
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("key", "role", "digest")]
    turns = alike.alias("t").join(first.alias("f"), same).select("t.*", "original")
    fault = (
        F.when(F.col("last") == "", "blank").when(~F.col("turn").eqNullSafe(F.col("original.turn")), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("fine")
    )
    further = F.when(F.col("last") == "", "blank").otherwise("duplicate")
    coded = turns.select("key", "turn", "role", "digest", _code(fault).alias("code"), _code(further).alias("further"), "copies")
    coded = _in_order(coded).select("key", "turn", "code", "further", "copies")

    def repair(batches):
        for name, group in _runs(batches):
            codes, least, most, numbers = bytearray(), None, None, 0
            for _, number, code, further, copies in group:
                codes += (code + further * (copies - 1)).encode()
                if number is not None and number != most:
                    least, most, numbers = number if least is None else least, number, numbers + 1
            codes = codes.decode()
            count = {fault: sum(codes.count(CODES[r, fault]) for r in _INITIALS) for fault in _FAULTS}
            cost, audit = cheapest_repair(codes)
            yield (
                name, most - least + 1 - numbers if numbers else 0, count["blank"], count["duplicate"],
                count["truncated"], _illegal(codes), cost, audit,
            )

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([(n, pa.int64()) for n in ("key", *numbers)] + [("audit", pa.string())])
    found = coded.mapInArrow(lambda b: _batched(repair(b), schema), f"key long, {' long, '.join(numbers)} long, audit string")
    return found.withColumnRenamed("key", key)


def repaired_turns(
    rows: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: ``key``, ``place`` (from 0), ``role`` and ``text``.

    ``repairs`` is what :func:`find_repairs` returns for the same rows.  The turns
    of a conversation follow each other in order within one partition.
    """
    turns = _turns(rows, key, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select(F.col(key).alias("key"), "audit")
    both = turns.unionByName(audits, allowMissingColumns=True)
    both = _in_order(both.withColumn("is_turn", F.col("audit").isNull()), "is_turn").select("key", "audit", "role", "text")

    def edit(batches):
        for name, group in _runs(batches):
            audit, at, state, place = next(group)[1], 0, NOTHING, 0
            for _, _, role_, text_ in group:
                while audit[at] == "I":
                    state = _DUE[state]
                    yield name, place, _ROLES[state], ""
                    at, place = at + 1, place + 1
                if audit[at] != "D":
                    if audit[at] == "R":
                        state = _DUE[state]
                        role_ = _ROLES[state]
                    else:
                        state = _KEEP[state, role_[:1]]
                    yield name, place, role_, text_
                    place += 1
                at += 1
            for _ in audit[at:]:  # insertions at the end
                state = _DUE[state]
                yield name, place, _ROLES[state], ""
                place += 1

    schema = pa.schema([("key", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    out = both.mapInArrow(lambda b: _batched(edit(b), schema), "key long, place long, role string, text string")
    return out.withColumnRenamed("key", key)


def conversation_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation of :func:`repaired_turns`, written as lines of ``role:text``."""
    def digest(batches):
        for name, group in _runs(batches):
            sha = hashlib.sha256()
            for n, (_, role, text) in enumerate(group):
                sha.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            yield name, sha.hexdigest()

    schema = pa.schema([("key", pa.int64()), ("sha256", pa.string())])
    out = repaired.select(key, "role", "text").mapInArrow(lambda b: _batched(digest(b), schema), "key long, sha256 string")
    return out.withColumnRenamed("key", key)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of every conversation of a ``conversations`` table."""
    repairs = stored(find_repairs(rows), "conversation-repairs")
    digests = conversation_digests(repaired_turns(rows, repairs))
    joined = repairs.alias("r").join(digests.alias("d"), F.col("r.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    return joined.select("r.*", F.coalesce("d.sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
