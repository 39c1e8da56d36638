"""Repairs of conversations against an exhaustive search over edits."""

import hashlib
import itertools
import random
import re

import pytest

from linksign.llm import conversations as C
from tests.llm.odd import no_documents, odd_documents

SHAPE = re.compile(r"(s?(ua)+)?")


def exhaustive(turns):
    """Cheapest (cost, audit, conversation) of (role, text) turns, trying all edits with up to four insertions."""
    seen, faults = set(), []
    for turn in turns:
        solid = turn[1].strip(" \t\n\r\v\f")
        faults.append("blank" if not solid else "duplicate" if turn in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add(turn)
    best = None
    choices = [[("D", None, 3)] + ([] if f in ("blank", "duplicate") else [
        ("K", turn, f == "truncated"), *(("R", (r, turn[1]), 2 + (f == "truncated")) for r in ("user", "assistant"))
    ]) for turn, f in zip(turns, faults)]
    empty = [("I", (r, ""), 2) for r in ("user", "assistant")]
    slots = [[()] + [(e,) for e in empty] + list(itertools.product(empty, repeat=2))] * (len(turns) + 1)
    for edits in itertools.product(*choices):
        for inserted in itertools.product(*slots):
            if sum(map(len, inserted)) > 2:
                continue
            steps = [x for pair in zip(inserted, [(e,) for e in edits] + [()]) for part in pair for x in part]
            kept = [t for _, t, _ in steps if t]
            if SHAPE.fullmatch("".join(t[0][:1] for t in kept)):
                found = sum(c for *_, c in steps), "".join(s for s, *_ in steps), "\n".join(f"{r}:{t}" for r, t in kept)
                best = min(best or found, found)
    return faults, best


def test_matches_exhaustive_search(spark):
    rng = random.Random(7)
    # Invented turns with every kind of fault.
    texts = ["Fine.", "Fine.", "Really?", "cut off", "cut", " \t", ""]
    made = {i: [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 5))]
            for i in range(60)}
    rows = [(i, 2 * n, r, t) for i, turns in made.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in C.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got.keys() == made.keys()
    for i, turns in made.items():
        faults, (cost, audit, text) = exhaustive(turns)
        r = got[i]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert r.gaps == len(turns) - 1


def test_long_conversations_equal_one_agenda():
    rng = random.Random(1)
    for n in (65, 130, 400):
        codes = "".join(rng.choice(list(C.CODES.values())) for _ in range(n))
        whole = C.derive(codes, C.NOTHING, (C.NOTHING, C.ASSISTANT))
        assert C.cheapest_repair(codes) == min(whole.values())


def test_turn_numbers_and_repeated_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 9, "user", "Hi."), (1, 9, "user", "Hi."),
            (2, None, "user", None), (None, 3, "user", "Alone.")]
    found = C.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in found.collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].cost, got[1].audit) == (3, 2, 6, "KKDD")
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "D")
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[None].audit == "KI"


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_odd_rows(spark, make):
    rows = make(spark).selectExpr("v as conv_id", "doc_id as turn", "source as role", "text", "score", "kept")
    found = C.repair_conversations(rows)
    assert found.count() == rows.select("conv_id").distinct().count()
