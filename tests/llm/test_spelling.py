"""Near words, forms and roots against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linksign.llm import spelling as S
from tests.llm.odd import no_documents, odd_documents


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    n = {w: k for w, k in Counter(words).items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("block", [S.BLOCK_WORDS, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(S, "BLOCK_WORDS", block)
    rng = random.Random(2)
    letters = "abcé\U0001f600"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(4, 8))) for _ in range(300)]
    words = [w for w in made for _ in range(rng.choice([1, 3, 4, 7, 9, 20, 45, 100]))]
    # A chain of forms, each twice as frequent as the one before; equal frequencies.
    chain = ["longword" + "z" * i for i in range(6)]
    words += [w for i, w in enumerate(chain) for _ in range(3 * 2**i)] + ["aaaaab"] * 8 + ["aaaaac"] * 8 + ["aaaaaa"] * 3
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in [*words, None]], "word string")
    got = [tuple(r) for r in S.spelling_variants(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(words)
    assert any(r[2] == chain[-1] and r[0] == chain[0] for r in got)


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_odd_texts(spark, make):
    words = make(spark).select(F.explode(F.split("text", " ")).alias("text"), "score", "v")
    rows = S.spelling_variants(words, "text", least=1).collect()
    assert all(r.n >= 1 and len(r.word) >= 5 for r in rows)
