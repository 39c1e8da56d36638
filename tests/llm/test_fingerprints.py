"""Fingerprint likeness against the true share of common shingles."""

import random

import pytest
from pyspark.sql import functions as F

from linksign.llm.fingerprints import BINS, as_text, fingerprint, likeness
from tests.llm.odd import no_documents, odd_documents


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_is_near_the_true_share(spark):
    rng = random.Random(11)
    pairs = []
    for n in (3, 8, 20, 60, 200, 700, 3000):
        for share in (0.0, 0.3, 0.6, 0.9, 1.0):
            for _ in range(12):
                a = [f"w{rng.randrange(10**6)}" for _ in range(n)]
                cut = round(n * share)
                b = a[:cut] + [f"w{rng.randrange(10**6)}" for _ in range(n - cut)]
                pairs.append((" ".join(a), " ".join(b).upper()))
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select("*", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    errors = []
    for r in df.select("*", likeness("x", "y").alias("near"), likeness("y", "x").alias("back")).collect():
        a, b = shingles(r.a), shingles(r.b)
        true = len(a & b) / len(a | b)
        assert r.near == r.back and 0 <= r.near <= 1
        if true == 1:
            assert r.near == 1 and r.x == r.y
        # Texts with few shingles fill most bins with copies, so they are measured less finely.
        if len(a | b) >= 100:
            errors.append(r.near - true)
            assert abs(r.near - true) < 5 * 0.034
    assert abs(sum(errors) / len(errors)) < 0.01


def test_odd_texts(spark):
    rows = odd_documents(spark).select("text", fingerprint("text").alias("p")).withColumn("hex", as_text("p")).collect()
    for r in rows:
        assert len(r.hex) == (BINS if (r.text or "").strip(" \t\n") else 0)
    assert no_documents(spark).select(fingerprint("text")).count() == 0
    empty, text = fingerprint(F.lit(None).cast("string")), fingerprint(F.lit("one two three"))
    found = spark.range(1).select(likeness(empty, empty), likeness(empty, text), likeness(text, text)).first()
    assert tuple(found) == (1.0, 0.0, 1.0)


def test_no_python_on_executors(spark):
    plan = odd_documents(spark).select(fingerprint("text"))._jdf.queryExecution().toString()
    assert "EvalPython" not in plan and "InArrow" not in plan
