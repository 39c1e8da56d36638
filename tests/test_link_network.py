"""History features, page rank, signed triangles and correlations against plain computations."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from linksign.operators.correlation import feature_correlations
from linksign.operators.history import with_earlier_totals
from linksign.operators import network
from linksign.operators.network import page_rank, ties, triangle_counts
from tests.conftest import tables


def test_history_sees_only_earlier_seconds(spark):
    rows = [("a", "2020-01-01 00:00:00", 1), ("a", "2020-01-01 00:00:00", 1), ("a", "2020-01-01 23:59:59", 0),
            ("a", "2020-01-02 00:00:00", 1), ("b", "2020-01-02 00:00:00", 1), (None, "2020-01-02 00:00:00", 1)]
    events = spark.createDataFrame(rows, "who string, at string, x int").withColumn("at", F.col("at").cast("timestamp_ntz"))
    seen = with_earlier_totals(events, ["who"], "at", {"n": F.lit(1), "total": F.col("x")})
    got = sorted((r.who or "", str(r["at"]), r.n, r.total) for r in seen.collect())
    assert [g[2:] for g in got] == [(0, 0), (0, 0), (0, 0), (2, 2), (3, 2), (0, 0)]


def solved_ranks(pairs):
    """The exact scores by solving the linear system."""
    names = sorted({x for p in pairs for x in p})
    n, at = len(names), {x: i for i, x in enumerate(names)}
    counts = np.zeros((n, n))
    for u, v in pairs:
        counts[at[v], at[u]] += 1
    out = counts.sum(0)
    move = np.where(out > 0, counts / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n)))), counts.sum(1), at


def test_page_rank_of_slowly_mixing_and_empty_networks(spark):
    # Two rings joined by one link, with a dead end: scores move slowly between the parts.
    ring = [(f"a{i}", f"a{(i + 1) % 9}") for i in range(9)] + [(f"b{i}", f"b{(i + 1) % 5}") for i in range(5)]
    pairs = [*ring, ("a0", "b0"), ("a3", "end"), ("a3", "end"), ("self", "self")]
    links = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.score for r in page_rank(links).collect()}
    want, _, _ = solved_ranks(pairs[:-1])
    assert got.keys() == want.keys()
    assert all(abs(got[v] - s) <= 5e-4 * s for v, s in want.items())
    assert abs(sum(got.values()) - 1) < 1e-6
    assert page_rank(links.where("src = dst")).count() == 0


def test_triangles_around_a_hub(spark):
    rng = np.random.default_rng(5)
    names = [f"n{i}" for i in range(25)]
    pairs = [("hub", x) for x in names] + [tuple(rng.choice(names, 2)) for _ in range(90)]
    links = [(str(a), str(b), bool(rng.random() < 0.3)) for a, b in pairs for _ in range(rng.integers(1, 3))]
    tie = {}
    for a, b, negative in links:
        if a != b:
            tie[frozenset((a, b))] = tie.get(frozenset((a, b)), False) or negative
    want = [0] * 4
    for three in itertools.combinations(["hub", *names], 3):
        sides = [frozenset(p) for p in itertools.combinations(three, 2)]
        if all(s in tie for s in sides):
            want[sum(tie[s] for s in sides)] += 1
    signed = spark.createDataFrame(links, "src string, dst string, negative boolean")
    swapped = signed.selectExpr("dst as src", "src as dst", "negative")
    for table in (signed, swapped):
        row = triangle_counts(ties(table)).first()
        assert row.triangles == want
        assert (row.ties, row.negative_ties) == (len(tie), sum(tie.values()))
    none = triangle_counts(ties(signed.where("src = dst"))).first()
    assert none.triangles == [0] * 4 and none.ties == 0


def test_triangle_tasks_grow_with_open_pairs(spark, monkeypatch, capsys):
    monkeypatch.setattr(network, "OPEN_PAIRS_A_TASK", 10)
    all_tied = spark.createDataFrame([(f"n{a}", f"n{b}", False) for a, b in itertools.combinations(range(12), 2)], "src string, dst string, negative boolean")
    found = triangle_counts(ties(all_tied))
    assert found.first().triangles == [220, 0, 0, 0]
    found.explain()
    assert "hashpartitioning(low#" in (plan := capsys.readouterr().out) and ", 22), REPARTITION_BY_NUM" in plan


def test_correlations_of_extreme_features(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3)) @ np.array([[1, 0.5, 0], [0, 1, 0.2], [0, 0, 1]])
    factors = np.array([1e300, 1e-250, 3.0])
    rows = [([*map(float, v * factors), 0.1, float(1e9 + v[0])],) for v in x]
    df = spark.createDataFrame(rows, "f array<double>").repartition(7)
    got = {(r.feature_a, r.feature_b): r.correlation for r in feature_correlations(df, "f", 5).collect()}
    want = np.corrcoef(x.T)
    for a, b in [(1, 2), (1, 3), (2, 3)]:
        assert abs(got[a, b] - want[a - 1, b - 1]) < 1e-9
    assert got[1, 4] is None and got[4, 5] is None
    assert abs(got[1, 5] - 1) < 1e-9
    for few in (df.limit(1), df.limit(0)):
        rows = feature_correlations(few, "f", 5).collect()
        assert len(rows) == 10 and all(r.correlation is None for r in rows)
