"""The backtest and the history features against plain counts, with floors of quality."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linksign.plans import over_time as O
from linksign.sources.links import read_link_tables
from tests.conftest import tables

D = tables("sf0.01")


def test_backtest(spark):
    rows = {r.period_start: r for r in O.backtest_by_half_year(spark, D).collect()}
    times = Counter()
    for r in O.timed_examples(read_link_tables(spark, D, positions=True)).select("at", "label").collect():
        times[r["at"].date().replace(month=1 if r["at"].month < 7 else 7, day=1), r.label] += 1
    assert sorted(rows) == sorted({p for p, _ in times})[1:]
    for p, r in rows.items():
        assert r.train_rows == sum(n for (q, _), n in times.items() if q < p)
        assert (r.test_negative, r.test_rows) == (times[p, 0], times[p, 0] + times[p, 1])
        if r.train_rows >= 2000 and r.test_rows >= 500:
            assert r.auc_score >= 0.75


def test_backtest_without_both_classes(spark):
    links = read_link_tables(spark, tables("sf0.001"), positions=True).where("link_sentiment = '1'")
    rows = O.backtest(O.timed_examples(links)).collect()
    assert rows and all(r.accuracy is None and r.auc_score is None for r in rows)


def test_history_of_each_link(spark):
    examples = O.timed_examples(read_link_tables(spark, tables("odd"), positions=True)).persist()
    rows = O.with_history(examples).select("source", "target", "at", "label", "history").collect()
    assert len(rows) == examples.count()
    by = {"source": defaultdict(list), "target": defaultdict(list)}
    for r in rows:
        for role in by:
            by[role][r[role]].append((r["at"], r.label))
    for r in rows[::7]:
        for role, (links, share) in (("source", r.history[:2]), ("target", r.history[2:])):
            past = [label for at, label in by[role][r[role]] if at < r["at"]]
            assert links == len(past) and abs(share - (past.count(0) / len(past) if past else 0)) < 1e-12
    examples.unpersist()


def test_history_lift(spark):
    rows = {r.features: r for r in O.history_lift_report(spark, D).collect()}
    a, b = rows["properties"], rows["properties_and_history"]
    valid = O.timed_examples(read_link_tables(spark, D, positions=True)).agg(F.count(F.lit(1))).first()[0]
    assert (a.train_rows, a.test_rows) == (b.train_rows, b.test_rows) and a.train_rows + a.test_rows == valid
    assert min(a.auc_score, b.auc_score) >= 0.78
