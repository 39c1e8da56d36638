"""Work that several fits have in common is done once, with the same results."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from linksign.functions.text import NUMBERS_PATTERN_JVM
from linksign.operators import models as ML
from linksign.operators.validation import check_links
from linksign.plans import training as TR


@pytest.fixture
def examples(spark):
    """400 made-up rows with two features, of which both bear on the label."""
    def draw(k):
        return F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 1000

    rows = spark.range(400).select("id", draw(1).alias("a"), draw(2).alias("b"))
    return rows.select(
        F.when(F.col("a") + F.col("b") / 2 + draw(3) > 1.25, 1).otherwise(0).alias("label"),
        F.when(draw(4) < 0.7, "train").otherwise("test").alias("split"),
        (F.col("id") % 2 + 1).cast("int").alias("fold"), draw(5).alias("u_sample"),
        array_to_vector(F.array("a", "b")).alias(ML.RAW),
    ).persist()


def counted(monkeypatch, module, name):
    """The list that gets an entry for every call of a function."""
    calls, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *a, **k: calls.append(1) or real(*a, **k))
    return calls


def test_property_text_is_matched_once(spark):
    links = spark.createDataFrame([("-1", ",".join(["0.5"] * 86))], "link_sentiment string, properties string")
    checked = check_links(links)
    assert checked._jdf.queryExecution().optimizedPlan().toString().count(NUMBERS_PATTERN_JVM) == 1
    assert [(r.label, r.reason, len(r.props)) for r in checked.collect()] == [(0, None, 86)]


def test_forest_keeps_the_node_of_each_row(examples):
    forest = TR.DEFAULT.with_(model_type="random_forest", num_trees=5)
    kept = ML.pipeline(forest)
    walked = ML.pipeline(forest)
    assert kept.getStages()[-1].getCacheNodeIds()
    walked.getStages()[-1].setCacheNodeIds(False)
    trees = [p.fit(examples).stages[-1].toDebugString.split("\n", 1)[1] for p in (kept, walked)]
    assert trees[0] == trees[1]


def test_candidates_of_a_fold_share_weights_and_scaler(examples, monkeypatch):
    shares = counted(monkeypatch, ML, "positive_share")
    candidates = [TR.DEFAULT, TR.DEFAULT.with_(reg=0.01)]
    held = TR._fold_fits(examples, candidates, [1, 2])
    assert len(shares) == 2
    for i, s in enumerate(candidates):
        alone = ML.score(ML.fit(s, examples.where("fold <> 1")), examples.where("fold = 1"), keep=["label"])
        together = held.where((F.col("candidate") == i) & (F.col("fold") == 1))
        assert sorted(r.score for r in together.collect()) == pytest.approx(sorted(r.score for r in alone.collect()), abs=1e-6)


def test_sets_that_differ_in_an_unused_cap_share_a_fit(spark, examples, monkeypatch):
    caps = {1: 1000, 2: 1_000_000, 3: 1}
    stored = spark.createDataFrame(
        [(c, "logistic_regression", 0.0, 0.8, cap, 5, 20, False, 4, 1.0) for c, cap in caps.items()],
        "config_id bigint, model_type string, reg_param double, elastic_param double, max_iter int, max_depth int, "
        "num_trees int, cross_val boolean, folds int, fraction double",
    )
    monkeypatch.setattr(TR, "read_table", lambda *_: stored)
    monkeypatch.setattr(TR, "link_examples", lambda *_: examples)
    fits = counted(monkeypatch, ML, "fit")
    rows = {r.config_id: r for r in TR.settings_sweep(spark, "").collect()}
    assert len(fits) == 2
    assert rows[1][1:] == rows[2][1:] and 1 < rows[1].iterations < 1000
    assert rows[3].iterations == 1 and rows[3].auc_score is not None
