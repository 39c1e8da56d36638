"""Retraining with the feed: which rows train and test, and which model stays."""

import os

import pytest

from linksign.operators import models as ML
from linksign.plans import refresh as R
from linksign.plans.training import link_examples
from linksign.sources.links import read_table
from tests.conftest import tables

D = tables("sf0.01")


@pytest.mark.parametrize("n,percent", [(0, 30), (1, 30), (10, 30), (101, 30), (7, 100)])
def test_start_of_last(spark, n, percent):
    offsets = [3 * i + 5 for i in range(n)]
    rows = spark.createDataFrame([(x,) for x in reversed(offsets)], "offset_id bigint").repartition(4)
    last = -(-n * percent // 100)
    assert R.start_of_last(rows, "offset_id", percent) == (offsets[n - last] if n else None)


def test_model_in_force(spark, scratch):
    """Made-up links whose sign follows the first property; in the old ones it does so the wrong way round."""
    def rows(signs, start):
        return [(start + i, int((i % 10 > 4) == signs), [float(i % 10)] + [0.0, 1.0]) for i in range(100)]

    def examples(data):
        return ML.vectorize(spark.createDataFrame(data, "offset_id bigint, label int, features array<double>"))

    few = ML.RunSettings(max_iter=5)
    old, news = examples(rows(False, 0)[:50]), examples(rows(True, 0) + rows(True, 100))
    for name, known, kept in (("better", old, "refreshed"), ("equal", news, "stored")):
        path = os.path.join(scratch, name)
        report = {r.model: r for r in R.refresh_model(known, news, path, few).collect()}
        assert [m for m, r in report.items() if r.kept] == [kept]
        area = report[kept].auc_score
        scored = ML.score(R.current_model(spark, path), news, keep=["label"])
        assert R.exact_auc(scored).first()[0] == pytest.approx(area) == 1.0
    with pytest.raises(ValueError):
        R.refresh_model(old.where("label = 0"), news, os.path.join(scratch, "one-class"), few)
