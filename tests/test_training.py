"""Laws and floors of the training jobs at scale 0.01."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from linksign.operators import models as ML
from linksign.operators.ranking import exact_auc
from linksign.plans import runs, training as TR
from tests.conftest import tables

D = tables("sf0.01")


@pytest.fixture(scope="module")
def examples(spark):
    ex = TR.link_examples(spark, D)
    yield ex
    ex.unpersist()


def test_logistic_gradient_and_floor(spark, examples):
    model = ML.fit(TR.DEFAULT, examples)
    out = model.transform(examples).select(
        "label", "weight", vector_to_array(ML.SCALED).alias("x"),
        vector_to_array("probability")[1].alias("p"),
    ).toPandas()
    x = np.vstack(out.x.values)
    w, y, p = out.weight.values, out.label.values, out.p.values
    grad = np.concatenate([[np.sum(w * (p - y))], (w * (p - y)) @ x]) / w.sum()
    assert np.max(np.abs(grad)) < 1e-4
    const = np.where(x.max(axis=0) == x.min(axis=0))[0]
    coef = ML.classifier_stage(model).coefficients.toArray()
    assert all(coef[j] == 0.0 for j in const)
    sc = ML.score(model, examples, keep=["label"])
    assert exact_auc(sc).first().auc_score >= 0.80


def test_elastic_net_is_sparse(spark):
    rows = TR.train_elastic_net(spark, D).collect()
    slopes = [r.coefficient for r in rows if r.term != "intercept"]
    assert len(rows) == 87 and sum(1 for c in slopes if c == 0.0) >= 10


def test_forest_importances(spark):
    rows = TR.train_forest(spark, D).collect()
    imp = [r.importance for r in rows]
    assert len(imp) == 86 and min(imp) >= 0 and abs(sum(imp) - 1) < 1e-9


def test_report_laws(spark):
    r = TR.sign_report_logistic(spark, D).first()
    assert r.valid_rows == r.train_rows + r.tp + r.fp + r.tn + r.fn
    assert r.test_rows == r.tp + r.fp + r.tn + r.fn
    assert r.auc_score >= 0.80 and r.model == "logistic_regression"
    f = TR.sign_report_forest(spark, D).first()
    assert f.auc_score >= 0.75 and f.valid_rows == r.valid_rows


def test_crossval_folds(spark):
    rows = {r.fold: r for r in TR.sign_report_crossval(spark, D).collect()}
    assert set(rows) == {0, 1, 2, 3, 4}
    n_train = rows[0].fit_rows
    assert sum(rows[f].eval_rows for f in range(1, 5)) == n_train
    assert all(rows[f].fit_rows + rows[f].eval_rows == n_train for f in range(1, 5))
    assert all(r.auc_score >= 0.78 for r in rows.values()), rows


def test_grid_picks_one(spark):
    rows = TR.cross_validate_grid(spark, D).collect()
    assert len(rows) == 6 and sum(r.chosen for r in rows) == 1
    best = max(r.mean_auc for r in rows)
    chosen = [r for r in rows if r.chosen][0]
    assert chosen.mean_auc == best and chosen.mean_auc >= 0.78


def test_iteration_caps(spark):
    rows = sorted(TR.iteration_cap_sweep(spark, D).collect(), key=lambda r: r.max_iter)
    assert [r.max_iter for r in rows] == [1, 10, 100, 1000]
    assert all(r.iterations <= r.max_iter for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert b.train_loss <= a.train_loss + 1e-6
    assert all(r.auc_score >= 0.80 for r in rows if r.max_iter >= 100)


def test_settings_sweep(spark):
    rows = {r.config_id: r for r in TR.settings_sweep(spark, D).collect()}
    assert len(rows) == 16
    assert rows[114].status == "invalid_model" and rows[115].status == "invalid_model"
    assert rows[116].status == "invalid_param" and rows[116].auc_score is None
    for r in rows.values():
        if r.status == "ok":
            assert r.sampled_rows == r.train_rows + r.test_rows
            if r.model_type == "logistic_regression" and r.iterations is not None:
                assert 1 <= r.iterations
    ok_big = [r for r in rows.values() if r.status == "ok" and r.sampled_rows >= 2000]
    assert ok_big and all(r.auc_score >= 0.75 for r in ok_big)


def test_score_links_floor(spark):
    sc = TR.score_links(spark, D)
    assert exact_auc(sc).first().auc_score >= 0.80


def test_saved_run_refuses_overwrite(spark, scratch):
    out = os.path.join(scratch, "runs")
    path = runs.save_run(spark, D, out)
    name = TR.DEFAULT.run_name()
    assert name.startswith("model_reg0.0_elast0.8_N10000000") and name in path
    preds = spark.read.parquet(path)
    assert preds.columns == ["run_name", "post_id", "label", "score", "prediction"]
    with pytest.raises(Exception):
        runs.save_run(spark, D, out)
    runs.save_run(spark, D, out, overwrite=True)


def test_run_names_differ_by_any_parameter():
    a = TR.DEFAULT.run_name()
    assert a != TR.DEFAULT.with_(model_type="random_forest").run_name()
    assert a != TR.DEFAULT.with_(num_trees=50).run_name()
    assert a != TR.DEFAULT.with_(fraction=0.5).run_name()


def test_ingest_accounts_for_every_row(spark, scratch):
    from linksign.sources.links import read_link_tables

    paths = runs.ingest_to(spark, D, os.path.join(scratch, "ingest"))
    n_in = read_link_tables(spark, D).count()
    n_ok = spark.read.parquet(paths["links"]).count()
    n_bad = spark.read.parquet(paths["quarantine"]).count()
    assert n_ok + n_bad == n_in and n_bad > 0


def test_unknown_model_raises():
    with pytest.raises(ValueError):
        ML.classifier(TR.DEFAULT.with_(model_type="Random_Forest "))


def test_crossval_by_settings(spark):
    rows = TR.crossval_by_settings(spark, D).collect()
    by = {}
    for r in rows:
        by.setdefault(r.config_id, {})[r.fold] = r
    asked = spark.read.parquet(os.path.join(D, "run_settings.parquet")).where("cross_val and folds >= 2 and reg_param is not null")
    folds = {r.config_id: r.folds for r in asked.where("model_type in ('logistic_regression', 'random_forest')").collect()}
    assert {c: len(f) - 1 for c, f in by.items()} == folds and folds
    for parts in by.values():
        train = parts[0].fit_rows
        assert sum(r.eval_rows for f, r in parts.items() if f) == train
        assert all(r.fit_rows + r.eval_rows == train for f, r in parts.items() if f)
    assert all(r.auc_score >= 0.70 for r in rows if r.fit_rows >= 2000)


def test_explanations_add_up(spark):
    import math

    from linksign.plans.explanations import explain_negative_links

    rows = explain_negative_links(spark, D).collect()
    rest = [math.log(r.score / (1 - r.score)) - sum(r.pushes) for r in rows if 0 < r.score]
    assert max(rest) - min(rest) < 1e-6
    for r in rows:
        assert r.score <= 0.5 and len(r.pushes) == 86
        assert r.reasons == sorted(range(1, 87), key=lambda i: (r.pushes[i - 1], i))[:3]
    labels = {r.label: r["count"] for r in TR.link_examples(spark, D, persist=False).groupBy("label").count().collect()}
    assert sum(r.label == 0 for r in rows) >= 0.7 * labels[0] and sum(r.label == 1 for r in rows) <= 0.3 * labels[1]
