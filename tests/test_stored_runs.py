"""Stored-run evaluation jobs against their SQL statements."""

import pytest

from linksign.plans import stored_runs as S
from tests.conftest import tables
from tests.oracle import assert_matches, duck

CASES = [
    (S.confusion_counts, S.CONFUSION_COUNTS_SQL),
    (S.classification_rates, S.CLASSIFICATION_RATES_SQL),
    (S.accuracy_by_run, S.ACCURACY_BY_RUN_SQL),
    (S.auc_hard, S.AUC_HARD_SQL),
    (S.auc_score, S.AUC_SCORE_SQL),
    (S.run_metrics, S.RUN_METRICS_SQL),
    (S.confusion_crosstab, S.CONFUSION_CROSSTAB_SQL),
    (S.confusion_matrix_long, S.CONFUSION_MATRIX_LONG_SQL),
    (S.threshold_sweep, S.THRESHOLD_SWEEP_SQL),
    (S.roc_curve, S.ROC_CURVE_SQL),
    (S.calibration_deciles, S.CALIBRATION_DECILES_SQL),
    (S.run_name_collisions, S.RUN_NAME_COLLISIONS_SQL),
    (S.preview_predictions, S.PREVIEW_PREDICTIONS_SQL),
    (S.filter_by_outcome, S.FILTER_BY_OUTCOME_SQL),
    (S.errors_by_source, S.ERRORS_BY_SOURCE_SQL),
    (S.compare_runs, S.COMPARE_RUNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_matches(job(spark, tables(scale)), sql, tables(scale))


def _exact_auc(con):
    return dict(con.execute(S.AUC_SCORE_SQL).fetchall())


def test_binned_auc_close_to_exact(spark):
    d = tables("sf0.01")
    exact = _exact_auc(duck(d))
    got = {r.config_id: r.auc_approx for r in S.approx_auc_binned(spark, d).collect()}
    assert set(got) == {k for k, v in exact.items() if v is not None}
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.01


def test_score_quantiles_within_rank_error(spark):
    d = tables("sf0.01")
    con = duck(d)
    for r in S.approx_score_quantiles(spark, d).collect():
        scores = sorted(
            x for (x,) in con.execute(
                "SELECT score FROM saved_scores WHERE config_id = ?", [r.config_id]
            ).fetchall()
        )
        n = len(scores)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = max(int(-(-p * n // 1)), 1)
            ranks = [i + 1 for i, s in enumerate(scores) if s == v]
            assert ranks, v
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_roc_curve_laws(spark):
    rows = S.roc_curve(spark, tables("sf0.01")).orderBy("config_id", "score").collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.config_id, []).append(r)
    for pts in by_run.values():
        assert pts[0].tpr in (1.0, None) and pts[0].fpr in (1.0, None)
        for a, b in zip(pts, pts[1:]):
            assert a.tpr is None or b.tpr <= a.tpr
            assert a.fpr is None or b.fpr <= a.fpr
