"""Evaluation of stored prediction runs (the ``saved_scores`` table).

Each run is one ``config_id``; every stored row counts, repeats included.
Counting metrics come from one aggregation per query; exact ROC figures use
the range-partitioned prefix sums of :mod:`linksign.operators.ranking`, so a
run holding most of the rows is still spread over many tasks.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view
named ``saved_scores``; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linksign.functions.text import name_key
from linksign.operators import metrics as M
from linksign.operators.ranking import binned_auc, class_counts, cumulative_below, exact_auc, roc_points
from linksign.session import stored
from linksign.sources.links import read_table

RUN = ["config_id"]
THRESHOLDS = tuple(round(k / 10, 1) for k in range(1, 10))
PREVIEW_RUN = 101
PREVIEW_ROWS = 25


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_scores")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True/false positives and negatives of each stored run."""
    c = M.outcome_counts(_scores(spark, tables_dir), RUN)
    return c.select("config_id", "tp", "fp", "tn", "fn")


def classification_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, TPR and FPR of each stored run; NULL on a zero denominator."""
    c = M.with_rates(M.outcome_counts(_scores(spark, tables_dir), RUN))
    return c.select("config_id", "precision", "recall", "tpr", "fpr")


def accuracy_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of correct predictions of each stored run."""
    c = M.with_rates(M.outcome_counts(_scores(spark, tables_dir), RUN))
    return c.select("config_id", "n_rows", "accuracy")


def auc_hard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the hard 0/1 predictions (balanced accuracy) of each run."""
    c = M.with_rates(M.outcome_counts(_scores(spark, tables_dir), RUN))
    return c.select("config_id", "auc_hard")


def auc_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of each run's continuous scores, ties counting half."""
    return exact_auc(_scores(spark, tables_dir), RUN)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every evaluation figure of each stored run in one row."""
    e = M.evaluate(_scores(spark, tables_dir), RUN)
    return e.select(
        "config_id", "n_rows", "tp", "fp", "tn", "fn", "accuracy",
        "precision", "recall", "fpr", "auc_hard", "auc_score",
    )


def confusion_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-by-prediction counts of each run, both prediction columns always present."""
    return M.crosstab(_scores(spark, tables_dir), RUN)


def confusion_matrix_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four actual-by-predicted cells of each run, zero-filled."""
    return M.confusion_cells(_scores(spark, tables_dir), RUN)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each run with its scores cut at 0.1 ... 0.9."""
    t = M.threshold_counts(_scores(spark, tables_dir), RUN, THRESHOLDS)
    return t.select(
        "config_id", "threshold", "tp", "fp", "tn", "fn",
        M.precision().alias("precision"), M.recall().alias("recall"),
    )


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ROC point per run and distinct score."""
    return roc_points(_scores(spark, tables_dir), RUN)


def calibration_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score against observed positive share in ten score bands per run."""
    return M.calibration_bands(_scores(spark, tables_dir), RUN)


def run_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output names shared by runs with different settings."""
    per_run = _scores(spark, tables_dir).groupBy("run_name", "config_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_run.groupBy("run_name")
        .agg(
            F.sort_array(F.collect_list("config_id")).alias("config_ids"),
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("_runs"),
        )
        .where(F.col("_runs") >= 2)
        .drop("_runs")
    )


def approx_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of each two-class run from scores grouped into 1000 bins."""
    return binned_auc(_scores(spark, tables_dir), RUN, bins=1000)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each run's scores from mergeable quantile sketches."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], 10000)
    out = _scores(spark, tables_dir).groupBy(*RUN).agg(q.alias("_q"))
    return out.select(
        "config_id",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def preview_predictions(
    spark: SparkSession,
    tables_dir: str,
    config_id: int = PREVIEW_RUN,
    n: int = PREVIEW_ROWS,
) -> DataFrame:
    """The first ``n`` stored predictions of one run, ordered by post id, score, label."""
    rows = (
        _scores(spark, tables_dir)
        .where(F.col("config_id") == F.lit(config_id))
        .orderBy("post_id", "score", "label")
        .limit(n)
    )
    w = Window.orderBy("post_id", "score", "label")
    return rows.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "post_id", "label", "score", "prediction",
    )


def filter_by_outcome(
    spark: SparkSession,
    tables_dir: str,
    label: int | None = 0,
    prediction: float | None = 1.0,
) -> DataFrame:
    """Stored rows with a given true label and predicted class (default: false positives)."""
    df = _scores(spark, tables_dir)
    cond = F.lit(True)
    if label is not None:
        cond = cond & (F.col("label") == F.lit(label))
    if prediction is not None:
        cond = cond & (F.col("prediction") == F.lit(float(prediction)))
    return df.where(cond)


def errors_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrong predictions of each stored run by the source community of the post.

    Posts can have several links, so each is resolved to one source first (the
    first in code-point order); no prediction is counted twice.  Posts that the
    body-link table lacks count under a null source.
    """
    posts = read_table(spark, tables_dir, "body_links").groupBy("post_id").agg(
        F.min(name_key("source_community")).alias("source_community")
    )
    # Runs repeat posts: equal outcomes of a post are added up before the join.
    outcomes = M.outcome_counts(_scores(spark, tables_dir), [*RUN, "post_id"])
    found = outcomes.join(posts, "post_id", "left").groupBy(*RUN, "source_community").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.col("fp") + F.col("tn")).alias("n_negative"),
        F.sum("fp").alias("false_positives"), F.sum("fn").alias("false_negatives"),
    )
    errors = F.col("false_positives") + F.col("false_negatives")
    return found.withColumn("error_share", errors / F.col("n_rows"))


ERRORS_BY_SOURCE_SQL = r"""
WITH posts AS (SELECT post_id, min(lower(regexp_replace(source_community, '^\s+|\s+$', '', 'g'))) AS source_community
               FROM body_links GROUP BY post_id)
SELECT config_id, source_community, count(*) AS n_rows, count(*) FILTER (WHERE label = 0) AS n_negative,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS false_negatives,
       count(*) FILTER (WHERE label <> prediction) / CAST(count(*) AS DOUBLE) AS error_share
FROM saved_scores LEFT JOIN posts USING (post_id) GROUP BY ALL"""
def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two stored runs, whether the difference of their ROC areas may be chance.

    A row's placement is the share of the other class that it is ranked right
    against, ties counting half.  The area is the mean placement, and its variance
    comes from the spread of the placements in each class.  Runs with fewer than two
    rows of a class are left out.
    """
    counts = stored(class_counts(_scores(spark, tables_dir), RUN), "score-counts")
    totals = counts.groupBy(*RUN).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).where("p > 1 and n > 1")
    placed = cumulative_below(counts, RUN).join(totals, RUN).select(
        *RUN, "pos", "neg", "p", "n",
        ((F.col("neg_below") + F.col("neg") / 2) / F.col("n")).alias("of_pos"),
        ((F.col("p") - F.col("pos_below") - F.col("pos") / 2) / F.col("p")).alias("of_neg"),
    )
    placed = stored(placed, "placements")
    areas = placed.groupBy(*RUN).agg((F.sum(F.col("pos") * F.col("of_pos")) / F.max("p")).alias("auc"))

    def variance(rows: str, of: str):
        spread = F.sum(F.col(rows) * F.pow(F.col(of) - F.col("auc"), F.lit(2)))
        total = F.max("p" if rows == "pos" else "n")
        return spread / (total - 1) / total

    runs = placed.join(areas, RUN).groupBy(*RUN, "auc").agg((variance("pos", "of_pos") + variance("neg", "of_neg")).alias("var"))
    runs = stored(runs, "run-areas")  # one row per run
    a, b = (runs.select(F.col("config_id").alias(f"config_{x}"), F.col("auc").alias(f"auc_{x}"), F.col("var").alias(f"var_{x}")) for x in "ab")
    pairs = a.join(b, F.col("config_a") < F.col("config_b")).withColumn("std_error", F.sqrt(F.col("var_a") + F.col("var_b")))
    z = F.when(F.col("std_error") >= 1e-9, (F.col("auc_a") - F.col("auc_b")) / F.col("std_error"))
    return pairs.select("config_a", "config_b", "auc_a", "auc_b", "std_error", z.alias("z"))


COMPARE_RUNS_SQL = """
WITH s AS (SELECT config_id, label, score, sum(label) OVER r AS p, sum(1 - label) OVER r AS n,
                  sum(1 - label) OVER upto - sum(1 - label) OVER same / 2.0 AS neg_lower,
                  sum(label) OVER r - sum(label) OVER upto + sum(label) OVER same / 2.0 AS pos_higher
           FROM saved_scores
           WINDOW r AS (PARTITION BY config_id), same AS (PARTITION BY config_id, score),
                  upto AS (PARTITION BY config_id ORDER BY score RANGE UNBOUNDED PRECEDING)),
runs AS (SELECT config_id, avg(neg_lower / n) FILTER (WHERE label = 1) AS auc,
                var_samp(neg_lower / n) FILTER (WHERE label = 1) / any_value(p)
                + var_samp(pos_higher / p) FILTER (WHERE label = 0) / any_value(n) AS v
         FROM s WHERE p > 1 AND n > 1 GROUP BY config_id)
SELECT a.config_id AS config_a, b.config_id AS config_b, a.auc AS auc_a, b.auc AS auc_b, sqrt(a.v + b.v) AS std_error,
       CASE WHEN sqrt(a.v + b.v) >= 1e-9 THEN (a.auc - b.auc) / sqrt(a.v + b.v) END AS z
FROM runs a JOIN runs b ON a.config_id < b.config_id"""
_COUNTS_CTE = """
WITH c AS (
  SELECT config_id,
         count(*) AS n_rows,
         count(*) FILTER (WHERE prediction = label) AS correct,
         count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0.0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0.0) AS fn
  FROM saved_scores GROUP BY config_id
), r AS (
  SELECT *,
         CAST(correct AS DOUBLE) / n_rows AS accuracy,
         CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
         CASE WHEN fp + tn = 0 THEN NULL ELSE CAST(fp AS DOUBLE) / (fp + tn) END AS fpr
  FROM c
)"""

_AUC_CTE = """
, g AS (
  SELECT config_id, score,
         count(*) FILTER (WHERE label = 1) AS p,
         count(*) FILTER (WHERE label = 0) AS n
  FROM saved_scores GROUP BY config_id, score
), cum AS (
  SELECT *,
         coalesce(sum(p) OVER w, 0) AS pb,
         coalesce(sum(n) OVER w, 0) AS nb
  FROM g
  WINDOW w AS (PARTITION BY config_id ORDER BY score
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), auc AS (
  SELECT config_id,
         CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
              ELSE CAST(sum(p * (2 * nb + n)) AS DOUBLE) / CAST(2 * sum(p) * sum(n) AS DOUBLE)
         END AS auc_score
  FROM cum GROUP BY config_id
)"""

CONFUSION_COUNTS_SQL = _COUNTS_CTE + "\nSELECT config_id, tp, fp, tn, fn FROM r"
CLASSIFICATION_RATES_SQL = (
    _COUNTS_CTE + "\nSELECT config_id, precision, recall, recall AS tpr, fpr FROM r"
)
ACCURACY_BY_RUN_SQL = _COUNTS_CTE + "\nSELECT config_id, n_rows, accuracy FROM r"
AUC_HARD_SQL = _COUNTS_CTE + "\nSELECT config_id, (recall + 1.0 - fpr) / 2.0 AS auc_hard FROM r"
AUC_SCORE_SQL = "WITH dummy AS (SELECT 1)" + _AUC_CTE + "\nSELECT config_id, auc_score FROM auc"
RUN_METRICS_SQL = (
    _COUNTS_CTE
    + _AUC_CTE
    + """
SELECT r.config_id, n_rows, tp, fp, tn, fn, accuracy, precision, recall, fpr,
       (recall + 1.0 - fpr) / 2.0 AS auc_hard, auc.auc_score
FROM r LEFT JOIN auc USING (config_id)"""
)
ROC_CURVE_SQL = (
    "WITH dummy AS (SELECT 1)"
    + _AUC_CTE
    + """
, t AS (SELECT config_id, sum(p) AS tp_all, sum(n) AS tn_all FROM g GROUP BY config_id)
SELECT cum.config_id, score,
       CASE WHEN tp_all = 0 THEN NULL ELSE CAST(tp_all - pb AS DOUBLE) / tp_all END AS tpr,
       CASE WHEN tn_all = 0 THEN NULL ELSE CAST(tn_all - nb AS DOUBLE) / tn_all END AS fpr
FROM cum JOIN t USING (config_id)"""
)
CONFUSION_CROSSTAB_SQL = """
SELECT config_id, label,
       count(*) FILTER (WHERE prediction = 0.0) AS pred_0,
       count(*) FILTER (WHERE prediction = 1.0) AS pred_1
FROM saved_scores GROUP BY config_id, label"""
CONFUSION_MATRIX_LONG_SQL = """
WITH runs AS (SELECT DISTINCT config_id FROM saved_scores),
cells AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
counts AS (SELECT config_id, label AS actual, CAST(prediction AS INTEGER) AS predicted, count(*) AS n
           FROM saved_scores WHERE prediction IN (0.0, 1.0) GROUP BY ALL)
SELECT runs.config_id, CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted,
       coalesce(counts.n, 0) AS n
FROM runs CROSS JOIN cells
LEFT JOIN counts ON counts.config_id = runs.config_id AND counts.actual = cells.actual
                AND counts.predicted = cells.predicted"""
THRESHOLD_SWEEP_SQL = """
WITH t AS (SELECT CAST(k AS DOUBLE) / 10 AS threshold FROM range(1, 10) r(k)),
c AS (
  SELECT config_id, threshold,
         count(*) FILTER (WHERE label = 1 AND score > threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND score > threshold) AS fp,
         count(*) FILTER (WHERE label = 0 AND NOT score > threshold) AS tn,
         count(*) FILTER (WHERE label = 1 AND NOT score > threshold) AS fn
  FROM saved_scores CROSS JOIN t GROUP BY config_id, threshold
)
SELECT config_id, threshold, tp, fp, tn, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
FROM c"""
CALIBRATION_DECILES_SQL = """
SELECT config_id, CAST(least(floor(score * 10), 9) AS INTEGER) AS band,
       count(*) AS n_rows, avg(score) AS mean_score,
       avg(CAST(label = 1 AS DOUBLE)) AS positive_share
FROM saved_scores GROUP BY ALL"""
RUN_NAME_COLLISIONS_SQL = """
WITH d AS (SELECT run_name, config_id, count(*) AS n FROM saved_scores GROUP BY ALL)
SELECT run_name, list(config_id ORDER BY config_id) AS config_ids, CAST(sum(n) AS BIGINT) AS n_rows
FROM d GROUP BY run_name HAVING count(*) >= 2"""
PREVIEW_PREDICTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY post_id, score, label) AS INTEGER) AS rank,
       post_id, label, score, prediction
FROM saved_scores WHERE config_id = {PREVIEW_RUN}
ORDER BY post_id, score, label LIMIT {PREVIEW_ROWS}"""
FILTER_BY_OUTCOME_SQL = "SELECT * FROM saved_scores WHERE label = 0 AND prediction = 1.0"
