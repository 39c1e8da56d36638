"""Classification metrics of scored rows, as DataFrames.

All count-based metrics of a group come out of one aggregation; rates use
``try_divide`` so a zero denominator gives NULL instead of an error.
Positive class: label 1 and prediction 1.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksign.operators.ranking import auc_of_counts
from linksign.session import stored


def outcome_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """``n_rows``, ``correct``, ``tp``, ``fp``, ``tn``, ``fn`` per group."""
    return df.groupBy(*group_cols).agg(*[c.alias(n) for n, c in outcome_aggregates(label, prediction).items()])


def outcome_aggregates(label: str = "label", prediction: str = "prediction") -> dict[str, Column]:
    """The aggregates of :func:`outcome_counts` by name."""
    y, p = F.col(label), F.col(prediction)
    return {
        "n_rows": F.count(F.lit(1)),
        "correct": F.count_if(p == y),
        "tp": F.count_if((y == 1) & (p == 1.0)),
        "fp": F.count_if((y == 0) & (p == 1.0)),
        "tn": F.count_if((y == 0) & (p == 0.0)),
        "fn": F.count_if((y == 1) & (p == 0.0)),
    }


def precision() -> Column:
    return F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    return F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))


def false_positive_rate() -> Column:
    return F.try_divide(F.col("fp"), F.col("fp") + F.col("tn"))


def accuracy() -> Column:
    return F.try_divide(F.col("correct"), F.col("n_rows"))


def hard_auc() -> Column:
    """ROC area of the 0/1 prediction used as a score: (TPR + 1 - FPR) / 2."""
    return (recall() + F.lit(1.0) - false_positive_rate()) / F.lit(2.0)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, tpr, fpr and auc_hard to outcome counts."""
    return counts.select(
        "*",
        accuracy().alias("accuracy"),
        precision().alias("precision"),
        recall().alias("recall"),
        recall().alias("tpr"),
        false_positive_rate().alias("fpr"),
        hard_auc().alias("auc_hard"),
    )


def evaluate(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
) -> DataFrame:
    """Counts, rates and exact score AUC per group, one row each.

    The rows are read once and counted by score; all figures come from the counts.
    """
    g = list(group_cols) or ["_all"]
    rows = df if group_cols else df.withColumn("_all", F.lit(0))
    by_score = outcome_aggregates(label, prediction) | {
        "pos": F.count_if(F.col(label) == 1), "neg": F.count_if(F.col(label) == 0)
    }
    counts = rows.groupBy(*g, score).agg(*[c.alias(n) for n, c in by_score.items()])
    counts = stored(counts, "score-counts")
    rates = with_rates(counts.groupBy(*g).agg(*[F.sum(n).alias(n) for n in outcome_aggregates(label, prediction)]))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}")) for c in g]
    auc = auc_of_counts(counts, g, score)
    out = rates.alias("r").join(auc.alias("a"), same, "left").select("r.*", "auc_score")
    return out if group_cols else out.drop("_all")


def threshold_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    thresholds: Sequence[float],
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """tp, fp, tn, fn per group and threshold, predicting positive when score > t.

    All thresholds are counted in one aggregation; the result is unpivoted to
    one row per threshold afterwards, so rows are never multiplied.
    """
    y, s = F.col(label), F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        hit = s > F.lit(float(t))
        aggs += [
            F.count_if((y == 1) & hit).alias(f"tp{i}"),
            F.count_if((y == 0) & hit).alias(f"fp{i}"),
            F.count_if((y == 0) & ~hit).alias(f"tn{i}"),
            F.count_if((y == 1) & ~hit).alias(f"fn{i}"),
        ]
    wide = df.groupBy(*group_cols).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"tn{i}").alias("tn"),
                F.col(f"fn{i}").alias("fn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select(*group_cols, F.inline(cells))


def confusion_cells(
    df: DataFrame,
    group_cols: Sequence[str],
    classes: Sequence[int] = (0, 1),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Dense confusion matrix per group in long form, zero-filled.

    One row per group, actual class and predicted class, counted in a single
    aggregation and unpivoted, so absent cells are 0 without a join.
    """
    y, p = F.col(label), F.col(prediction)
    aggs = [
        F.count_if((y == a) & (p == float(b))).alias(f"n_{a}_{b}")
        for a in classes
        for b in classes
    ]
    wide = df.groupBy(*group_cols).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(int(a)).alias("actual"),
                F.lit(int(b)).alias("predicted"),
                F.col(f"n_{a}_{b}").alias("n"),
            )
            for a in classes
            for b in classes
        ]
    )
    return wide.select(*group_cols, F.inline(cells))


def crosstab(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Label-by-prediction table per group: ``pred_0`` and ``pred_1`` always present."""
    p = F.col(prediction)
    return df.groupBy(*group_cols, label).agg(
        F.count_if(p == 0.0).alias("pred_0"),
        F.count_if(p == 1.0).alias("pred_1"),
    )


def calibration_bands(
    df: DataFrame,
    group_cols: Sequence[str],
    bands: int = 10,
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Rows, mean score and positive share per group and equal-width score band."""
    band = F.least(F.floor(F.col(score) * bands), F.lit(bands - 1)).cast("int")
    return df.groupBy(*group_cols, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(score).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("positive_share"),
    )
