"""Distributed prefix sums over ordered scores.

Exact ROC quantities need, for every distinct score of a group, how many rows
of each class score strictly lower.  A window partitioned by group alone would
put a whole group (one run may hold a third of all rows) into one task.
Instead distinct ``(group, score)`` counts are cut into score ranges at
approximate quantiles of the scores (a sketch aggregation whose result has
one value per range), and the prefix is built in two levels: a cumulative
sum inside each ``(group, range)``, plus the totals of the group's earlier
ranges.  Only one row per range reaches the group-level window, so no task
holds more than one range of one group.  Range numbers are a pure function of
the score, so every branch of the plan agrees on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linksign.session import stored

RANGE_SKETCH_ACCURACY = 10_000


def class_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Rows per ``(group, score)``: ``pos`` with label 1 and ``neg`` with label 0."""
    return df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def _ranges(spark) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def score_ranges(counts: DataFrame, score: str, num_ranges: int) -> DataFrame:
    """Add ``_range``: the index of the score's range among ``num_ranges`` quantile ranges."""
    if num_ranges <= 1:
        return counts.withColumn("_range", F.lit(0))
    probs = [i / num_ranges for i in range(1, num_ranges)]
    row = counts.agg(
        F.percentile_approx(F.col(score).cast("double"), probs, RANGE_SKETCH_ACCURACY).alias("b")
    ).first()
    cuts = sorted({float(b) for b in (row.b or []) if b == b})
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        return counts.withColumn("_range", F.lit(0))
    tmp = "_score_for_range"
    with_score = counts.withColumn(tmp, F.col(score).cast("double"))
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol="_range", handleInvalid="keep")
    return b.transform(with_score).drop(tmp).withColumn("_range", F.col("_range").cast("int"))


def cumulative_below(
    counts: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    count_cols: Sequence[str] = ("pos", "neg"),
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over the group's rows with a lower score.

    ``counts`` must hold one row per ``(group, score)``.
    """
    g = list(group_cols)
    n = num_ranges or _ranges(counts.sparkSession)
    ranged = score_ranges(counts, score, n)
    totals = ranged.groupBy(*g, "_range").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in count_cols]
    )
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *g,
        "_range",
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in count_cols],
    )
    inside = Window.partitionBy(*g, "_range").orderBy(score).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = ranged.join(offsets, on=[*g, "_range"], how="inner")
    return joined.select(
        *g,
        score,
        *count_cols,
        *[
            (F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_below")
            for c in count_cols
        ],
    )


def auc_of_counts(counts: DataFrame, group_cols: Sequence[str], score: str = "score", alias: str = "auc_score") -> DataFrame:
    """Exact ROC area per group from ``pos`` and ``neg`` rows per ``(group, score)``.

    ``counts`` is read three times (score ranges, their totals, the sums inside
    them), so it should be a stored table.
    """
    g = list(group_cols)
    out = cumulative_below(counts, g, score).groupBy(*g).agg(
        F.sum(F.col("pos") * (F.col("neg_below") * 2.0 + F.col("neg"))).alias("_num"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return out.select(*g, F.try_divide(F.col("_num"), F.lit(2.0) * F.col("_p") * F.col("_n")).alias(alias))


def exact_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    alias: str = "auc_score",
) -> DataFrame:
    """Exact ROC area per group, ties counting half; NULL when a class is absent.

    AUC = sum over distinct scores of pos * (neg_below + neg / 2) / (P * N).  The
    rows are read once; their counts per score are kept in the shared folder.
    """
    g = list(group_cols)
    if not g:
        df = df.withColumn("_all", F.lit(0))
        g = ["_all"]
    out = auc_of_counts(stored(class_counts(df, g, score, label), "score-counts"), g, score, alias)
    return out if group_cols else out.drop("_all")


def roc_points(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """One ROC point per group and distinct score ``s``.

    ``tpr``/``fpr``: share of the group's label-1/label-0 rows with score >= s,
    NULL when the group has no row of that label.
    """
    g = list(group_cols)
    counts = stored(class_counts(df, g, score, label), "score-counts")
    totals = counts.groupBy(*g).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    j = cumulative_below(counts, g, score).join(totals, on=g, how="inner")
    return j.select(
        *g,
        score,
        F.try_divide(F.col("_p") - F.col("pos_below"), F.col("_p")).alias("tpr"),
        F.try_divide(F.col("_n") - F.col("neg_below"), F.col("_n")).alias("fpr"),
    )


def binned_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "label",
    bins: int = 1000,
    alias: str = "auc_approx",
) -> DataFrame:
    """ROC area from probability scores grouped into ``bins`` equal-width bins.

    One aggregation with map-side combining leaves at most ``bins`` rows per
    group, so the ordered pass is tiny; rows in the same bin count as ties.
    Groups lacking a class are left out.
    """
    g = list(group_cols)
    binned = df.withColumn(
        "_bin", F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    )
    counts = class_counts(binned, g, "_bin", label)
    lower = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.select(*g, "pos", "neg", F.coalesce(F.sum("neg").over(lower), F.lit(0)).alias("nb"))
    out = cum.groupBy(*g).agg(
        F.sum(F.col("pos") * (F.col("nb") * 2.0 + F.col("neg"))).alias("_num"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return out.where((F.col("_p") > 0) & (F.col("_n") > 0)).select(
        *g, (F.col("_num") / (F.lit(2.0) * F.col("_p") * F.col("_n"))).alias(alias)
    )
