"""Class balance and class weights.

With r the share of label 1, label-0 rows weigh r and label-1 rows 1 - r, so
both classes carry the same total weight n * r * (1 - r).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balance(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``n``, ``n_positive`` and ``r`` (NULL for no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
    ).withColumn("r", F.try_divide(F.col("n_positive"), F.col("n")))


def positive_share(df: DataFrame, label: str = "label") -> float:
    """r of ``df``; raises ``ValueError`` unless both classes are present."""
    row = balance(df, label).first()
    if row is None or row.n == 0:
        raise ValueError("no training rows: class weights need rows of both classes")
    if row.n_positive in (0, row.n):
        raise ValueError(
            f"training rows hold one class only ({row.n} rows, {row.n_positive} positive); "
            "class weights and the classifier need both classes"
        )
    return float(row.r)


def class_weights(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Add ``out``: r for label 0 and 1 - r for label 1, r over all of ``df``.

    Raises ``ValueError`` when ``df`` lacks either class.
    """
    r = positive_share(df, label)
    return df.withColumn(out, F.when(F.col(label) == 0, F.lit(r)).otherwise(F.lit(1.0 - r)))
