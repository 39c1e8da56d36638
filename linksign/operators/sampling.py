"""Seeded sampling, train/test splitting and fold assignment.

Draws are uniform numbers hashed from a seed and the row's place in its file,
so neither file splits, nor cluster size, nor a recomputed partition changes
them.  Every copy of a repeated row has its own place and draws independently.
Tables without a ``row_position`` column fall back to ``rand(seed)``, which
is reproducible only while the same rows arrive in the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_SEED = 42
SPLIT_SEED = 2018
FOLD_SEED = 2019
TRAIN_SHARE = 0.7


POSITION = "row_position"


def draw(seed: int, position: str | None = None) -> Column:
    """A uniform number in [0, 1) per row, from its position if it has one."""
    if position is None:
        return F.rand(seed)
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), position), 11) / F.lit(float(1 << 53))


def with_draws(df: DataFrame, **seeds: int) -> DataFrame:
    """Add one uniform draw column per keyword, e.g. ``u_split=2018``."""
    position = POSITION if POSITION in df.columns else None
    return df.select("*", *[draw(s, position).alias(name) for name, s in seeds.items()])


def bernoulli(df: DataFrame, fraction: float, seed: int = SAMPLE_SEED, u: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``; all rows when >= 1."""
    if fraction >= 1.0:
        return df
    if fraction <= 0.0:
        return df.limit(0)
    cond = (F.col(u) if u else draw(seed)) < F.lit(float(fraction))
    return df.where(cond)


def split_label(u: str, train_share: float = TRAIN_SHARE) -> Column:
    """``'train'`` when the draw is below ``train_share``, else ``'test'``."""
    return F.when(F.col(u) < F.lit(float(train_share)), F.lit("train")).otherwise(F.lit("test"))


def fold_number(u: str, k: int) -> Column:
    """Fold 1..k from a uniform draw."""
    return (F.least(F.floor(F.col(u) * k), F.lit(k - 1)) + 1).cast("int")
