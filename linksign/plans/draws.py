"""Seeded sampling, train/test split and fold assignment of the link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.operators.sampling import (
    FOLD_SEED,
    SAMPLE_SEED,
    SPLIT_SEED,
    TRAIN_SHARE,
    bernoulli,
    fold_number,
    split_label,
    with_draws,
)
from linksign.operators.validation import WIDTH, check_links
from linksign.sources.links import BODY_COLUMNS, read_link_tables


def sample_links(
    spark: SparkSession, tables_dir: str, fraction: float = 1.0, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Raw link rows, each kept independently with probability ``fraction``."""
    raw = with_draws(read_link_tables(spark, tables_dir, positions=True), _u=seed)
    return bernoulli(raw, fraction, u="_u").select("origin", *BODY_COLUMNS)


def _examples(spark: SparkSession, tables_dir: str, **seeds: int) -> DataFrame:
    raw = with_draws(read_link_tables(spark, tables_dir, positions=True), **seeds)
    v = check_links(raw, WIDTH).where(F.col("reason").isNull())
    return v.withColumn("features", F.slice("props", 1, WIDTH))


def split_train_test(
    spark: SparkSession, tables_dir: str, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Valid examples split at random into about 70% train and 30% test rows."""
    ex = _examples(spark, tables_dir, _u=seed)
    return ex.select("post_id", "label", "features", split_label("_u", train_share).alias("split"))


def assign_folds(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = FOLD_SEED) -> DataFrame:
    """Each valid example put in one of ``k`` folds at random, unstratified."""
    ex = _examples(spark, tables_dir, _u=seed)
    return ex.select("post_id", "label", fold_number("_u", k).alias("fold"))
