"""Approximate reports built on mergeable sketches.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's quantile summaries (``percentile_approx``); both combine per task
and shuffle only sketches.  Heavy targets need an exact per-target count to
meet their error bound; a grouped count with map-side combining shuffles one
row per distinct target per task, which is the size of a sketch anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.functions.text import name_key
from linksign.operators.graph import signed_links
from linksign.operators.profile import features_long
from linksign.operators.sampling import SAMPLE_SEED, with_draws
from linksign.operators.validation import WIDTH, check_links
from linksign.sources.links import read_link_tables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_SHARE = 0.1
MIN_SOURCE_ROWS = 2000


def approx_distinct_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct normalized sources and targets per raw file."""
    raw = read_link_tables(spark, tables_dir)
    return raw.groupBy("origin").agg(
        F.approx_count_distinct(name_key("source_community"), DISTINCT_RSD).alias("sources"),
        F.approx_count_distinct(name_key("target_community"), DISTINCT_RSD).alias("targets"),
    )


def approx_property_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each feature over valid links."""
    v = check_links(read_link_tables(spark, tables_dir), WIDTH).where(F.col("reason").isNull())
    long = features_long(v, "props", WIDTH)
    q = long.groupBy("feature").agg(F.percentile_approx("x", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return q.select("feature", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_targets(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Targets receiving at least ``share`` of all links, with their counts."""
    raw = read_link_tables(spark, tables_dir)
    counts = raw.groupBy(name_key("target_community").alias("target_community")).agg(
        F.count(F.lit(1)).alias("links")
    )
    total = counts.agg(F.sum("links").alias("_n"))
    j = counts.crossJoin(F.broadcast(total))
    return j.where(F.col("links") >= F.col("_n") * F.lit(share)).select("target_community", "links")


def approx_sign_share_sampled(
    spark: SparkSession,
    tables_dir: str,
    sample_share: float = SAMPLE_SHARE,
    min_rows: int = MIN_SOURCE_ROWS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Negative share of each large source estimated from a Bernoulli row sample.

    One pass counts every source's rows (to find the large ones) and, for the
    rows the sample keeps, its negative links.
    """
    s = signed_links(with_draws(read_link_tables(spark, tables_dir, positions=True), _u=seed))
    kept = F.col("_u") < F.lit(sample_share)
    g = s.groupBy(F.col("src").alias("source_community")).agg(
        F.count(F.lit(1)).alias("_m"),
        F.count_if(kept).alias("_k"),
        F.count_if(kept & F.col("negative")).alias("_neg"),
    )
    return g.where(F.col("_m") >= min_rows).select(
        "source_community", F.try_divide(F.col("_neg"), F.col("_k")).alias("negative_share")
    )
