"""Batch jobs over the link feed table (``link_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.operators.features import finite_prefix
from linksign.operators.validation import WIDTH
from linksign.sources.links import read_table


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width feature array of each feed message with complete, finite properties."""
    feed = read_table(spark, tables_dir, "link_feed")
    ok = finite_prefix("properties", WIDTH)
    return feed.where(ok).select("offset_id", F.slice("properties", 1, WIDTH).alias("features"))


ASSEMBLE_FEATURES_SQL = f"""
SELECT offset_id, properties[1:{WIDTH}] AS features
FROM link_feed
WHERE properties IS NOT NULL AND len(properties) >= {WIDTH}
  AND list_bool_and(list_transform(properties[1:{WIDTH}], lambda x: x IS NOT NULL AND isfinite(x)))"""
