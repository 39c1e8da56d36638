"""Counts over the community graph formed by the links.

Communities are compared by :func:`linksign.functions.text.name_key`.  Every
count is a grouped aggregation with map-side combining, so a community that
sends a tenth of all links is reduced inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksign.functions.text import SIGN_PATTERN, name_key, parse_sign


def signed_links(links: DataFrame) -> DataFrame:
    """Rows whose sign text is an integer, with normalized ends and ``negative``.

    Adds ``src``, ``dst`` (normalized names) and ``negative`` (sign is -1).
    """
    return links.where(F.col("link_sentiment").rlike(SIGN_PATTERN)).select(
        "*",
        name_key("source_community").alias("src"),
        name_key("target_community").alias("dst"),
        F.coalesce(parse_sign("link_sentiment") == F.lit(-1), F.lit(False)).alias("negative"),
    )


def degree(signed: DataFrame) -> DataFrame:
    """Per community: links out and in, negative links out and in, distinct partners."""
    out = signed.groupBy(F.col("src").alias("community")).agg(
        F.count(F.lit(1)).alias("out_links"),
        F.count_if("negative").alias("out_negative"),
        F.count_distinct("dst").alias("out_partners"),
    )
    inc = signed.groupBy(F.col("dst").alias("community")).agg(
        F.count(F.lit(1)).alias("in_links"),
        F.count_if("negative").alias("in_negative"),
        F.count_distinct("src").alias("in_partners"),
    )
    j = out.join(inc, on="community", how="full_outer")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select(
        "community", z("out_links"), z("in_links"), z("out_negative"), z("in_negative"),
        z("out_partners"), z("in_partners"),
    )


def reciprocal(signed: DataFrame) -> DataFrame:
    """Unordered pairs linked both ways, with link and negative counts each way.

    Each link is keyed by its unordered pair and a direction flag, so one
    aggregation finds the pairs: no self-join of the edge list.
    """
    d = signed.where(F.col("src") != F.col("dst"))
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    ab = F.col("src") < F.col("dst")
    pairs = d.groupBy(a.alias("community_a"), b.alias("community_b")).agg(
        F.count_if(ab).alias("ab_links"),
        F.count_if(~ab).alias("ba_links"),
        F.count_if(ab & F.col("negative")).alias("ab_negative"),
        F.count_if(~ab & F.col("negative")).alias("ba_negative"),
    )
    return pairs.where((F.col("ab_links") > 0) & (F.col("ba_links") > 0))
