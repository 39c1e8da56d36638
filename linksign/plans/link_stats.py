"""Volume, skew and graph reports over the raw link files.

All jobs read both files as one table (title columns mapped).  Ranked reports
(top sources, top negative targets) aggregate first and keep the top rows with
a sorted limit, which Spark runs as a per-task top-k followed by one merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linksign.functions.text import (
    SIGN_PATTERN,
    name_key,
    parse_post_time,
    parse_sign,
)
from linksign.operators.graph import degree, reciprocal, signed_links
from linksign.operators.profile import features_long
from linksign.operators.validation import WIDTH, check_links
from linksign.plans.link_checks import RAW_LINKS_SQL, _STRIP, _re
from linksign.sources.links import BODY_COLUMNS, read_link_tables

TOP_NEGATIVE_TARGETS = 20
TOP_SOURCES = 10


def _signed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signed_links(read_link_tables(spark, tables_dir))


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def sign_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source community: links, negative links and negative share."""
    g = _signed(spark, tables_dir).groupBy(F.col("src").alias("source_community")).agg(
        F.count(F.lit(1)).alias("links"), F.count_if("negative").alias("negative_links")
    )
    return g.withColumn("negative_share", F.col("negative_links") / F.col("links"))


def top_negative_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 targets receiving the most negative links."""
    g = _signed(spark, tables_dir).groupBy(F.col("dst").alias("target_community")).agg(
        F.count_if("negative").alias("negative_links"), F.count(F.lit(1)).alias("links")
    )
    g = g.where(F.col("negative_links") > 0)
    order = [F.col("negative_links").desc(), F.col("target_community").asc()]
    return _ranked(g, order, TOP_NEGATIVE_TARGETS)


def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 sources making the most links, with their share of all links."""
    g = _signed(spark, tables_dir).groupBy(F.col("src").alias("source_community")).agg(
        F.count(F.lit(1)).alias("links")
    )
    total = g.agg(F.sum("links").alias("_total"))
    order = [F.col("links").desc(), F.col("source_community").asc()]
    top = _ranked(g, order, TOP_SOURCES).crossJoin(F.broadcast(total))
    return top.select(
        "rank", "source_community", "links", (F.col("links") / F.col("_total")).alias("share")
    )


def community_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community: links out and in by sign, and distinct partners each way."""
    return degree(_signed(spark, tables_dir))


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Community pairs linking each other both ways, with counts each way."""
    return reciprocal(_signed(spark, tables_dir))


def monthly_link_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links per posting month by sign, unreadable times and signs included."""
    raw = read_link_tables(spark, tables_dir)
    month = F.trunc(F.to_date(parse_post_time("post_time")), "MM")
    ok = F.coalesce(F.col("link_sentiment").rlike(SIGN_PATTERN), F.lit(False))
    neg = ok & F.coalesce(parse_sign("link_sentiment") == F.lit(-1), F.lit(False))
    return raw.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(neg).alias("negative"),
        F.count_if(ok & ~neg).alias("positive"),
        F.count_if(~ok).alias("bad_sign"),
    )


def repeated_link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once in the same file, with their copies."""
    raw = read_link_tables(spark, tables_dir)
    g = raw.groupBy("origin", *BODY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def post_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts carrying two or more link rows across both files."""
    raw = read_link_tables(spark, tables_dir)
    g = raw.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("origin") == "body").alias("n_body"),
        F.count_if(F.col("origin") == "title").alias("n_title"),
        F.count_distinct(name_key("target_community")).alias("n_targets"),
    )
    return g.where(F.col("n_rows") >= 2)


def feature_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting month and feature: valid links, mean and approximate median.

    Shows whether the classifier's inputs drift over time.  Rows whose post
    time cannot be read fall in the NULL month.  One grouped aggregation over
    the long (month, feature, value) layout; medians come from mergeable
    quantile sketches.
    """
    v = check_links(read_link_tables(spark, tables_dir), WIDTH).where(F.col("reason").isNull())
    v = v.withColumn("month", F.trunc(F.to_date(parse_post_time("post_time")), "MM"))
    long = features_long(v, "props", WIDTH, ["month"])
    return long.groupBy("month", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.percentile_approx("x", 0.5, 10_000).alias("p50"),
    )


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from a community to itself, counted per community."""
    raw = read_link_tables(spark, tables_dir)
    s, t = name_key("source_community"), name_key("target_community")
    return raw.where(s == t).groupBy(s.alias("community")).agg(F.count(F.lit(1)).alias("links"))


# --- the same results in DuckDB SQL --------------------------------------

_NAME = "lower(" + _STRIP + ")"
NAMED_LINKS_SQL = RAW_LINKS_SQL + f"""
, named AS (SELECT *, {_NAME.format('source_community')} AS src, {_NAME.format('target_community')} AS dst FROM raw)"""
SIGNED_LINKS_SQL = RAW_LINKS_SQL + f"""
, signed AS (
  SELECT *, {_NAME.format('source_community')} AS src, {_NAME.format('target_community')} AS dst,
         coalesce(TRY_CAST({_STRIP.format('link_sentiment')} AS INTEGER) = -1, false) AS negative
  FROM raw WHERE regexp_full_match(link_sentiment, '{_re(SIGN_PATTERN)}')
)"""
_S = "WITH " + SIGNED_LINKS_SQL

SIGN_SHARE_BY_SOURCE_SQL = _S + """
SELECT src AS source_community, count(*) AS links, count(*) FILTER (WHERE negative) AS negative_links,
       CAST(count(*) FILTER (WHERE negative) AS DOUBLE) / count(*) AS negative_share
FROM signed GROUP BY src"""
TOP_NEGATIVE_TARGETS_SQL = _S + f"""
, g AS (SELECT dst AS target_community, count(*) FILTER (WHERE negative) AS negative_links,
               count(*) AS links FROM signed GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY negative_links DESC, target_community) AS INTEGER) AS rank,
       target_community, negative_links, links
FROM g WHERE negative_links > 0 ORDER BY negative_links DESC, target_community LIMIT {TOP_NEGATIVE_TARGETS}"""
TOP_SOURCES_SQL = _S + f"""
, g AS (SELECT src AS source_community, count(*) AS links FROM signed GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY links DESC, source_community) AS INTEGER) AS rank,
       source_community, links, CAST(links AS DOUBLE) / (SELECT count(*) FROM signed) AS share
FROM g ORDER BY links DESC, source_community LIMIT {TOP_SOURCES}"""
COMMUNITY_DEGREE_SQL = _S + """
, o AS (SELECT src AS community, count(*) AS out_links, count(*) FILTER (WHERE negative) AS out_negative,
               count(DISTINCT dst) AS out_partners FROM signed GROUP BY src),
i AS (SELECT dst AS community, count(*) AS in_links, count(*) FILTER (WHERE negative) AS in_negative,
             count(DISTINCT src) AS in_partners FROM signed GROUP BY dst)
SELECT community, coalesce(out_links, 0) AS out_links, coalesce(in_links, 0) AS in_links,
       coalesce(out_negative, 0) AS out_negative, coalesce(in_negative, 0) AS in_negative,
       coalesce(out_partners, 0) AS out_partners, coalesce(in_partners, 0) AS in_partners
FROM o FULL OUTER JOIN i USING (community)"""
RECIPROCAL_PAIRS_SQL = _S + """
, e AS (SELECT src, dst, count(*) AS links, count(*) FILTER (WHERE negative) AS neg
        FROM signed WHERE src <> dst GROUP BY src, dst)
SELECT a.src AS community_a, a.dst AS community_b, a.links AS ab_links, b.links AS ba_links,
       a.neg AS ab_negative, b.neg AS ba_negative
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""
MONTHLY_LINK_VOLUME_SQL = "WITH " + RAW_LINKS_SQL + rf"""
, m AS (
  SELECT CAST(date_trunc('month', try_strptime(
           regexp_replace(post_time, '^(\d{{4}}-\d{{2}}-\d{{2}})T', '\1 '), '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
         coalesce(regexp_full_match(link_sentiment, '{_re(SIGN_PATTERN)}'), false) AS ok,
         coalesce(TRY_CAST({_STRIP.format('link_sentiment')} AS INTEGER) = -1, false) AS neg
  FROM raw
)
SELECT month, count(*) AS links, count(*) FILTER (WHERE ok AND neg) AS negative,
       count(*) FILTER (WHERE ok AND NOT neg) AS positive, count(*) FILTER (WHERE NOT ok) AS bad_sign
FROM m GROUP BY month"""
REPEATED_LINK_ROWS_SQL = "WITH " + RAW_LINKS_SQL + """
SELECT origin, source_community, target_community, post_id, post_time, link_sentiment, properties,
       count(*) AS copies
FROM raw GROUP BY ALL HAVING count(*) >= 2"""
POST_LINK_COUNTS_SQL = "WITH " + RAW_LINKS_SQL + f"""
SELECT post_id, count(*) AS n_rows, count(*) FILTER (WHERE origin = 'body') AS n_body,
       count(*) FILTER (WHERE origin = 'title') AS n_title,
       count(DISTINCT {_NAME.format('target_community')}) AS n_targets
FROM raw GROUP BY post_id HAVING count(*) >= 2"""
SELF_LINKS_SQL = "WITH " + RAW_LINKS_SQL + f"""
SELECT {_NAME.format('source_community')} AS community, count(*) AS links
FROM raw WHERE {_NAME.format('source_community')} = {_NAME.format('target_community')}
GROUP BY 1"""
