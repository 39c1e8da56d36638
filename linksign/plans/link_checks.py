"""Parsing, validation, profiling and scaling jobs over the raw link files.

Every job reads ``body_links`` and ``title_links`` as one table
(:func:`linksign.sources.links.read_link_tables`), parses each row once with
:func:`linksign.operators.validation.check_links`, and aggregates in a single
pass where it aggregates at all.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.functions.text import (
    LOOSE_NUMBERS_PATTERN,
    NUMBERS_PATTERN,
    SIGN_PATTERN,
    binarize_sign,
    token_count,
)
from linksign.functions.text import parse_sign as sign_of
from linksign.operators import features as FE
from linksign.operators.profile import describe_features, features_long, profile_columns
from linksign.operators.validation import WIDTH, check_links, typed_links
from linksign.operators.weights import class_weights as weigh
from linksign.sources.links import BODY_COLUMNS, read_link_tables


def checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both link files, parsed and checked, one row per input row."""
    return check_links(read_link_tables(spark, tables_dir), WIDTH)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked(spark, tables_dir).where(F.col("reason").isNull())


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", F.slice("props", 1, WIDTH))


def union_link_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw link files as one table under the body-file names, every row kept."""
    return read_link_tables(spark, tables_dir)


def parse_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's sign text as an integer, NULL when it is not a valid integer."""
    return read_link_tables(spark, tables_dir).select(
        "origin", "post_id", F.col("link_sentiment").alias("sign_text"), sign_of("link_sentiment").alias("sign")
    )


def binarize_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's 0/1 class label: -1 gives 0, any other valid integer gives 1."""
    label = binarize_sign(sign_of("link_sentiment"))
    return read_link_tables(spark, tables_dir).select(
        "origin", "post_id", F.col("link_sentiment").alias("sign_text"), label.alias("label")
    )


def parse_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's property text as an array of doubles, NULL when a token is bad."""
    c = checked(spark, tables_dir)
    return c.select(
        "origin", "post_id", "props",
        F.when(F.col("props").isNotNull(), F.size("props")).cast("int").alias("n_values"),
    )


def property_width_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by number of comma-separated property tokens, per file."""
    raw = read_link_tables(spark, tables_dir)
    return raw.groupBy("origin", token_count("properties").alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def project_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows reduced to training examples: post id, label, 86 features."""
    return _features(_valid(spark, tables_dir)).select("post_id", "label", "features")


def expand_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid links with their first 86 properties as named columns ``p1``..``p86``."""
    v = _valid(spark, tables_dir)
    p = F.col("props")
    return v.select("post_id", "label", *[p[i].alias(f"p{i + 1}") for i in range(WIDTH)])


def invalid_link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that fails validation, raw values and the first reason."""
    c = checked(spark, tables_dir).where(F.col("reason").isNotNull())
    return c.select("origin", *BODY_COLUMNS, "reason")


def ingest_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated link table of both files (the quarantine is written by
    :func:`linksign.plans.runs.ingest_to`)."""
    return typed_links(_valid(spark, tables_dir))


def dataset_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, valid rows, column count and names of the combined input."""
    c = checked(spark, tables_dir)
    return c.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
    ).select(
        "n_rows", "n_valid",
        F.lit(len(BODY_COLUMNS)).alias("n_columns"),
        F.array(*[F.lit(c) for c in BODY_COLUMNS]).alias("column_names"),
    )


def describe_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of each feature for each class."""
    v = _features(_valid(spark, tables_dir))
    d = describe_features(v, "features", WIDTH, ["label"])
    return d.select("feature", "label", "n", "mean", "stddev", "min", "max")


def profile_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the parsed valid links: text columns, label and p1..p86."""
    return profile_valid(_valid(spark, tables_dir))


def profile_valid(v: DataFrame) -> DataFrame:
    """Rows, non-null count, mean, deviation and bounds of each column of checked valid links."""
    numeric = [("label", F.col("label"))] + [
        (f"p{i + 1}", F.col("props")[i]) for i in range(WIDTH)
    ]
    return profile_columns(v, ["source_community", "target_community", "post_id"], numeric)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, positives and positive share for body, title and all rows."""
    v = _valid(spark, tables_dir)
    body, pos = F.col("origin") == "body", F.col("label") == 1
    wide = v.agg(
        F.count_if(body).alias("b_n"), F.count_if(body & pos).alias("b_p"),
        F.count_if(~body).alias("t_n"), F.count_if(~body & pos).alias("t_p"),
    )
    def cell(origin, n, p):
        return F.struct(F.lit(origin).alias("origin"), n.alias("n_rows"), p.alias("n_positive"))

    cells = F.array(
        cell("body", F.col("b_n"), F.col("b_p")),
        cell("title", F.col("t_n"), F.col("t_p")),
        cell("all", F.col("b_n") + F.col("t_n"), F.col("b_p") + F.col("t_p")),
    )
    out = wide.select(F.inline(cells))
    return out.withColumn("balance", F.try_divide(F.col("n_positive"), F.col("n_rows")))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid example's weight: r for label 0, 1 - r for label 1."""
    v = _valid(spark, tables_dir).select("post_id", "label")
    return weigh(v).select("post_id", "label", "weight")


def minmax_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's minimum and maximum over the valid body-file examples."""
    v = _features(_valid(spark, tables_dir).where(F.col("origin") == "body"))
    return FE.bounds_long(FE.bounds(v, "features", WIDTH), WIDTH)


def _scaled_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _features(_valid(spark, tables_dir))
    b = FE.bounds(v.where(F.col("origin") == "body"), "features", WIDTH)
    return FE.scale_with(v.where(F.col("origin") == "title"), b, "features", WIDTH)


def minmax_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-file examples scaled with body-file bounds, unclipped."""
    return _scaled_title(spark, tables_dir).select("post_id", "label", "scaled")


def scaled_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, title examples scaled below 0 or above 1 with body bounds."""
    long = features_long(_scaled_title(spark, tables_dir), "scaled", WIDTH)
    return long.groupBy("feature").agg(
        F.count_if(F.col("x") < 0).alias("n_below"),
        F.count_if(F.col("x") > 1).alias("n_above"),
        F.min("x").alias("min_scaled"),
        F.max("x").alias("max_scaled"),
    )


# --- the same results in DuckDB SQL --------------------------------------

def _re(pattern: str) -> str:
    """A full-match pattern for DuckDB's regexp_full_match (anchors dropped)."""
    return pattern.removeprefix("^").removesuffix("$")


_STRIP = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"

RAW_LINKS_SQL = """
raw AS (
  SELECT 'body' AS origin, source_community, target_community, post_id, post_time,
         link_sentiment, properties
  FROM body_links
  UNION ALL
  SELECT 'title', source_community, target_community, post_id, post_time,
         post_label, post_properties
  FROM title_links
)"""

CHECKED_LINKS_SQL = RAW_LINKS_SQL + f"""
, parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(link_sentiment, '{_re(SIGN_PATTERN)}')
         THEN TRY_CAST({_STRIP.format('link_sentiment')} AS INTEGER) END AS sign,
    list_transform(string_split(properties, ','),
                   lambda x: TRY_CAST({_STRIP.format('x')} AS DOUBLE)) AS arr,
    regexp_full_match(properties, '{_re(NUMBERS_PATTERN)}') AS strict_ok,
    regexp_full_match(properties, '{_re(LOOSE_NUMBERS_PATTERN)}') AS loose_ok
  FROM raw
), chk AS (
  SELECT *,
    CASE WHEN sign IS NULL THEN NULL WHEN sign = -1 THEN 0 ELSE 1 END AS label,
    CASE WHEN strict_ok AND list_bool_and(list_transform(arr, lambda x: x IS NOT NULL AND isfinite(x)))
         THEN arr END AS props,
    CASE WHEN sign IS NULL THEN 'bad_sign'
         WHEN properties IS NULL THEN 'no_properties'
         WHEN NOT loose_ok THEN 'bad_token'
         WHEN NOT strict_ok
              OR NOT list_bool_and(list_transform(arr, lambda x: x IS NOT NULL AND isfinite(x)))
              THEN 'not_finite'
         WHEN len(arr) < {WIDTH} THEN 'too_short'
    END AS reason
  FROM parsed
), valid AS (
  SELECT *, props[1:{WIDTH}] AS features FROM chk WHERE reason IS NULL
)"""

_W = "WITH " + CHECKED_LINKS_SQL

UNION_LINK_FILES_SQL = "WITH " + RAW_LINKS_SQL + "\nSELECT * FROM raw"
PARSE_SIGN_SQL = _W + "\nSELECT origin, post_id, link_sentiment AS sign_text, sign FROM chk"
BINARIZE_LABEL_SQL = _W + "\nSELECT origin, post_id, link_sentiment AS sign_text, label FROM chk"
PARSE_PROPERTIES_SQL = _W + """
SELECT origin, post_id, props, CAST(len(props) AS INTEGER) AS n_values FROM chk"""
PROPERTY_WIDTH_COUNTS_SQL = "WITH " + RAW_LINKS_SQL + """
SELECT origin, CAST(len(string_split(properties, ',')) AS INTEGER) AS n_tokens, count(*) AS n_rows
FROM raw GROUP BY ALL"""
PROJECT_EXAMPLES_SQL = _W + "\nSELECT post_id, label, features FROM valid"
EXPAND_PROPERTIES_SQL = _W + "\nSELECT post_id, label, " + ", ".join(
    f"props[{i + 1}] AS p{i + 1}" for i in range(WIDTH)
) + " FROM valid"
INVALID_LINK_ROWS_SQL = _W + """
SELECT origin, source_community, target_community, post_id, post_time, link_sentiment,
       properties, reason
FROM chk WHERE reason IS NOT NULL"""
INGEST_LINKS_SQL = _W + r"""
SELECT origin, source_community, target_community, post_id,
       try_strptime(regexp_replace(post_time, '^(\d{4}-\d{2}-\d{2})T', '\1 '), '%Y-%m-%d %H:%M:%S') AS post_time,
       sign, label, props
FROM valid"""
DATASET_SHAPE_SQL = _W + f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       CAST({len(BODY_COLUMNS)} AS INTEGER) AS n_columns,
       [{", ".join(repr(c) for c in BODY_COLUMNS)}] AS column_names
FROM chk"""
DESCRIBE_BY_LABEL_SQL = _W + f"""
, long AS (SELECT label, i AS feature, features[i] AS x FROM valid, range(1, {WIDTH + 1}) t(i))
SELECT CAST(feature AS INTEGER) AS feature, label, count(x) AS n, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM long GROUP BY feature, label"""
PROFILE_LINKS_SQL = _W + f"""
, n AS (SELECT count(*) AS n_rows FROM valid),
txt AS (
  SELECT 'source_community' AS column_name, count(source_community) AS n_non_null,
         min(source_community) AS min_text, max(source_community) AS max_text FROM valid
  UNION ALL SELECT 'target_community', count(target_community), min(target_community),
         max(target_community) FROM valid
  UNION ALL SELECT 'post_id', count(post_id), min(post_id), max(post_id) FROM valid
),
num_long AS (
  SELECT 'label' AS column_name, CAST(label AS DOUBLE) AS x FROM valid
  UNION ALL
  SELECT 'p' || CAST(i AS VARCHAR), props[i] FROM valid, range(1, {WIDTH + 1}) t(i)
),
num AS (
  SELECT column_name, count(x) AS n_non_null, avg(x) AS mean, stddev_samp(x) AS stddev,
         min(x) AS min_num, max(x) AS max_num
  FROM num_long GROUP BY column_name
)
SELECT column_name, n_rows, n_non_null, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num, min_text, max_text
FROM txt, n
UNION ALL
SELECT column_name, n_rows, n_non_null, mean, stddev, min_num, max_num,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM num, n"""
CLASS_BALANCE_SQL = _W + """
, o AS (SELECT * FROM (VALUES ('body'), ('title'), ('all')) v(origin)),
c AS (
  SELECT o.origin,
         count(valid.label) AS n_rows,
         count(*) FILTER (WHERE valid.label = 1) AS n_positive
  FROM o LEFT JOIN valid ON o.origin = 'all' OR o.origin = valid.origin
  GROUP BY o.origin
)
SELECT origin, n_rows, n_positive,
       CASE WHEN n_rows = 0 THEN NULL ELSE CAST(n_positive AS DOUBLE) / n_rows END AS balance
FROM c"""
CLASS_WEIGHTS_SQL = _W + """
, r AS (SELECT CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS r FROM valid)
SELECT post_id, label, CASE WHEN label = 0 THEN r ELSE 1 - r END AS weight FROM valid, r"""
_BODY_BOUNDS_SQL = f"""
, b AS (
  SELECT i, min(features[i]) AS mn, max(features[i]) AS mx
  FROM valid, range(1, {WIDTH + 1}) t(i) WHERE origin = 'body' GROUP BY i
), bl AS (SELECT list(mn ORDER BY i) AS mins, list(mx ORDER BY i) AS maxs FROM b),
scaled AS (
  SELECT post_id, label,
         list_transform(range(1, {WIDTH + 1}),
           lambda i: CASE WHEN maxs[i] = mins[i] THEN 0.5
                     ELSE (features[i] - mins[i]) / (maxs[i] - mins[i]) END) AS scaled
  FROM valid, bl WHERE origin = 'title'
)"""
MINMAX_FIT_SQL = _W + _BODY_BOUNDS_SQL + """
SELECT CAST(i AS INTEGER) AS feature, mn AS min_value, mx AS max_value, mn = mx AS constant FROM b"""
MINMAX_APPLY_SQL = _W + _BODY_BOUNDS_SQL + "\nSELECT post_id, label, scaled FROM scaled"
SCALED_OUT_OF_RANGE_SQL = _W + _BODY_BOUNDS_SQL + f"""
, long AS (SELECT i, scaled[i] AS s FROM scaled, range(1, {WIDTH + 1}) t(i))
SELECT CAST(i AS INTEGER) AS feature, count(*) FILTER (WHERE s < 0) AS n_below,
       count(*) FILTER (WHERE s > 1) AS n_above, min(s) AS min_scaled, max(s) AS max_scaled
FROM long GROUP BY i"""
