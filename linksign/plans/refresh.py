"""Retraining with the links of the feed, and the choice between the old and the new model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.operators import models as ML
from linksign.operators.ranking import exact_auc
from linksign.operators.validation import WIDTH
from linksign.plans.training import DEFAULT, link_examples
from linksign.session import fresh_dir, stored
from linksign.sources.links import read_table
from linksign.sources.sinks import load_model, save_model
from linksign.streaming.feed import mark_deliveries, message_digest
from linksign.streaming.jobs import valid_feed_row

REPORT = "model string, train_rows bigint, test_rows bigint, auc_score double, kept boolean"


def feed_examples(feed: DataFrame) -> DataFrame:
    """First deliveries of a feed table that a model can use: offset_id, label and vector."""
    first = mark_deliveries(feed.where(valid_feed_row()).withColumn("message", message_digest())).where("is_first")
    return first.select(
        "offset_id", F.when(F.col("link_sentiment") == -1, 0).otherwise(1).alias("label"),
        array_to_vector(F.slice("properties", 1, WIDTH)).alias(ML.RAW),
    )


def start_of_last(rows: DataFrame, order: str, percent: int) -> int | None:
    """The value of the unique column ``order`` at which the last ``percent`` of the rows begin, rounded up.

    Only that column is sorted, across the cluster, and only the row counts of
    the sorted partitions come to Spark's driver.
    """
    # The id holds the partition above bit 33 and the place in the partition below.
    placed = stored(rows.select(order).orderBy(order).withColumn("at", F.monotonically_increasing_id()), "last-rows")
    part = F.shiftright("at", 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    total = sum(c.n for c in counts)
    before = total - -(-total * percent // 100)
    for c in counts:
        if before < c.n:
            return placed.where(F.col("at") == (c.part << 33) + before).first()[0]
        before -= c.n
    return None


def refresh_model(examples: DataFrame, news: DataFrame, path: str, settings: ML.RunSettings = DEFAULT, percent: int = 30) -> DataFrame:
    """Store a model of ``examples``; replace it by one that also knows ``news`` if that one is better.

    Both have ``label`` and the feature vector, ``news`` also ``offset_id``.  The
    last ``percent`` of the news are kept for the comparison and train neither model.
    ``path`` must not exist yet: it gets a folder ``stored`` with the first model, a
    folder ``refreshed`` only if the second one is better; :func:`current_model` loads
    the one in force.  Returns one row per model.  Raises ``ValueError`` when training
    rows lack a class.
    """
    spark = examples.sparkSession
    start = start_of_last(news, "offset_id", percent)
    is_test = F.lit(False) if start is None else F.col("offset_id") >= start
    columns = ["label", ML.RAW]
    test = news.where(is_test)
    training = {"stored": examples.select(*columns)}
    training["refreshed"] = training["stored"].union(news.where(~is_test).select(*columns))

    models, scored = {}, []
    for name, rows in training.items():
        models[name] = ML.fit(settings, rows)
        if name == "stored":
            save_model(models[name], f"{path}/{name}")
        scored.append(ML.score(models[name], test, keep=["label"]).withColumn("model", F.lit(name)))
    area = {r.model: r.auc_score for r in exact_auc(scored[0].union(scored[1]), ["model"]).collect()}
    old, new = area.get("stored"), area.get("refreshed")
    better = old is not None and new is not None and new > old
    if better:
        save_model(models["refreshed"], f"{path}/refreshed")
    n_test = test.count()
    rows = [(name, training[name].count(), n_test, area.get(name), better == (name == "refreshed")) for name in training]
    return spark.createDataFrame(rows, REPORT)


def current_model(spark: SparkSession, path: str):
    """The model in force below ``path``, as :func:`refresh_model` left it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/refreshed/metadata/_SUCCESS")
    replaced = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return load_model(f"{path}/{'refreshed' if replaced else 'stored'}")


def refresh_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the default model gets better on the newest links when it also learns from the feed."""
    examples = link_examples(spark, tables_dir)
    news = feed_examples(read_table(spark, tables_dir, "link_feed")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return refresh_model(examples, news, fresh_dir(spark, "refresh_stored_model"))
    finally:
        news.unpersist()
        examples.unpersist()
