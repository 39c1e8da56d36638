"""Does the classifier hold up over time, and does a community's past help it?

Both jobs use each link's post time: one tests on links that were not yet made when
the model was fitted, the other adds what was known about the two communities before
each link.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.functions.text import name_key, post_time_as_written
from linksign.operators import metrics as M
from linksign.operators import models as ML
from linksign.operators.history import with_earlier_totals
from linksign.operators.sampling import POSITION
from linksign.plans.training import DEFAULT, in_parallel, parse_examples, usable
from linksign.sources.links import read_link_tables

_AT = ("source", "target", "at")


def timed_examples(links: DataFrame) -> DataFrame:
    """Valid links with a readable post time as model input, with ``source``, ``target`` and ``at``."""
    timed = links.select(
        "*", name_key("source_community").alias("source"), name_key("target_community").alias("target"),
        post_time_as_written("post_time").alias("at"),
    )
    return usable(parse_examples(timed.where(F.col("at").isNotNull()), keep=_AT))


def backtest(examples: DataFrame, settings: ML.RunSettings = DEFAULT) -> DataFrame:
    """One row per half-year but the first: the model fitted on all earlier rows, tested on its own.

    ``accuracy`` and ``auc_score`` are null when the earlier rows lack a class.
    """
    spark = examples.sparkSession
    half = F.make_date(F.year("at"), F.when(F.month("at") < 7, 1).otherwise(7), F.lit(1))
    rows = examples.withColumn("period_start", half).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {(r.period_start, r.label): r["count"] for r in rows.groupBy("period_start", "label").count().collect()}
        periods = sorted({p for p, _ in counts})

        def earlier(period, label: int) -> int:
            return sum(counts.get((p, label), 0) for p in periods if p < period)

        def tested(period):
            def run() -> DataFrame:
                model = ML.fit(settings, rows.where(F.col("period_start") < F.lit(period)))
                return ML.score(model, rows.where(F.col("period_start") == F.lit(period)), keep=["period_start", "label"])
            return run

        fitted = [p for p in periods[1:] if earlier(p, 0) and earlier(p, 1)]
        scored = in_parallel([tested(p) for p in fitted])
        found = {}
        if scored:
            found = {r.period_start: r for r in M.evaluate(reduce(DataFrame.unionByName, scored), ["period_start"]).collect()}
    finally:
        rows.unpersist()
    out = [
        (
            p, earlier(p, 0) + earlier(p, 1), counts.get((p, 0), 0) + counts.get((p, 1), 0), counts.get((p, 0), 0),
            found[p].accuracy if p in found else None, found[p].auc_score if p in found else None,
        )
        for p in periods[1:]
    ]
    return spark.createDataFrame(
        out, "period_start date, train_rows bigint, test_rows bigint, test_negative bigint, accuracy double, auc_score double"
    )


def backtest_by_half_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the default classifier works on links made after those it was fitted on."""
    return backtest(timed_examples(read_link_tables(spark, tables_dir, positions=True)))


def with_history(examples: DataFrame) -> DataFrame:
    """Add ``history``: earlier links of the source and to the target, each with the negative share.

    Totals are worked out on narrow rows; the feature vectors are joined to them once.
    """
    past = examples.select(POSITION, *_AT, "label")
    for role in ("source", "target"):
        past = with_earlier_totals(past, [role], "at", {f"{role}_links": F.lit(1), f"{role}_negative": 1 - F.col("label")})
    known = [
        x for role in ("source", "target")
        for x in (F.col(f"{role}_links").cast("double"), F.coalesce(F.try_divide(f"{role}_negative", f"{role}_links"), F.lit(0.0)))
    ]
    return examples.join(past.select(POSITION, *_AT, F.array(*known).alias("history")), [POSITION, *_AT])


def history_lift(examples: DataFrame, settings: ML.RunSettings = DEFAULT) -> DataFrame:
    """Two fits on the same rows and split, without and with the history of the two communities."""
    both = F.concat(vector_to_array(ML.RAW), F.col("history"))
    rows = with_history(examples).select("split", "label", ML.RAW, array_to_vector(both).alias("with_history"))
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def run(name: str, vector: str):
            def scored() -> DataFrame:
                data = rows.select("split", "label", F.col(vector).alias(ML.RAW))
                model = ML.fit(settings, data.where("split = 'train'"))
                return ML.score(model, data.where("split = 'test'"), keep=["label"]).withColumn("features", F.lit(name))
            return scored

        scored = in_parallel([run("properties", ML.RAW), run("properties_and_history", "with_history")])
        train_rows = rows.where("split = 'train'").count()
        found = M.evaluate(reduce(DataFrame.unionByName, scored), ["features"]).collect()
    finally:
        rows.unpersist()
    return examples.sparkSession.createDataFrame(
        [(r.features, train_rows, r.n_rows, r.accuracy, r.auc_score) for r in found],
        "features string, train_rows bigint, test_rows bigint, test_accuracy double, auc_score double",
    )


def history_lift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the past links of a link's communities help to predict its sign."""
    examples = timed_examples(read_link_tables(spark, tables_dir, positions=True)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return history_lift(examples)
    finally:
        examples.unpersist()
