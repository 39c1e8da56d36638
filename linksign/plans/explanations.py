"""Why the classifier calls a link negative."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.operators import models as ML
from linksign.plans.training import DEFAULT, link_examples

REASONS = 3


def explain_negative_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid link that the default model calls negative, with what each property did to its score.

    ``pushes``: per feature, its coefficient times the scaled value's distance from
    the mean over all valid links.  Their sum is the log odds of label 1 less a
    constant, so the lowest ones are the ``reasons`` (feature numbers, lowest first).
    Raises ``ValueError`` when the valid links lack a class.
    """
    examples = link_examples(spark, tables_dir)
    try:
        model = ML.fit(DEFAULT, examples)
        means = model.transform(examples).select(Summarizer.mean(F.col(ML.SCALED))).first()[0]
    finally:
        examples.unpersist()
    coefficients, means = (F.array(*[F.lit(float(x)) for x in v]) for v in (ML.classifier_stage(model).coefficients, means))
    scored = model.transform(link_examples(spark, tables_dir, persist=False))
    above_mean = F.zip_with(vector_to_array(ML.SCALED), means, lambda x, mean: x - mean)
    out = scored.select(
        "origin", "post_id", "label", vector_to_array("probability")[1].alias("score"),
        F.zip_with(above_mean, coefficients, lambda x, c: x * c).alias("pushes"),
    ).where("score <= 0.5")
    ranked = F.array_sort(F.transform("pushes", lambda x, i: F.struct(x.alias("push"), (i + 1).alias("feature"))))
    return out.withColumn("reasons", F.slice(ranked["feature"], 1, REASONS))
