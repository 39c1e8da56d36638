"""Jobs that store their results: typed link ingestion and saved training runs.

Each job takes an output folder.  The ``(spark, tables_dir)`` forms write to a
new folder below the cluster's shared folder (``spark.checkpoint.dir``) and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.operators import models as ML
from linksign.operators.validation import REASONS, WIDTH, check_links, typed_links
from linksign.plans.training import DEFAULT, holdout, link_examples
from linksign.session import fresh_dir
from linksign.sources import sinks
from linksign.sources.links import BODY_COLUMNS, read_link_tables

__all__ = ["REASONS", "ingest_to", "save_run", "ingest_links_stored", "save_run_outputs"]


def ingest_to(spark: SparkSession, tables_dir: str, out_dir: str, overwrite: bool = False) -> dict[str, str]:
    """Write the typed link table and the quarantine of invalid rows.

    Both files are read with their declared all-text columns (title headers
    mapped), checked once and persisted for the two writes.  Returns the two
    output paths.  Law: typed rows plus quarantined rows equal input rows.
    """
    c = check_links(read_link_tables(spark, tables_dir), WIDTH).persist()
    paths = {"links": f"{out_dir}/links", "quarantine": f"{out_dir}/quarantine"}
    try:
        sinks.write_table(typed_links(c.where(F.col("reason").isNull())), paths["links"], overwrite)
        bad = c.where(F.col("reason").isNotNull()).select("origin", *BODY_COLUMNS, "reason")
        sinks.write_table(bad, paths["quarantine"], overwrite)
    finally:
        c.unpersist()
    return paths


def ingest_links_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed link table written with its quarantine to a new shared folder, read back."""
    paths = ingest_to(spark, tables_dir, fresh_dir(spark, "ingest_links"))
    return spark.read.parquet(paths["links"])


def save_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    settings: ML.RunSettings = DEFAULT,
    overwrite: bool = False,
) -> str:
    """Train a hold-out run and store its pipeline and test predictions.

    Files go to ``out_dir/models/<run_name>`` and ``out_dir/preds/<run_name>``;
    the name encodes every parameter.  An existing output makes the call fail
    unless ``overwrite``.  The stored model is reloaded and must reproduce the
    scores within 1e-9.  Returns the predictions path.
    """
    name = settings.run_name()
    model_path, preds_path = f"{out_dir}/models/{name}", f"{out_dir}/preds/{name}"
    if not overwrite:
        for path in (model_path, preds_path):
            sinks.require_absent(spark, path)
    ex = link_examples(
        spark, tables_dir, split_seed=settings.split_seed, train_share=settings.train_share, fraction=settings.fraction
    )
    try:
        h = holdout(ex, settings)
        test = ex.where(F.col("split") == "test")
        preds = ML.score(h.model, test, keep=["post_id", "label"]).select(
            F.lit(name).alias("run_name"), "post_id", "label", "score", "prediction"
        )
        sinks.save_model(h.model, model_path, overwrite)
        sinks.write_table(preds, preds_path, overwrite)
        again = sinks.load_model(model_path)
        both = ML.score(h.model, test, keep=[ML.RAW]).withColumnRenamed("score", "_s1")
        both = ML.score(again, both.select(ML.RAW, "_s1"), keep=["_s1"])
        worst = both.agg(F.max(F.abs(F.col("score") - F.col("_s1"))).alias("d")).first().d
        if worst is not None and worst > 1e-9:
            raise RuntimeError(f"reloaded model changed scores by up to {worst}")
    finally:
        ex.unpersist()
    return preds_path


def save_run_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored test predictions of the default logistic run, read back from storage."""
    path = save_run(spark, tables_dir, fresh_dir(spark, "save_run_outputs"))
    return spark.read.parquet(path)
