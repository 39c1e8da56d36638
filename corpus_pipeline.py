"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its decisions take effect:
quality rules and language identification drop documents, near-duplicate
detection keeps one of each group, repeated passages are cut out of the texts,
and the rest is packed into sequences.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.llm import bpe, language_id, near_dedup, packing, quality_rules, repeated_text
from linksign.llm.storage import stored


def _passing(docs: DataFrame, verdict, passes: str) -> DataFrame:
    """The rows whose verdict ``v`` meets the condition, with their own columns."""
    return docs.select(F.struct("*").alias("row"), verdict.alias("v")).where(passes).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return _passing(docs, quality_rules.quality_verdict("text", quality_rules.order_rules(docs)), "v.kept")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near enough to a language of the corpus."""
    return _passing(docs, language_id.language_of("text", language_id.fit_language_model(docs)), "not v.far")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, with the least id; rows without an id all stay."""
    copies = near_dedup.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    left = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return left.select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; ``n_chars`` follows the text.

    Rows without an id stay as they are.
    """
    named = docs.where("doc_id is not null")
    left = repeated_text.without_repeats(named).select("doc_id", F.col("kept").alias("text"))
    left = left.dropDuplicates(["doc_id"]).withColumn("n_chars", F.length("text").cast("long"))
    cut = named.drop("text", "n_chars").join(left, "doc_id").select(docs.columns)
    return cut.unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as places in sequences of a fixed length."""
    return packing.pack_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
