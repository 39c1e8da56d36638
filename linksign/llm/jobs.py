"""The operators applied to a folder of tables, each job taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.llm import (
    bpe,
    hamming_search,
    language_id,
    language_model,
    licenses,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    repeated_text,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _remainder(key: str, of: int) -> Column:
    """A stable way to deal rows into ``of`` parts by their key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % of


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rules = quality_rules.order_rules(docs)
    verdict = quality_rules.quality_verdict("text", rules, measures)
    failed = (F.col("v.n_words") < 20) | (100 * F.col("v.n_repeat_words") > 30 * F.col("v.n_words"))
    return docs.select("doc_id", verdict.alias("v")).select(
        "doc_id", *(f"v.{name}" for name in measures), failed.alias("base_failed"), "v.kept"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality for every document, by a model fitted on three quarters of the labels."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_remainder("doc_id", 4) != 2)
    model = quality_model.fit_quality_model(quality_model.labelled_sample(docs, labels, "doc_id", "quality"))
    score = quality_model.quality_score("text", model)
    return docs.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), score.alias("v")).select(
        "doc_id", "held_out", "v.score", (F.col("v.score") >= 0.7).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by centroids fitted on two thirds of the documents."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(docs.where(_remainder("doc_id", 3) != 1))
    found = language_id.language_of("text", model)
    return docs.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), found.alias("v")).select(
        "doc_id", "held_out", F.col("v.lang").alias("lang_pred"), "v.score", "v.far"
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = _table(spark, tables_dir, "documents")
    digest = bpe.token_digest("text", bpe.default_vocabulary())
    return docs.select("doc_id", digest.alias("v")).select("doc_id", "v.*")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), bpe.default_vocabulary())


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign bits, of every vector whose id is divisible by 50."""
    rows = _table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code("embedding").alias("code")
    )
    return hamming_search.nearest_codes(rows, rows.where(F.col("id") % 50 == 0), 10)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, with the places of the phrases that name one by themselves."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        F.col("confidence").alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it is the one to keep."""
    found = near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of 200 bytes that occur elsewhere are removed."""
    return repeated_text.removal_digest(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by a model trained on four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 5) == 1
    model = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
