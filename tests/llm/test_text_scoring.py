"""Quality rules, quality model, language identification and BPE on small inputs."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linksign.llm import bpe, jobs, language_id, quality_model, quality_rules
from tests.conftest import tables
from tests.llm.odd import ODD_TEXTS, no_documents, odd_documents

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_measures(text):
    """The measures one text at a time, straight from their definitions."""
    words = [w.decode("utf-8") for w in (text or "").encode().split()]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice("ab \n#é|") for _ in range(rng.randrange(400))) for _ in range(200)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", quality_rules.quality_verdict("text", measures=MEASURES).alias("v")).collect()
    for row in rows:
        assert tuple(row.v[m] for m in MEASURES) == plain_measures(texts[row.i]), texts[row.i]


def test_order_of_rules_changes_no_verdict(spark):
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet")
    ordered = quality_rules.order_rules(docs)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in quality_rules.RULES)
    one = docs.select("doc_id", quality_rules.quality_verdict("text", ordered).alias("a"))
    two = docs.select("doc_id", quality_rules.quality_verdict("text", ordered[::-1]).alias("b"))
    assert one.join(two, "doc_id").where("a.kept <> b.kept").count() == 0


def test_rules_keep_good_and_reject_bad_documents(spark):
    found = jobs.rule_verdicts(spark, tables("sf0.01"))
    labels = spark.read.parquet(tables("sf0.01") + "/labels.parquet")
    share = found.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = dict(map(tuple, share.collect()))
    assert share[1] > 0.98 and share[0] < 0.1


def test_quality_model_on_held_out_labels(spark):
    found = jobs.quality_scores(spark, tables("sf0.1"))
    labels = spark.read.parquet(tables("sf0.1") + "/labels.parquet")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    shares = dict(map(tuple, found.where("held_out").join(labels, "doc_id").groupBy("quality").agg(right).collect()))
    assert shares[0] > 0.9 and shares[1] > 0.97


def test_languages_of_held_out_documents(spark):
    found = jobs.document_languages(spark, tables("sf0.1"))
    docs = spark.read.parquet(tables("sf0.1") + "/documents.parquet").select("doc_id", "lang")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert found.where("held_out").join(docs, "doc_id").agg(right).first()[0] > 0.98


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.default_vocabulary()


def test_ids_equal_the_tokenizer_library(spark, vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder = bpe.Codec(vocabulary)
    rng = random.Random(3)
    alphabet = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'ll", "!", ".", "é", "ß", " ", " ", "\u0085", "\u00a0", "\u2003", "\u3000", "à",
                "9", "42", "日本", "😀", "\x00", "\x1f", "<|endoftext|>", "<|", "A", "Ing", "　", "“", " ", "–"]
    texts = [t for t in ODD_TEXTS if t] + ["".join(rng.choices(alphabet, k=rng.randrange(1, 30))) for _ in range(5_000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = coder.encode(text.encode())
        assert len(packed) == 4 * len(ids) and b"".join(i.to_bytes(4, "little") for i in ids) == packed, text[:80]
        assert coder.decode(ids).decode() == text == library.decode(ids, skip_special_tokens=False)


def test_digests(spark, vocabulary):
    rows = odd_documents(spark).select("text", bpe.token_digest("text", vocabulary).alias("v"), bpe.token_ids("text", vocabulary).alias("w")).collect()
    for row in rows:
        assert row.v.n_tokens == len(row.w.ids)
        assert row.v.ids_sha256 == hashlib.sha256(",".join(map(str, row.w.ids)).encode()).hexdigest()
        assert row.v.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_odd_rows_get_a_result(spark, vocabulary):
    odd = odd_documents(spark)
    languages = language_id.fit_language_model(odd)
    quality = quality_model.fit_quality_model(odd.withColumn("label", F.col("doc_id") % 2))
    functions = {
        "rules": quality_rules.quality_verdict("text"),
        "quality": quality_model.quality_score("text", quality),
        "language": language_id.language_of("text", languages),
    }
    rows = odd.select("*", *(f.alias(f"out_{name}") for name, f in functions.items())).collect()
    assert len(rows) == odd.count()
    for row in rows:
        assert 0 <= row.out_quality.score <= 1 and 0 <= row.out_language.score <= 1
        assert (row.out_language.lang == "und") == (not any(c.isalpha() for c in row.text or ""))
        if not (row.text or "").split():
            assert not row.out_rules.kept


def test_empty_tables(spark, vocabulary):
    none = no_documents(spark)
    assert language_id.fit_language_model(none).languages == []
    model = quality_model.fit_quality_model(none.withColumn("label", F.lit(1)))
    assert len(quality_rules.order_rules(none)) == len(quality_rules.RULES)
    assert none.select(quality_model.quality_score("text", model), bpe.token_digest("text", vocabulary)).collect() == []
    some = odd_documents(spark).select(language_id.language_of("text", language_id.fit_language_model(none)).alias("v"))
    assert {row.v.lang for row in some.collect()} == {"und"}
