"""Operators on small inputs built here, including odd rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from linksign.functions import text as TX
from linksign.operators import metrics as M
from linksign.operators import ranking
from linksign.operators.ranking import binned_auc, exact_auc, roc_points
from linksign.operators.sampling import bernoulli, fold_number, split_label, with_draws
from linksign.operators.validation import check_links
from linksign.operators.weights import class_weights, positive_share
from linksign.plans.draws import sample_links
from linksign.sources.links import DUMP_HEADER, read_link_files, read_link_tables, read_link_tsv
from tests.conftest import tables


def _check(spark, rows, width=3):
    df = spark.createDataFrame(rows, "link_sentiment string, properties string")
    return {
        (r.link_sentiment, r.properties): r
        for r in check_links(df, width).collect()
    }


def test_parse_edge_cases(spark):
    rows = [
        ("-1", "1,2.5,-3"), ("+1", "1e3, 2 ,0"), ("0", "1,2,3"), ("-2", "1,2,3"),
        ("1", "1,2,3,4"), ("1", "1,2"), ("1", "1,,3"), ("1", "1,x,3"), ("1", None),
        ("1", "1,nan,3"), ("1", "1,inf,3"), ("1", "1,1e400,3"), ("1.0", "1,2,3"),
        ("x", "1,2,3"), (None, "1,2,3"), (" 1", "1,2,3"), ("-1 ", "1,2,3"), ("1", "--1,2,3"),
        ("99999999999", "1,2,3"), ("1", ".5,1.,-0"),
    ]
    got = _check(spark, rows)
    assert got[("-1", "1,2.5,-3")].label == 0 and got[("-1", "1,2.5,-3")].props == [1.0, 2.5, -3.0]
    assert got[("+1", "1e3, 2 ,0")].props == [1000.0, 2.0, 0.0]
    assert got[("0", "1,2,3")].label == 1 and got[("-2", "1,2,3")].label == 1
    assert got[("1", "1,2,3,4")].reason is None and len(got[("1", "1,2,3,4")].props) == 4
    assert got[("1", "1,2")].reason == "too_short"
    assert got[("1", "1,,3")].reason == "bad_token" and got[("1", "1,x,3")].reason == "bad_token"
    assert got[("1", None)].reason == "no_properties"
    for p in ("1,nan,3", "1,inf,3", "1,1e400,3"):
        assert got[("1", p)].reason == "not_finite" and got[("1", p)].props is None
    for s in ("1.0", "x", None, "99999999999"):
        assert got[(s, "1,2,3")].reason == "bad_sign" and got[(s, "1,2,3")].label is None
    assert got[(" 1", "1,2,3")].sign == 1 and got[("-1 ", "1,2,3")].sign == -1
    assert got[("1", "--1,2,3")].reason == "bad_token"
    assert got[("1", ".5,1.,-0")].props == [0.5, 1.0, -0.0]


def test_reason_order_bad_token_before_not_finite(spark):
    got = _check(spark, [("1", "nan,x"), ("x", None)])
    assert got[("1", "nan,x")].reason == "bad_token"
    assert got[("x", None)].reason == "bad_sign"


def _scored(spark, with_neg_prediction=True):
    pos = [0.9, 0.8, 0.7, 0.6, 0.5, 0.3]
    neg = [0.7, 0.4, 0.2, 0.1]
    rows = [(1, s) for s in pos] + [(0, s) for s in neg]
    df = spark.createDataFrame(rows, "label int, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("double")).withColumn("g", F.lit(1))


def test_metrics_by_hand(spark):
    e = M.evaluate(_scored(spark), ["g"]).first()
    assert (e.tp, e.fp, e.tn, e.fn) == (4, 1, 3, 2)
    assert e.accuracy == pytest.approx(0.7) and e.precision == pytest.approx(0.8)
    assert e.recall == pytest.approx(2 / 3) and e.fpr == pytest.approx(0.25)
    assert e.auc_hard == pytest.approx(17 / 24) and e.auc_score == pytest.approx(0.8125)


def test_metrics_without_positive_predictions(spark):
    df = _scored(spark).withColumn("prediction", F.lit(0.0))
    e = M.evaluate(df, ["g"]).first()
    assert e.precision is None
    x = {r.label: (r.pred_0, r.pred_1) for r in M.crosstab(df, ["g"]).collect()}
    assert x == {0: (4, 0), 1: (6, 0)}


def test_one_label_auc_is_null(spark):
    df = _scored(spark).where("label = 1")
    assert exact_auc(df, ["g"]).first().auc_score is None
    assert binned_auc(df, ["g"]).count() == 0


def test_exact_auc_matches_pairs_with_many_ranges(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2), rnd.randint(0, 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "label int, score double, g int")
    got = {r.g: r.auc_score for r in exact_auc(df, ["g"]).collect()}
    for g in range(3):
        pos = [s for y, s, k in rows if k == g and y == 1]
        neg = [s for y, s, k in rows if k == g and y == 0]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    pts = roc_points(df, ["g"]).where("g = 0").orderBy("score").first()
    assert pts.tpr == 1.0 and pts.fpr == 1.0


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,)], "label int")
    w = class_weights(df).collect()
    assert sorted(r.weight for r in w) == [0.25, 0.25, 0.25, 0.75]
    with pytest.raises(ValueError):
        positive_share(df.where("label = 1"))
    with pytest.raises(ValueError):
        positive_share(df.limit(0))


def test_draws_sizes_and_stability(spark):
    n = 20000
    df = spark.range(n).repartition(4)
    d = with_draws(df, u=11, v=12).persist()
    s = d.select(split_label("u", 0.7).alias("s"), fold_number("v", 4).alias("f"))
    counts = {r.s: r["count"] for r in s.groupBy("s").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    folds = {r.f: r["count"] for r in s.groupBy("f").count().collect()}
    assert set(folds) == {1, 2, 3, 4}
    for c in folds.values():
        assert abs(c - n / 4) <= 4 * math.sqrt(n * 0.25 * 0.75)
    kept = bernoulli(d, 0.25, u="u").count()
    assert abs(kept - 0.25 * n) <= 4 * math.sqrt(n * 0.25 * 0.75)
    assert bernoulli(d, 1.5, u="u").count() == n
    again = {r.id for r in bernoulli(d, 0.25, u="u").collect()}
    assert len(again) == kept


def test_draws_do_not_depend_on_file_splits(spark):
    draws = []
    for splits in ("1", "8"):
        spark.conf.set("spark.sql.files.minPartitionNum", splits)
        draws.append(sorted(map(tuple, sample_links(spark, tables("sf0.001"), 0.3).select("origin", "post_id").collect())))
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert draws[0] == draws[1] and draws[0]


def test_long_malformed_property_rows(spark):
    long = ",".join(["1.5"] * 100_000)
    df = spark.createDataFrame([(long + ",x",), (long + ",nan",), (long,)], "p string")
    reasons = [r[0] for r in df.select(TX.property_reason("p", 86)).collect()]
    assert reasons == ["bad_token", "not_finite", None]


def test_score_area_with_billions_of_rows_per_class(spark, monkeypatch):
    counts = spark.createDataFrame([(0, 0.2, 0, 4_000_000_000), (0, 0.8, 4_000_000_000, 0)], "_all int, score double, pos long, neg long")
    monkeypatch.setattr(ranking, "class_counts", lambda *args: counts)
    scored = spark.createDataFrame([(0.2, 0)], "score double, label int")
    assert ranking.exact_auc(scored).first().auc_score == 1.0


def test_deviating_part_file_fails(spark, scratch):
    body = spark.read.parquet(tables("sf0.001") + "/body_links.parquet")
    body.write.parquet(scratch + "/body_links.parquet")
    body.withColumnRenamed("link_sentiment", "sign").write.mode("append").parquet(scratch + "/body_links.parquet")
    with pytest.raises(ValueError):
        read_link_tables(spark, scratch)


def _write_tsv(path, header, rows):
    with open(path, "w") as f:
        f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join(r) + "\n")


ROW = ("n8", "n41", "p0", "2024-01-01 00:00:07", "-1", "412.0,-0.13,1")


def test_tsv_folder_reads_every_file_and_keeps_repeats(spark, scratch):
    _write_tsv(os.path.join(scratch, "links-body.tst"), DUMP_HEADER, [ROW])
    _write_tsv(os.path.join(scratch, "links-title.tsv"), DUMP_HEADER, [ROW])
    _write_tsv(os.path.join(scratch, "_ignored.tsv"), DUMP_HEADER, [ROW])
    df = read_link_tsv(spark, scratch)
    rows = df.collect()
    assert len(rows) == 2 and all(tuple(r) == ROW for r in rows)


def test_tsv_header_mismatch_fails(spark, scratch):
    swapped = list(DUMP_HEADER)
    swapped[0], swapped[1] = swapped[1], swapped[0]
    _write_tsv(os.path.join(scratch, "a.tsv"), swapped, [ROW])
    with pytest.raises(Exception):
        read_link_tsv(spark, scratch).collect()


def test_tsv_title_header_maps_by_name(spark, scratch):
    title = DUMP_HEADER[:4] + ("POST_LABEL", "POST_PROPERTIES")
    os.makedirs(os.path.join(scratch, "t"))
    os.makedirs(os.path.join(scratch, "b"))
    _write_tsv(os.path.join(scratch, "t", "x.tsv"), title, [ROW])
    _write_tsv(os.path.join(scratch, "b", "x.tsv"), DUMP_HEADER, [ROW, ROW])
    df = read_link_files(spark, {
        "body": (os.path.join(scratch, "b"), DUMP_HEADER),
        "title": (os.path.join(scratch, "t"), title),
    })
    got = sorted((r.origin, r.link_sentiment, r.properties) for r in df.collect())
    assert got == [("body", "-1", ROW[5])] * 2 + [("title", "-1", ROW[5])]


def test_name_key_and_sign(spark):
    df = spark.createDataFrame([(" Foo ", "+1"), ("FOO", "-1"), ("foo", "1.0")], "n string, s string")
    r = df.select(TX.name_key("n").alias("k"), TX.parse_sign("s").alias("s")).collect()
    assert {x.k for x in r} == {"foo"}
    assert [x.s for x in r] == [1, -1, None]


def test_possessive_pattern_accepts_the_same_texts():
    import itertools
    import re

    plain = re.compile(TX.NUMBERS_PATTERN.replace("$", r"\Z"))
    fast = re.compile(TX.NUMBERS_PATTERN_JVM.replace("$", r"\Z"))
    pieces = ["1", "12", ".", "5", "e", "E", "+", "-", " ", ","]
    for n in range(1, 6):
        for combo in itertools.product(pieces, repeat=n):
            s = "".join(combo)
            assert bool(plain.match(s)) == bool(fast.match(s)), s


def test_examples_can_fail_on_a_bad_row(spark):
    from linksign.operators.validation import examples

    # made-up rows for the test: one good, one with a bad sign
    df = spark.createDataFrame(
        [("p1", "1", "1,2,3"), ("p2", "x", "1,2,3")],
        "post_id string, link_sentiment string, properties string",
    )
    assert [r.post_id for r in examples(df, 3).collect()] == ["p1"]
    with pytest.raises(Exception, match="p2"):
        examples(df, 3, on_invalid="raise").collect()
