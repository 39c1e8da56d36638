"""Random splits and folds: sizes within their bounds, every valid row in exactly one part."""

import math

from pyspark.sql import functions as F

from linksign.operators.validation import valid_links
from linksign.plans import draws
from linksign.sources.links import read_link_tables
from tests.conftest import tables

D = tables("sf0.1")


def within(n, total, share):
    """Five standard deviations of a binomial count."""
    return abs(n - total * share) <= 5 * math.sqrt(total * share * (1 - share))


def test_split_and_folds(spark):
    total = valid_links(read_link_tables(spark, D)).count()
    split = {r.split: r["count"] for r in draws.split_train_test(spark, D).groupBy("split").count().collect()}
    assert split.keys() == {"train", "test"} and sum(split.values()) == total
    assert within(split["train"], total, 0.7)
    folds = {r.fold: r["count"] for r in draws.assign_folds(spark, D).groupBy("fold").count().collect()}
    assert folds.keys() == {1, 2, 3, 4} and sum(folds.values()) == total
    assert all(within(n, total, 0.25) for n in folds.values())


def test_draws_do_not_depend_on_partitions_and_are_independent(spark):
    d = tables("sf0.01")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        many = draws.split_train_test(spark, d).groupBy("post_id").agg(F.sort_array(F.collect_list("split"))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    few = draws.split_train_test(spark, d).groupBy("post_id").agg(F.sort_array(F.collect_list("split"))).collect()
    assert sorted(many) == sorted(few)
    half = draws.sample_links(spark, D, fraction=0.5)
    assert within(half.count(), read_link_tables(spark, D).count(), 0.5)
