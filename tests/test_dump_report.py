"""The report from a folder of tab-separated files, and reading such folders."""

import os

import pytest

from linksign.plans import training as TR
from linksign.plans.dump_report import report_dump_folder
from linksign.sources.links import BODY_COLUMNS, DUMP_HEADER, read_dump_folder, read_link_tables
from tests.conftest import tables

NULL = "\\N"
OTHER_HEADER = ("POST_PROPERTIES", "POST_LABEL", *DUMP_HEADER[:4])


def write_files(links, folder, header=DUMP_HEADER, columns=BODY_COLUMNS):
    w = links.select(*columns).toDF(*header).write.mode("append").option("sep", "\t").option("header", True)
    w.option("nullValue", NULL).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)


def test_report_of_a_folder_with_two_headers(spark, scratch):
    folder = os.path.join(scratch, "dump files")
    links = read_link_tables(spark, tables("sf0.01"))
    write_files(links.where("origin = 'body'").repartition(3), folder)
    write_files(links.where("origin = 'title'"), folder, OTHER_HEADER, BODY_COLUMNS[:3:-1] + BODY_COLUMNS[:4])
    read = read_dump_folder(spark, folder, NULL)
    assert read.exceptAll(links.drop("origin")).count() == 0 == links.drop("origin").exceptAll(read).count()

    report = report_dump_folder(spark, folder, null_value=NULL)
    assert report.rows == links.count() and report.columns == list(BODY_COLUMNS)
    cells = {(r.split, r.label): r for r in report.run.outcomes.collect()}
    assert list(cells) == [("train", 0), ("train", 1), ("test", 0), ("test", 1)]
    assert all(r.n_rows == r.pred_0 + r.pred_1 for r in cells.values())
    assert sum(r.n_rows for r in cells.values()) + sum(report.run.invalid_rows.values()) == report.rows
    right = cells["test", 0].pred_0 / cells["test", 0].n_rows + cells["test", 1].pred_1 / cells["test", 1].n_rows
    assert right / 2 >= 0.65
    assert report.run.predictions.count() == 25
    assert {r.column_name for r in report.profile.collect()} >= {"label", "p1", "p86", "source_community"}


def test_unknown_header_fails(spark, scratch):
    links = read_link_tables(spark, tables("sf0.001"))
    write_files(links, scratch + "/d")
    write_files(links, scratch + "/d", (*DUMP_HEADER[:5], "NOTES"))
    with pytest.raises(ValueError, match="NOTES.*does not map"):
        read_dump_folder(spark, scratch + "/d")


def test_training_rows_of_one_class_or_none_fail_clearly(spark):
    links = read_link_tables(spark, tables("sf0.001"), positions=True)
    with pytest.raises(ValueError, match="one class only"):
        TR.holdout_report(links.where("link_sentiment = '1'"))
    with pytest.raises(ValueError, match="no training rows"):
        TR.holdout_report(links.where("false"))
