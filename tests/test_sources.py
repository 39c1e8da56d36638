"""Part files of one table must have the same columns."""

import pytest

from linksign.sources.links import read_link_tables, table_path


def write_tables(spark, folder, *body_parts):
    columns = ["source_community", "target_community", "post_id", "post_time"]
    title = spark.createDataFrame([("a", "b", "t1", None, "1", "0")], ", ".join(f"{c} string" for c in [*columns, "post_label", "post_properties"]))
    title.write.parquet(table_path(folder, "title_links"))
    for names in body_parts:
        part = spark.createDataFrame([tuple(None if n == "post_time" else n for n in names)], ", ".join(f"{n} string" for n in names))
        part.write.mode("append").parquet(table_path(folder, "body_links"))


WHOLE = ["source_community", "target_community", "post_id", "post_time", "link_sentiment", "properties"]


def test_columns_in_another_order_and_nulls_are_read(spark, scratch):
    write_tables(spark, scratch, WHOLE, WHOLE[::-1])
    rows = read_link_tables(spark, scratch).where("origin = 'body'").collect()
    assert [r[1:] for r in rows] == [("source_community", "target_community", "post_id", None, "link_sentiment", "properties")] * 2


@pytest.mark.parametrize("positions", [False, True])
def test_a_part_file_without_a_column_fails(spark, scratch, positions):
    write_tables(spark, scratch, WHOLE, [c for c in WHOLE if c != "link_sentiment"])
    with pytest.raises(Exception, match="has no column link_sentiment"):
        read_link_tables(spark, scratch, positions).collect()


def test_a_part_file_with_another_column_fails(spark, scratch):
    write_tables(spark, scratch, WHOLE, [*WHOLE, "note"])
    with pytest.raises(ValueError, match="does not map"):
        read_link_tables(spark, scratch)
