"""Delimited-text reads and writes: header binding, quoting, markers, strict parsing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from emporium.sources.schemas import ORDER_REVIEWS
from emporium.sources.text import read_numeric_table, read_typed_csv, write_csv


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="emporium-text-")


def test_columns_bind_by_header_name_and_unknown_columns_stay_text(spark):
    path = os.path.join(_scratch(), "reviews.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("order_id,extra,review_score,review_id,review_creation_date\n")
        f.write("o1,x,5,r1,2022-01-01 00:00:00\n")
    df = read_typed_csv(spark, path, ORDER_REVIEWS)
    row = df.first()
    assert df.columns[: len(ORDER_REVIEWS.fields)] == ORDER_REVIEWS.fieldNames()
    assert (row["review_id"], row["order_id"], row["review_score"], row["extra"]) == ("r1", "o1", 5, "x")
    assert row["review_comment_message"] is None


def test_round_trip_keeps_quotes_line_breaks_spaces_and_markers(spark):
    # Made-up review texts with the awkward characters real comments carry.
    messages = ['say "hi", ok', "line one\r\nline two", "  padded  ", "NA", "", None, "ótimo 👍️"]
    rows = [(f"r{i}", "o", 5, None, m, None, None) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, ORDER_REVIEWS)
    folder = os.path.join(_scratch(), "order_reviews")
    write_csv(df.repartition(3), folder)
    back = {r["review_id"]: r["review_comment_message"] for r in read_typed_csv(spark, folder, ORDER_REVIEWS).collect()}
    expected = {f"r{i}": (None if m in ("NA", "", None) else m) for i, m in enumerate(messages)}
    assert back == expected


def test_strict_timestamps_fail_the_job(spark):
    path = os.path.join(_scratch(), "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_creation_date\nr1,o1,2022-13-40 00:00:00\n")
    with pytest.raises(Exception, match="cannot parse"):
        read_typed_csv(spark, path, ORDER_REVIEWS).collect()


def test_numeric_table_reads_doubles_and_fails_on_text(spark):
    good = os.path.join(_scratch(), "good.csv")
    with open(good, "w", encoding="utf-8") as f:
        f.write("target;a;b\n1.5;2;3\n-4;5e1;0\n")
    rows = [tuple(r) for r in read_numeric_table(spark, good, sep=";").collect()]
    assert rows == [(1.5, 2.0, 3.0), (-4.0, 50.0, 0.0)]
    bad = os.path.join(_scratch(), "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("target;a\n1;2\nx;3\n")
    with pytest.raises(Exception, match="not a number"):
        read_numeric_table(spark, bad, sep=";").collect()
    empty = os.path.join(_scratch(), "empty.csv")
    with open(empty, "w", encoding="utf-8") as f:
        f.write("target;a\n1;\n")
    with pytest.raises(Exception, match="not a number"):
        read_numeric_table(spark, empty, sep=";").collect()


def test_text_schema_reads_nulls_back_as_nulls(spark):
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    df = spark.createDataFrame([("x", None), ("y", "z")], schema)
    folder = os.path.join(_scratch(), "t")
    write_csv(df, folder)
    back = sorted(tuple(r) for r in read_typed_csv(spark, folder, schema, multiline=False, markers=("",)).collect())
    assert back == [("x", None), ("y", "z")]
