"""Text readers for every layout, and the line-level preparation operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import prepare
from tillroll.sources.delimited import read_customers, read_line_items, read_sales


def write(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_sales_reader_keeps_dates_and_times_as_text(spark, tmp_path):
    # Made-up sales lines with CRLF ends and padding.
    path = write(tmp_path, "sales.csv", "1, 2/1/17 ,9:05,10,4\r\n2,02/01/17,14:00:00,3,7\r\n")
    rows = sorted(tuple(r) for r in read_sales(spark, path).collect())
    assert rows == [(1, "2/1/17", "9:05", 10, 4), (2, "02/01/17", "14:00:00", 3, 7)]


def test_sales_reader_rejects_an_empty_number(spark, tmp_path):
    # An empty field where a number belongs breaks the layout.
    path = write(tmp_path, "sales.csv", "1,2/1/17,9:05,10,\n")
    with pytest.raises(Exception, match="empty customer_id"):
        read_sales(spark, path).collect()


def test_line_item_reader_fails_on_a_bad_quantity(spark, tmp_path):
    path = write(tmp_path, "items.csv", "1,1,1,2\n2,1,2,two\n")
    with pytest.raises(Exception, match="malformed line_items line"):
        read_line_items(spark, path).collect()
    assert [r.item_id for r in read_line_items(spark, path, on_error="drop").collect()] == [1]


def test_customer_reader_keeps_zip_text_and_accents(spark, tmp_path):
    path = write(tmp_path, "customers.csv", '5,"Zoë  Li",3/4/80,"5 Pine, Apt 2",Austin,02108,Texas,512 555 0150\n')
    r = read_customers(spark, path).first()
    assert (r.name, r.address, r.zip) == ("Zoë  Li", "5 Pine, Apt 2", "02108")


def test_project_fields_types_and_missing_fields(spark):
    lines = spark.createDataFrame([("7, x ,1.005",), ("8",), ("x,y,z",)], "value string")
    rows = prepare.project_fields(lines, [(0, "id", "bigint"), (1, "name", "string"), (2, "price", "money")]).collect()
    assert [(r.id, r.name, r.price, r.field_count) for r in rows] == [
        (7, "x", Decimal("1.01"), 3),
        (8, None, None, 1),
        (None, "y", None, 3),
    ]


def test_dates_and_month_keys_on_a_table(spark):
    df = spark.createDataFrame([("2/30/17",), ("02/01/2017",)], "date_text string")
    dated = prepare.normalize_dates(df).collect()
    assert [r.sale_date for r in dated] == [dt.date(2017, 3, 2), dt.date(2017, 2, 1)]
    assert [r.year_month for r in prepare.bucket_by_month(df).collect()] == ["17-2", "2017-02"]
    assert [r.year_month for r in prepare.bucket_by_month(df, month_key="calendar").collect()] == ["2017-03", "2017-02"]


def test_append_random_columns_depends_on_the_key_only(spark):
    df = spark.createDataFrame([(7, "a"), (8, "b")], "line_id bigint, value string")
    a = [tuple(r) for r in prepare.append_random_columns(df, "line_id", 42, {"a": (1, 100)}).collect()]
    b = [tuple(r) for r in prepare.append_random_columns(df.repartition(2), "line_id", 42, {"a": (1, 100)}).orderBy("line_id").collect()]
    assert a[0] == (7, "a", 99) and sorted(a) == b
