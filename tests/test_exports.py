"""Parsing, validation and quarantine of raw export lines; text readers and report layouts."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import pytest

from tillroll.sources.delimited import read_products, read_stores
from tillroll.sources.exports import load_export
from tillroll.sources.sinks import render_report, write_keyed_text, write_lines_per_file, write_report

# Made-up catalogue lines covering quoting, padding, CRLF ends and broken lines.
PRODUCT_LINES = [
    (1, "products-a.csv", 1, '2,"Saw 7"" blade",25.50'),
    (2, "products-a.csv", 2, "6,Vise,8,618.72,,"),
    (3, "products-a.csv", 3, "7,Clamp,4.50,,,"),
    (4, "products-a.csv", 4, "8,Level,abc"),
    (5, "products-a.csv", 5, "9,File"),
    (6, "products-a.csv", 6, " \t\r"),
    (7, "products-a.csv", 7, ' 10 , "Pike, Co" , 1.005 ,\r'),
    (8, "products-a.csv", 8, "11,,3"),
    (9, "products-a.csv", 9, "99999999999999999999,Big,1.00"),
    (10, "stores-a.csv", 1, "1,Acme,1 Main,Austin,78701,Texas,512 555 0101"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(PRODUCT_LINES, "line_id bigint, file_name string, line_no int, value string")


def test_product_lines_load_or_go_to_quarantine(lines):
    ok, bad = load_export(lines, "products")
    got = {r.line_id: (r.product_id, r.description, r.price) for r in ok.collect()}
    assert got == {
        1: (2, 'Saw 7" blade', Decimal("25.50")),
        3: (7, "Clamp", Decimal("4.50")),
        7: (10, "Pike, Co", Decimal("1.01")),
        8: (11, None, Decimal("3.00")),
    }
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert set(reasons) == {2, 4, 5, 6, 9}
    assert reasons[2].startswith("non-empty field")
    assert reasons[4].startswith("malformed price")
    assert reasons[5].startswith("too few fields")
    assert reasons[6] == "blank line"
    assert reasons[9].startswith("malformed product_id")
    assert ok.count() + bad.count() == 9


def test_layouts_only_read_their_files(lines):
    ok, bad = load_export(lines, "stores")
    assert [r.store_id for r in ok.collect()] == [1] and bad.count() == 0


def test_strict_reader_fails_and_lenient_reader_drops(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_text("1,Hammer,10.00\r\n2,\"Saw 7\"\" blade\",25.50\r\n8,Level,abc\r\n")
    with pytest.raises(Exception, match="malformed products line"):
        read_products(spark, str(path)).collect()
    rows = read_products(spark, str(path), on_error="drop").orderBy("product_id").collect()
    assert [(r.product_id, r.description) for r in rows] == [(1, "Hammer"), (2, 'Saw 7" blade')]


def test_store_reader_trims_and_keeps_zip_text(spark, tmp_path):
    path = tmp_path / "stores.csv"
    path.write_text("3,\tBolt ,3 Elm,Boston,02108,Massachusetts,617 555 0103\n")
    r = read_stores(spark, str(path)).first()
    assert (r.store_name, r.zip) == ("Bolt", "02108")


def read_parts(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_keyed_text_and_refusal_of_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([("2/1/17", 3), ("02/01/17", 1)], "date_text string, sale_count bigint")
    out = str(tmp_path / "counts")
    write_keyed_text(df, out, "sale_count", "date_text")
    assert read_parts(out) == ["02/01/17\t1", "2/1/17\t3"]
    with pytest.raises(Exception):
        write_keyed_text(df, out, "sale_count", "date_text")


def test_report_layouts(spark, tmp_path):
    timeline = spark.createDataFrame(
        [("2/1/17", [("09:30:00", 1), ("14:00:00", 2)])], "day string, sales array<struct<time_text:string,sale_id:bigint>>"
    )
    assert [r.value for r in render_report(timeline, "timeline").collect()] == ["2/1/17\t09:30:00 1, 14:00:00 2, "]
    board = spark.createDataFrame(
        [("17-2", [(Decimal("71.00"), "Zenith", "Texas"), (Decimal("71.00"), "Acme", "Texas")])],
        "year_month string, stores array<struct<revenue:decimal(38,2),store_name:string,state:string>>",
    )
    out = str(tmp_path / "board")
    write_report(board, out, "leaderboard")
    assert read_parts(out) == ["(17-2,List((71.00,(Zenith,Texas)), (71.00,(Acme,Texas))))"]
    lenient = spark.createDataFrame([("Texas", 2, Decimal("51.00")), ("Texas", 10, Decimal("175.00"))], "state string, store_id bigint, revenue decimal(38,2)")
    assert [r.value for r in render_report(lenient, "revenue_lenient").collect()] == ["Texas, 10,175.00", "Texas, 2,51.00"]


def test_lines_written_per_file_in_order(spark, tmp_path):
    rows = [(3, "b-1.csv", 2, "b2"), (1, "a-1.csv", 1, "a1"), (4, "b-1.csv", 1, "b1"), (2, "a-1.csv", 2, "a2")]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")
    out = str(tmp_path / "per_file")
    write_lines_per_file(df, out)
    assert read_parts(os.path.join(out, "file_name=a-1.csv")) == ["a1", "a2"]
    assert read_parts(os.path.join(out, "file_name=b-1.csv")) == ["b1", "b2"]


def test_appended_random_columns_layout(spark):
    df = spark.createDataFrame([(2, "x,y", 5, 700), (1, "a", 99, 1)], "line_id bigint, value string, random_1 bigint, random_2 bigint")
    assert [r.value for r in render_report(df, "appended").collect()] == ["a, 99, 1", "x,y, 5, 700"]


def test_loaded_rows_and_quarantine_are_written(spark, lines, tmp_path):
    from tillroll.sources.exports import write_loaded

    ok, bad = load_export(lines, "products")
    write_loaded(ok, bad, str(tmp_path / "products"), str(tmp_path / "rejected"))
    assert spark.read.parquet(str(tmp_path / "products")).count() == 4
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 5


def test_count_product_and_revenue_layouts(spark):
    import datetime as dt

    daily = spark.createDataFrame([("2/1/17", 3), ("02/01/17", 1)], "date_text string, sale_count bigint")
    assert [r.value for r in render_report(daily, "daily_count").collect()] == ["02/01/17\t1", "2/1/17\t3"]
    cal = spark.createDataFrame([(dt.date(2017, 2, 1), 4), (dt.date(2016, 12, 31), 1)], "sale_date date, sale_count bigint")
    assert [r.value for r in render_report(cal, "calendar_count").collect()] == [
        "Date: 2016-12-31, Total Sales: 1",
        "Date: 2017-02-01, Total Sales: 4",
    ]
    products = spark.createDataFrame(
        [(1, "Hammer", Decimal("10.00")), (5, "Compressor", Decimal("100.00"))], "product_id bigint, description string, price decimal(12,2)"
    )
    assert [r.value for r in render_report(products, "products").collect()] == ["5,Compressor,100.00", "1,Hammer,10.00"]
    assert [r.value for r in render_report(products, "products_spaced").collect()][0] == "5, Compressor, 100.00"
    rev = spark.createDataFrame([("Texas", 10, Decimal("171.00")), ("Texas", 2, Decimal("51.00"))], "state string, store_id bigint, revenue decimal(38,2)")
    assert [r.value for r in render_report(rev, "revenue").collect()] == ["Texas, 2, 51.00", "Texas, 10, 171.00"]
