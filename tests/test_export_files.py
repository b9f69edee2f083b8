"""Jobs run on headerless export files; the last line of a repeated key counts."""

from __future__ import annotations

import pathlib

import pytest

from tillroll.plans import catalogue, exports
from tillroll.sources.delimited import ExportFiles, read_lines
from tillroll.sources.sinks import write_lines_per_file

# Made-up exports: product 1 and store 5 are revised by a later line.
FILES = {
    "receipts": ["10,1/2/2020,10:00,5,8", "11,1/3/2020,11:00,6,7"],
    "line_items": ["1,10,1,2", "2,11,2,1"],
    "products": ["1,Milk,9.00", '2,"Bread, ""dark""",3.00', "1,Milk,1.00"],
    "stores": ["5,Old,a,c,1,CA,2", "6,Hill,a,c,1,OR,2", "5,Lake,a,c,1,WA,2"],
}


@pytest.fixture()
def exported(scratch_dir):
    for name, lines in FILES.items():
        pathlib.Path(scratch_dir, f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    return ExportFiles(scratch_dir)


def test_top_priced_products_from_exports(spark, exported):
    rows = catalogue.top_priced_products(spark, exported).collect()
    assert [(r.description, str(r.price)) for r in rows] == [("Milk", "9.00"), ('Bread, "dark"', "3.00"), ("Milk", "1.00")]


def test_lines_of_a_file_read_in_blocks_keep_their_order(spark, scratch_dir):
    lines = [f"{i},{'x' * (i % 50)},," for i in range(5000)]
    pathlib.Path(scratch_dir, "stores.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        numbered = read_lines(spark, scratch_dir)
        assert numbered.rdd.getNumPartitions() > 3
        assert [r.value for r in numbered.orderBy("line_no").collect()] == lines
        assert numbered.agg({"line_no": "max"}).first()[0] == 5000
        write_lines_per_file(exports.strip_trailing_delimiters(spark, ExportFiles(scratch_dir)), f"{scratch_dir}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    parts = sorted(pathlib.Path(scratch_dir, "out", "file_name=stores.csv").glob("part-*.txt"))
    assert "".join(p.read_text() for p in parts).splitlines() == [line.rstrip(",") for line in lines]


def test_a_line_is_split_at_most_twice(spark, sf0001):
    jobs = [exports.load_receipt_export, exports.load_line_item_export, exports.load_product_export, exports.load_store_export, exports.load_customer_export]
    for job in jobs:
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert 1 <= plan.count("regexp_extract_all") <= 2
