"""A product on very many lines is split over several tasks once the catalogue is too large to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillroll.operators import keys
from tillroll.operators.baskets import baskets_of, frequent_pairs, grouped_pair_rules
from tillroll.plans import analytics, integrity
from tillroll.plans.daily import daily_sales_timeline_entries
from tillroll.sources.tables import SCHEMAS, SalesTables

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
}


@pytest.fixture()
def hot_product(spark, scratch_dir):
    """Tables in which one product is on half of the lines, stored in several files."""
    n = 60_000
    rows = {
        "line_items": spark.range(0, n, 1, 8).selectExpr("id AS item_id", "id % 20000 AS sale_id", "if(id % 2 = 0, 7, id % 500) AS product_id", "1 AS quantity"),
        "products": spark.range(500).selectExpr("id AS product_id", "concat('made up ', id) AS description", "1.50 AS price", "id AS line_no"),
        "receipts": spark.range(20000).selectExpr(
            "id AS sale_id", "'1/2/2020' AS date_text", "'10:00' AS time_text", "id % 10 AS store_id", "id % 99 AS customer_id", "timestamp_ntz'2020-01-02 10:00:00' AS received_at"
        ),
        "stores": spark.range(10).selectExpr("id AS store_id", "'s' AS store_name", "'a' AS address", "'c' AS city", "'1' AS zip", "'CA' AS state", "'2' AS phone", "id AS line_no"),
        "customers": spark.range(99).selectExpr(
            "id AS customer_id", "'n' AS name", "'1/2/1990' AS birthday_text", "'a' AS address", "'c' AS city", "'1' AS zip", "'CA' AS state", "'2' AS phone"
        ),
    }
    for name, df in rows.items():
        df.select([df[f.name].cast(f.dataType) for f in SCHEMAS[name].fields]).write.parquet(f"{scratch_dir}/{name}.parquet")
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield scratch_dir
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def baskets(spark, folder):
    t = SalesTables(spark, folder)
    return baskets_of(t.line_items, t.receipts, t.products)


@pytest.mark.parametrize(
    "job",
    [analytics.daily_revenue, integrity.line_items_with_defaults, integrity.orphan_references, baskets],
    ids=lambda job: job.__name__,
)
def test_a_hot_product_is_split(spark, hot_product, job):
    df = job(spark, hot_product)
    df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_products_meet_the_catalogue_after_their_lines_are_summed(spark, hot_product):
    df = analytics.product_revenue(spark, hot_product)
    rows = {r.product_id: (r.units, r.lines, str(r.revenue)) for r in df.collect()}
    assert rows[7] == (30_120, 30_120, "45180.00")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Aggregate [product_id") < plan.index("Join LeftSemi")


def pairs(spark, folder):
    return frequent_pairs(baskets(spark, folder), 2)


def rules(spark, folder):
    return grouped_pair_rules(baskets(spark, folder).withColumn("state", F.lit("Texas")), "state", 0.001, 0.1)


@pytest.mark.parametrize("job", [analytics.product_revenue, analytics.top_products_by_revenue, baskets, pairs], ids=lambda job: job.__name__)
def test_more_lines_are_grouped_by_more_tasks(spark, hot_product, monkeypatch, job):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 1000)
    plan = job(spark, hot_product)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(sale_id#\d+L, 61\)", plan)


@pytest.mark.parametrize("job", [baskets, pairs, rules], ids=lambda job: job.__name__)
def test_many_lines_are_not_sorted_by_product(spark, hot_product, monkeypatch, job):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 1000)
    plan = job(spark, hot_product)._jdf.queryExecution().executedPlan().toString()
    semi = re.findall(r"(\w+Join) \[[^\]]*product_id[^\]]*\], \[[^\]]*\], LeftSemi", plan)
    assert semi and set(semi) == {"ShuffledHashJoin"}


def test_a_dominant_day_is_numbered_by_several_tasks(spark):
    # Made-up sales: nearly all on one day, a few a minute.
    sales = spark.range(20_000).selectExpr(
        "id AS sale_id", "if(id % 100 = 0, '01/03/2020', '01/02/2020') AS date_text", "date_format(timestamp_seconds((id * 7) % 86400), 'HH:mm:ss') AS time_text"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = daily_sales_timeline_entries(sales).withColumn("task", F.spark_partition_id())
        day = rows.where("day = '01/02/2020'").orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.position for r in day] == list(range(1, 19_801))
    assert [(r.time_text, r.sale_id) for r in day] == sorted((r.time_text, r.sale_id) for r in day)
    # Joins on the day and the stretch keep the stretches apart.
    assert len({r.task for r in day}) > 1
