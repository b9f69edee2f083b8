"""What each export file changed: revenue per store before and after the file was loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import keep_last_by_key
from tillroll.operators.revenue import MONEY
from tillroll.plans.exports import load_sql
from tillroll.sources.exports import LAYOUTS, lines_of_layout, parse_layout
from tillroll.sources.tables import read_table


def export_position(file_name: str = "file_name") -> Column:
    """Sort key of an export file: what follows the first '-' of its name, then the name."""
    rest = F.expr(f"substring({file_name}, instr({file_name}, '-') + 1)")
    return F.struct(rest.alias("number"), F.col(file_name).alias("file_name"))


def _accepted(lines: DataFrame, layout: str) -> DataFrame:
    parsed = parse_layout(lines_of_layout(lines, layout), LAYOUTS[layout])
    return parsed.where(F.col("reason").isNull()).withColumn("at", export_position())


def _revisions(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value, at, until``: which value a key had from one file on until another."""
    last = keep_last_by_key(rows, [key, "at"], [F.desc("line_no"), F.desc("line_id")])
    return last.select(key, value, "at", F.lead("at").over(Window.partitionBy(key).orderBy("at")).alias("until"))


def revenue_changes(lines: DataFrame) -> DataFrame:
    """``file_name, store_id, change`` for each store whose revenue a file of raw export lines changed.

    A file changes revenue by new line items, by sales that it adds or moves to another
    store, and by revised prices. Lines that break their layout add nothing; ``load_export``
    returns them with a reason.

    Units are followed per product and store: a file adds units where a line item and its
    sale first meet, and moves them where the sale moves. These sums meet the price
    revisions, so a revised price costs one row per store and not one per line item.
    """
    items = _accepted(lines, "line_items").groupBy("sale_id", "product_id", "at").agg(F.sum("quantity").alias("units"))
    sales = _revisions(_accepted(lines, "receipts"), "sale_id", "store_id").withColumnRenamed("at", "since")
    prices = _revisions(_accepted(lines, "products"), "product_id", "price").select("product_id", "price", "at")

    met = items.join(sales, "sale_id").withColumn("at", F.greatest("at", "since")).where("until is null or at < until")
    steps = F.explode(F.array(F.struct("at", "units"), F.struct(F.col("until").alias("at"), (-F.col("units")).alias("units"))))
    moved = met.select("product_id", "store_id", steps.alias("step")).select("product_id", "store_id", "step.*").where("at is not null")
    units = moved.groupBy("product_id", "store_id", "at").agg(F.sum("units").alias("units"))

    sold = units.select("product_id", "store_id").distinct()
    revised = prices.join(sold, "product_id").select("product_id", "store_id", "at", F.lit(0).cast("bigint").alias("units"), "price")
    events = units.withColumn("price", F.lit(None).cast("decimal(12,2)")).unionByName(revised)
    events = events.groupBy("product_id", "store_id", "at").agg(F.sum("units").alias("units"), F.max("price").alias("price"))
    line = Window.partitionBy("product_id", "store_id").orderBy("at")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    worth = F.coalesce(F.sum("units").over(so_far).cast("decimal(20,0)") * F.last("price", ignorenulls=True).over(so_far), F.lit(0))
    valued = events.select("product_id", "store_id", "at", worth.alias("worth"))
    step = F.col("worth") - F.coalesce(F.lag("worth").over(line), F.lit(0))
    changes = valued.withColumn("step", step).groupBy(F.col("at.file_name").alias("file_name"), "store_id").agg(F.sum("step").cast(MONEY).alias("change"))
    return changes.where("change <> 0")


def revenue_changes_by_export_file(spark: SparkSession, folder: str) -> DataFrame:
    """By how much each export file of the tills changed each store's revenue."""
    return revenue_changes(read_table(spark, folder, "till_exports"))


def _known_sql(layout: str, key: str) -> str:
    """After each file, the last row of every key in it and all earlier files."""
    rows = load_sql(layout, ("file_name", "line_no")).replace("export_lines", "till_exports")
    return f"""SELECT v.n AS after, t.* FROM f v JOIN (SELECT * FROM ({rows}) JOIN f USING (file_name)) t ON t.n <= v.n
    QUALIFY row_number() OVER (PARTITION BY v.n, {key} ORDER BY t.n DESC, line_no DESC, line_id DESC) = 1"""


# Every store's revenue is worked out anew after each file.
REVENUE_CHANGES_BY_EXPORT_FILE_SQL = f"""
WITH f AS (
    SELECT file_name, row_number() OVER (ORDER BY substr(file_name, strpos(file_name, '-') + 1), file_name) AS n
    FROM (SELECT DISTINCT file_name FROM till_exports)),
r AS ({_known_sql('receipts', 'sale_id')}), p AS ({_known_sql('products', 'product_id')}),
li AS (SELECT * FROM ({load_sql('line_items', ('file_name',)).replace('export_lines', 'till_exports')}) JOIN f USING (file_name)),
total AS (
    SELECT r.after, store_id, sum(quantity * price) AS revenue FROM li JOIN r ON li.sale_id = r.sale_id AND li.n <= r.after
    JOIN p ON li.product_id = p.product_id AND p.after = r.after GROUP BY ALL)
SELECT file_name, s.store_id, CAST(coalesce(a.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS change
FROM f CROSS JOIN (SELECT DISTINCT store_id FROM total) s
LEFT JOIN total a ON a.after = n AND a.store_id = s.store_id LEFT JOIN total b ON b.after = n - 1 AND b.store_id = s.store_id
WHERE change <> 0"""
