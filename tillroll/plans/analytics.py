"""Sales analytics over deduplicated sales and their counted lines.

Every query here first cuts the tables to one row per key – the latest copy
of a sale, the last catalogue row of a product, the last row of a store – and
counts a line when its sale and product exist. Most of them work from
``sale_facts``: one row per sale with its lines already summed, so the line
items are aggregated once per sale inside the map tasks and every later join
or grouping handles one row per sale instead of one per line. Queries keyed
by a calendar date sum sales per date text first and parse each distinct
spelling once (``_per_day_text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_month, parse_mdy, parse_mdy_relative
from tillroll.functions.text import trim_pad
from tillroll.operators.keys import latest_products, latest_receipts, latest_stores, spread_by_key
from tillroll.operators.rankings import top_n, top_n_per_group
from tillroll.operators.revenue import MONEY, money_sum, sale_facts
from tillroll.plans.sql_common import LATEST_PRODUCTS, LATEST_RECEIPTS, LATEST_STORES, mdy_date, pad_trim
from tillroll.sources.tables import SalesTables

AGE_BANDS = [(18, "<18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
OLDEST_BAND = "65+"


def _per_day_text(facts: DataFrame, *keys: str) -> DataFrame:
    """Sales summed per ``keys`` and date text, then given their parsed ``sale_date``.

    Summing before parsing evaluates the lenient date once per distinct
    spelling (and key) instead of once per sale; an unparseable text still
    fails the job.
    """
    per = facts.groupBy(*keys, "date_text").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("amount"),
        F.sum("units").alias("units"),
    )
    return per.withColumn("sale_date", parse_mdy("date_text"))


def _sold_facts(t: SalesTables) -> DataFrame:
    """Sales with at least one counted line, without their parsed date."""
    return sale_facts(t.line_items, t.receipts, t.products).where(F.col("lines") > 0)


def _with_store(facts: DataFrame, t: SalesTables) -> DataFrame:
    """Sales whose store exists (last store row), with its trimmed state."""
    return facts.join(latest_stores(t.stores).select("store_id", "state"), "store_id", "inner")


def _lines_of_known_sales(t: SalesTables) -> DataFrame:
    """Line rows whose sale exists, not yet checked against the catalogue, dealt by sale."""
    lines = t.line_items.select("sale_id", "product_id", "quantity")
    return lines.join(spread_by_key(t.receipts.select("sale_id"), "sale_id", lines.count()), "sale_id", "left_semi")


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and sales per calendar day."""
    s = _per_day_text(_sold_facts(SalesTables(spark, folder)))
    return (
        s.groupBy("sale_date")
        .agg(money_sum("amount").alias("revenue"), F.sum("units").cast("bigint").alias("units"), F.sum("sales").cast("bigint").alias("sales"))
        .orderBy("sale_date")
    )


def monthly_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sales per calendar month and store state."""
    t = SalesTables(spark, folder)
    s = _per_day_text(_with_store(_sold_facts(t), t), "state")
    return s.groupBy(calendar_month(F.col("sale_date")).alias("month"), "state").agg(
        money_sum("amount").alias("revenue"), F.sum("sales").cast("bigint").alias("sales")
    )


def product_revenue_of(t: SalesTables) -> DataFrame:
    """Per product with a catalogue row: description, units, revenue, distinct sales and counted lines.

    A product has one price, so its lines are counted first and priced together:
    the catalogue meets one row per product, however many lines the product is on.
    Lines are summed per sale before that, so distinct sales are a plain count.
    """
    per_sale = _lines_of_known_sales(t).groupBy("sale_id", "product_id").agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    per_product = per_sale.groupBy("product_id").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    revenue = F.coalesce(F.col("units") * F.col("price"), F.lit(0)).cast(MONEY)
    return per_product.join(latest_products(t.products), "product_id").withColumn("revenue", revenue)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue, sales and lines per product, with its description."""
    return product_revenue_of(SalesTables(spark, folder)).select("product_id", "description", "units", "revenue", "sales", "lines")


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products that earned the most, ranked."""
    per_product = product_revenue_of(SalesTables(spark, folder)).select("product_id", "revenue")
    top = top_n(per_product, [F.desc("revenue"), F.asc("product_id")], 10, "rank")
    return top.select("rank", "product_id", "revenue")


def monthly_top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products by units in each calendar month."""
    t = SalesTables(spark, folder)
    months = latest_receipts(t.receipts).select("sale_id", calendar_month(parse_mdy("date_text")).alias("month"))
    per_month = t.line_items.select("sale_id", "product_id", "quantity").join(months, "sale_id").groupBy("month", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")
    )
    known = per_month.join(t.products.select("product_id"), "product_id", "left_semi")
    top = top_n_per_group(known, "month", [F.desc("units"), F.asc("product_id")], 5)
    return top.select("month", "rank", "product_id", "units")


def sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and amount of every sale, also those without lines."""
    t = SalesTables(spark, folder)
    f = sale_facts(t.line_items, t.receipts, t.products)
    return f.select("sale_id", "store_id", "customer_id", "lines", "units", "amount")


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many sales have 0, 1, 2, ... counted lines."""
    t = SalesTables(spark, folder)
    f = sale_facts(t.line_items, t.receipts, t.products)
    return f.groupBy("lines").agg(F.count(F.lit(1)).alias("sales")).orderBy("lines")


def store_basket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per existing store: sales and the average lines and amount per sale."""
    t = SalesTables(spark, folder)
    s = _with_store(sale_facts(t.line_items, t.receipts, t.products), t)
    return s.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(F.col("lines").cast("double")).alias("avg_lines"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    )


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per known customer with a sale: sales, spend and first and last purchase dates."""
    t = SalesTables(spark, folder)
    dated = sale_facts(t.line_items, t.receipts, t.products).withColumn("sale_date", parse_mdy("date_text"))
    return dated.join(t.customers.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        money_sum("amount").alias("spend"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )


def _customer_states(t: SalesTables) -> DataFrame:
    """Customers whose rows all name one trimmed state."""
    return (
        t.customers.groupBy("customer_id")
        .agg(F.min(trim_pad("state")).alias("state"), F.max(trim_pad("state")).alias("_max"), F.count(trim_pad("state")).alias("_n"), F.count(F.lit(1)).alias("_rows"))
        .where((F.col("state") == F.col("_max")) & (F.col("_n") == F.col("_rows")))
        .select("customer_id", "state")
    )


def top_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The ten biggest spenders among each state's customers."""
    t = SalesTables(spark, folder)
    facts = sale_facts(t.line_items, t.receipts, t.products)
    spend = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(money_sum("amount").alias("spend"))
    spend = spend.where(F.col("spend") != 0).join(_customer_states(t), "customer_id")
    top = top_n_per_group(spend, "state", [F.desc("spend"), F.asc("customer_id")], 10)
    return top.select("state", "rank", "customer_id", "spend")


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per ISO day of the week."""
    s = _per_day_text(_sold_facts(SalesTables(spark, folder)))
    return s.groupBy(iso_weekday(F.col("sale_date")).alias("weekday")).agg(
        F.sum("sales").cast("bigint").alias("sales"), money_sum("amount").alias("revenue")
    )


def _store_months(t: SalesTables) -> DataFrame:
    s = _per_day_text(_with_store(_sold_facts(t), t), "store_id")
    return s.groupBy("store_id", calendar_month(F.col("sale_date")).alias("month")).agg(money_sum("amount").alias("revenue"))


def store_monthly_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's monthly revenue and its running total since its first month."""
    m = _store_months(SalesTables(spark, folder))
    w = Window.partitionBy("store_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("running_revenue", F.sum("revenue").over(w).cast(MONEY))


def store_month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's monthly revenue against the immediately preceding calendar month."""
    m = _store_months(SalesTables(spark, folder))
    prev = m.select(
        "store_id",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("revenue").alias("prev_revenue"),
    )
    j = m.join(prev, ["store_id", "month"], "left")
    # The exact difference, then a double division: decimal division would round to six places first.
    diff = (F.col("revenue") - F.col("prev_revenue")).cast("double")
    growth = F.when(F.col("prev_revenue") != 0, diff / F.col("prev_revenue").cast("double"))
    return j.select("store_id", "month", "revenue", "prev_revenue", growth.alias("growth"))


def store_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store, per state and overall, as one rollup."""
    t = SalesTables(spark, folder)
    per_store = _with_store(_sold_facts(t), t).groupBy("state", "store_id").agg(F.sum("amount").alias("amount"))
    r = per_store.rollup("state", "store_id").agg(money_sum("amount").alias("revenue"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "store").when(F.col("_g") == 1, "state").otherwise("all")
    return r.select(level.alias("level"), "state", "store_id", "revenue")


def state_year_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue for every combination of store state and sale year, with subtotals and total."""
    t = SalesTables(spark, folder)
    s = _per_day_text(_with_store(_sold_facts(t), t), "state")
    per_cell = s.groupBy("state", F.year("sale_date").alias("year")).agg(F.sum("amount").alias("amount"))
    c = per_cell.cube("state", "year").agg(
        money_sum("amount").alias("revenue"), F.grouping("state").alias("_gs"), F.grouping("year").alias("_gy")
    )
    return c.select(
        (F.col("_gs") == 0).alias("by_state"), (F.col("_gy") == 0).alias("by_year"), "state", F.col("year").cast("int").alias("year"), "revenue"
    )


def distinct_customers_per_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct identified customers and sales per store and calendar month."""
    t = SalesTables(spark, folder)
    r = latest_receipts(t.receipts).where(F.col("store_id").isNotNull())
    keyed = r.select("store_id", calendar_month(parse_mdy("date_text")).alias("month"), "customer_id")
    per_customer = keyed.groupBy("store_id", "month", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_customer.groupBy("store_id", "month").agg(
        F.count("customer_id").alias("customers"), F.sum("_n").cast("bigint").alias("sales")
    )


def _customer_months(t: SalesTables) -> DataFrame:
    """Distinct (customer_id, first day of a month the customer bought in)."""
    r = t.receipts.where(F.col("customer_id").isNotNull())
    return r.select("customer_id", F.trunc(parse_mdy("date_text"), "month").alias("m")).distinct()


def new_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per calendar month of their first purchase."""
    first = _customer_months(SalesTables(spark, folder)).groupBy("customer_id").agg(F.min("m").alias("m"))
    return first.groupBy(calendar_month(F.col("m")).alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per first-purchase cohort and months since the cohort month."""
    cm = _customer_months(SalesTables(spark, folder))
    first = cm.groupBy("customer_id").agg(F.min("m").alias("c"))
    j = cm.join(first, "customer_id")
    since = F.months_between(F.col("m"), F.col("c")).cast("int")
    active = j.groupBy(calendar_month(F.col("c")).alias("cohort"), since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = first.groupBy(calendar_month(F.col("c")).alias("cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select("cohort", "months_since", "active", "cohort_size")


def store_share_of_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's revenue, its state's revenue and the store's share of it."""
    t = SalesTables(spark, folder)
    per_store = _with_store(_sold_facts(t), t).groupBy("state", "store_id").agg(money_sum("amount").alias("revenue"))
    # One row per store reaches this window, so a state's partition is bounded by its store count.
    j = per_store.withColumn("state_revenue", F.sum("revenue").over(Window.partitionBy("state")).cast(MONEY))
    share = F.when(F.col("state_revenue") != 0, F.col("revenue").cast("double") / F.col("state_revenue").cast("double"))
    return j.withColumn("share", share)


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for upper, name in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(name))
    return expr.otherwise(F.lit(OLDEST_BAND))


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``."""
    before_birthday = (F.month(on) < F.month(born)) | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def sales_by_customer_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue by the buyer's age band on the day of the sale."""
    t = SalesTables(spark, folder)
    birthdays = (
        # Grouped with its hash, as in last_dimension_row: the join can then split the anonymous sales.
        t.customers.groupBy("customer_id", F.xxhash64("customer_id"))
        .agg(F.count_distinct(F.struct("birthday_text")).alias("_v"), F.first("birthday_text").alias("birthday_text"))
        .where(F.col("_v") == 1)
        .select("customer_id", "birthday_text")
    )
    s = _sold_facts(t).withColumn("sale_date", parse_mdy("date_text")).join(birthdays, "customer_id", "left")
    born = parse_mdy_relative("birthday_text", F.year("sale_date"), 1900)
    band = age_band(completed_years(born, F.col("sale_date")))
    return s.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("sales"), money_sum("amount").alias("revenue"))


def cross_state_shopping(spark: SparkSession, folder: str) -> DataFrame:
    """Per store state, counted sales and those to customers of another state."""
    t = SalesTables(spark, folder)
    r = latest_receipts(t.receipts).select("sale_id", "store_id", "customer_id")
    stores = latest_stores(t.stores).where(F.col("state").isNotNull()).select("store_id", F.col("state"))
    customers = _customer_states(t).withColumnRenamed("state", "customer_state")
    j = r.join(stores, "store_id").join(customers, "customer_id")
    return j.groupBy("state").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(F.col("customer_state") != F.col("state"), F.lit(1))).alias("out_of_state"),
    )


# --- SQL restatement -------------------------------------------------------------------------

_BASE = f"""
WITH r AS ({LATEST_RECEIPTS}),
p AS ({LATEST_PRODUCTS}),
st AS ({LATEST_STORES}),
l AS (
    SELECT li.item_id, li.sale_id, li.product_id, li.quantity, COALESCE(li.quantity * p.price, 0) AS amount
    FROM line_items li JOIN p ON li.product_id = p.product_id
    WHERE li.sale_id IN (SELECT sale_id FROM receipts)),
f AS (
    SELECT r.*, {mdy_date('r.date_text')} AS sale_date, count(l.sale_id) AS lines,
        COALESCE(sum(l.quantity), 0) AS units, COALESCE(sum(l.amount), 0) AS amount
    FROM r LEFT JOIN l ON r.sale_id = l.sale_id GROUP BY ALL)
"""

DAILY_REVENUE_SQL = _BASE + """
SELECT sale_date, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(units) AS BIGINT) AS units, count(*) AS sales
FROM f WHERE lines > 0 GROUP BY 1 ORDER BY 1"""

MONTHLY_REVENUE_BY_STATE_SQL = _BASE + """
SELECT strftime(f.sale_date, '%Y-%m') AS month, st.state, CAST(sum(f.amount) AS DECIMAL(38,2)) AS revenue, count(*) AS sales
FROM f JOIN st ON f.store_id = st.store_id WHERE f.lines > 0 GROUP BY 1, 2"""

PRODUCT_REVENUE_SQL = _BASE + """
SELECT l.product_id, p.description, CAST(COALESCE(sum(l.quantity), 0) AS BIGINT) AS units,
    CAST(sum(l.amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT l.sale_id) AS sales, count(*) AS lines
FROM l JOIN p ON l.product_id = p.product_id GROUP BY 1, 2"""

TOP_PRODUCTS_BY_REVENUE_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS BIGINT) AS rank, product_id, revenue FROM (
    SELECT product_id, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM l GROUP BY 1)
ORDER BY revenue DESC, product_id LIMIT 10"""

MONTHLY_TOP_PRODUCTS_BY_UNITS_SQL = _BASE + """
SELECT month, rank, product_id, units FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY units DESC, product_id) AS BIGINT) AS rank FROM (
        SELECT strftime(f.sale_date, '%Y-%m') AS month, l.product_id, CAST(COALESCE(sum(l.quantity), 0) AS BIGINT) AS units
        FROM l JOIN f ON l.sale_id = f.sale_id GROUP BY 1, 2))
WHERE rank <= 5"""

SALE_TOTALS_SQL = _BASE + """
SELECT sale_id, store_id, customer_id, lines, CAST(units AS BIGINT) AS units, CAST(amount AS DECIMAL(38,2)) AS amount FROM f"""

BASKET_SIZE_DISTRIBUTION_SQL = _BASE + """
SELECT lines, count(*) AS sales FROM f GROUP BY 1 ORDER BY 1"""

STORE_BASKET_STATS_SQL = _BASE + """
SELECT f.store_id, count(*) AS sales, avg(f.lines) AS avg_lines, avg(CAST(f.amount AS DOUBLE)) AS avg_amount
FROM f JOIN st ON f.store_id = st.store_id GROUP BY 1"""

CUSTOMER_SPEND_SQL = _BASE + """
SELECT customer_id, count(*) AS sales, CAST(sum(amount) AS DECIMAL(38,2)) AS spend, min(sale_date) AS first_date,
    max(sale_date) AS last_date
FROM f WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY 1"""

_CUSTOMER_STATES_SQL = f"""
    SELECT customer_id, min({pad_trim('state')}) AS state FROM customers GROUP BY 1
    HAVING count(DISTINCT {pad_trim('state')}) = 1 AND count({pad_trim('state')}) = count(*)"""

TOP_CUSTOMERS_BY_STATE_SQL = _BASE + f""",
cs AS ({_CUSTOMER_STATES_SQL}),
sp AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS spend FROM f WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT state, rank, customer_id, spend FROM (
    SELECT cs.state, sp.customer_id, sp.spend,
        CAST(row_number() OVER (PARTITION BY cs.state ORDER BY sp.spend DESC, sp.customer_id) AS BIGINT) AS rank
    FROM sp JOIN cs ON sp.customer_id = cs.customer_id WHERE sp.spend <> 0)
WHERE rank <= 10"""

WEEKDAY_REVENUE_PROFILE_SQL = _BASE + """
SELECT CAST(isodow(sale_date) AS INT) AS weekday, count(*) AS sales, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM f WHERE lines > 0 GROUP BY 1"""

_STORE_MONTHS_SQL = """
sm AS (
    SELECT f.store_id, strftime(f.sale_date, '%Y-%m') AS month, CAST(sum(f.amount) AS DECIMAL(38,2)) AS revenue
    FROM f JOIN st ON f.store_id = st.store_id WHERE f.lines > 0 GROUP BY 1, 2)"""

STORE_MONTHLY_RUNNING_REVENUE_SQL = _BASE + "," + _STORE_MONTHS_SQL + """
SELECT store_id, month, revenue,
    CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_revenue
FROM sm"""

STORE_MONTH_OVER_MONTH_GROWTH_SQL = _BASE + "," + _STORE_MONTHS_SQL + """
SELECT a.store_id, a.month, a.revenue, b.revenue AS prev_revenue,
    CASE WHEN b.revenue <> 0 THEN CAST((a.revenue - b.revenue) AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM sm a LEFT JOIN sm b ON a.store_id = b.store_id
    AND strftime(CAST(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH AS DATE), '%Y-%m') = b.month"""

STORE_REVENUE_ROLLUP_SQL = _BASE + """
SELECT CASE grouping(st.state, f.store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'state' ELSE 'all' END AS level,
    st.state, f.store_id, CAST(sum(f.amount) AS DECIMAL(38,2)) AS revenue
FROM f JOIN st ON f.store_id = st.store_id WHERE f.lines > 0
GROUP BY ROLLUP (st.state, f.store_id)"""

STATE_YEAR_REVENUE_CUBE_SQL = _BASE + """
SELECT grouping(st.state) = 0 AS by_state, grouping(year(f.sale_date)) = 0 AS by_year, st.state,
    CAST(year(f.sale_date) AS INT) AS year, CAST(sum(f.amount) AS DECIMAL(38,2)) AS revenue
FROM f JOIN st ON f.store_id = st.store_id WHERE f.lines > 0
GROUP BY CUBE (st.state, year(f.sale_date))"""

DISTINCT_CUSTOMERS_PER_STORE_MONTH_SQL = f"""
SELECT store_id, strftime({mdy_date('date_text')}, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers, count(*) AS sales
FROM ({LATEST_RECEIPTS}) WHERE store_id IS NOT NULL GROUP BY 1, 2"""

_CUSTOMER_MONTHS_SQL = f"""
cm AS (SELECT DISTINCT customer_id, date_trunc('month', {mdy_date('date_text')}) AS m FROM receipts WHERE customer_id IS NOT NULL),
fm AS (SELECT customer_id, min(m) AS c FROM cm GROUP BY 1)"""

NEW_CUSTOMERS_PER_MONTH_SQL = "WITH " + _CUSTOMER_MONTHS_SQL + """
SELECT strftime(c, '%Y-%m') AS month, count(*) AS new_customers FROM fm GROUP BY 1"""

CUSTOMER_RETENTION_COHORTS_SQL = "WITH " + _CUSTOMER_MONTHS_SQL + """
SELECT strftime(fm.c, '%Y-%m') AS cohort, CAST(date_diff('month', fm.c, cm.m) AS INT) AS months_since,
    count(*) AS active, any_value(sz.n) AS cohort_size
FROM cm JOIN fm ON cm.customer_id = fm.customer_id
JOIN (SELECT c, count(*) AS n FROM fm GROUP BY 1) sz ON sz.c = fm.c
GROUP BY 1, 2"""

STORE_SHARE_OF_STATE_REVENUE_SQL = _BASE + """,
ps AS (SELECT st.state, f.store_id, CAST(sum(f.amount) AS DECIMAL(38,2)) AS revenue
    FROM f JOIN st ON f.store_id = st.store_id WHERE f.lines > 0 GROUP BY 1, 2)
SELECT state, store_id, revenue, CAST(sum(revenue) OVER (PARTITION BY state) AS DECIMAL(38,2)) AS state_revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY state) <> 0
        THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY state) AS DOUBLE) END AS share
FROM ps"""

_BT = pad_trim("b.birthday_text")
_BY = f"split_part({_BT}, '/', 3)"
_BORN = f"""(CASE WHEN regexp_matches({_BT}, '^[0-9]+/[0-9]+/[0-9]+$') THEN CAST(make_date(
    CASE WHEN length({_BY}) = 2 THEN (CASE WHEN 2000 + CAST({_BY} AS INT) <= year(f.sale_date) THEN 2000 ELSE 1900 END) + CAST({_BY} AS INT)
         ELSE CAST({_BY} AS INT) END, 1, 1)
    + to_months(CAST(split_part({_BT}, '/', 1) AS INT) - 1) + to_days(CAST(split_part({_BT}, '/', 2) AS INT) - 1) AS DATE) END)"""

SALES_BY_CUSTOMER_AGE_BAND_SQL = _BASE + f""",
b AS (SELECT customer_id, any_value(birthday_text) AS birthday_text FROM customers GROUP BY 1
      HAVING count(DISTINCT COALESCE(birthday_text, chr(0))) = 1),
a AS (
    SELECT f.sale_id, f.amount, {_BORN} AS born, f.sale_date FROM f LEFT JOIN b ON f.customer_id = b.customer_id WHERE f.lines > 0),
g AS (
    SELECT *, year(sale_date) - year(born)
        - CASE WHEN month(sale_date) < month(born) OR (month(sale_date) = month(born) AND day(sale_date) < day(born)) THEN 1 ELSE 0 END AS age
    FROM a)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
    WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS band,
    count(*) AS sales, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM g GROUP BY 1"""

CROSS_STATE_SHOPPING_SQL = f"""
WITH r AS ({LATEST_RECEIPTS}), st AS ({LATEST_STORES}), cs AS ({_CUSTOMER_STATES_SQL})
SELECT st.state, count(*) AS sales, count(*) FILTER (WHERE cs.state <> st.state) AS out_of_state
FROM r JOIN st ON r.store_id = st.store_id JOIN cs ON r.customer_id = cs.customer_id
WHERE st.state IS NOT NULL GROUP BY 1"""
