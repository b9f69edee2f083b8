"""Jobs over the raw export lines: typed loading, positional projection, cleaning and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import prepare
from tillroll.sources.exports import LAYOUTS, layout_of, load_export, loads
from tillroll.sources.tables import read_table

RANDOM_SEED = 42
# The two appended columns and their inclusive ranges.
RANDOM_RANGES = {"random_1": (1, 100), "random_2": (1, 1000)}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def load_receipt_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows from the accepted lines of the sales export files."""
    return load_export(_lines(spark, folder), "receipts")[0]


def load_line_item_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed line rows from the accepted lines of the line-item export files."""
    return load_export(_lines(spark, folder), "line_items")[0]


def load_product_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed products with exact prices from the accepted catalogue lines."""
    return load_export(_lines(spark, folder), "products")[0]


def load_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stores from the accepted store lines."""
    return load_export(_lines(spark, folder), "stores")[0]


def load_customer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers from the accepted customer lines."""
    return load_export(_lines(spark, folder), "customers")[0]


# Store id, name and state by position in a raw store line.
STORE_FIELDS = [(0, "store_id", "bigint"), (1, "store_name", "string"), (5, "state", "string")]


def project_export_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Store id, name and state picked by position from raw store lines, quotes kept as text."""
    lines = _lines(spark, folder).where(F.col("file_name").startswith("stores-"))
    picked = prepare.project_fields(lines, STORE_FIELDS, keep=["line_id"])
    return picked.where((F.col("field_count") >= 6) & F.col("store_id").isNotNull()).drop("field_count")


def strip_trailing_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line without its trailing whitespace and then its trailing commas."""
    return prepare.strip_trailing_delimiters(_lines(spark, folder))


def append_random_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line with two reproducible pseudo-random integers."""
    lines = _lines(spark, folder).select("line_id", "value")
    return prepare.append_random_columns(lines, "line_id", RANDOM_SEED, RANDOM_RANGES)


def export_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, accepted, rejected and lines repeating an earlier line.

    Identical lines of a file share their verdict, so lines are first counted
    per (file, text) and each distinct text is judged once.
    """
    per_text = _lines(spark, folder).groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("n"))
    judged = per_text.withColumn("accepted", F.when(loads(F.col("value"), layout_of(F.col("file_name"))), F.col("n")).otherwise(0))
    per_file = judged.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("accepted").cast("bigint").alias("accepted"),
        F.count(F.lit(1)).alias("_texts"),
    )
    return per_file.select(
        "file_name",
        layout_of(F.col("file_name")).alias("layout"),
        "lines",
        "accepted",
        (F.col("lines") - F.col("accepted")).alias("rejected"),
        (F.col("lines") - F.col("_texts")).alias("repeated_lines"),
    )


# --- SQL restatement -------------------------------------------------------------------------

_PAD = "' ' || chr(9)"
_LINE = "regexp_replace(value, '\\r$', '')"
_FIELDS = (
    "list_transform(regexp_extract_all(" + _LINE + " || ',', '([ \\t]*\"(?:[^\"]|\"\")*\"[ \\t]*|[^,]*),', 1), "
    "lambda x: NULLIF(CASE WHEN length(trim(x, " + _PAD + ")) >= 2 AND starts_with(trim(x, " + _PAD + "), '\"') "
    "AND ends_with(trim(x, " + _PAD + "), '\"') THEN trim(replace(substring(trim(x, " + _PAD + "), 2, "
    "length(trim(x, " + _PAD + ")) - 2), '\"\"', '\"'), " + _PAD + ") ELSE trim(x, " + _PAD + ") END, ''))"
)


def _typed_sql(expr: str, kind: str) -> str:
    if kind == "bigint":
        return f"(CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+$') THEN TRY_CAST({expr} AS BIGINT) END)"
    if kind == "int":
        return f"(CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+$') THEN TRY_CAST({expr} AS INTEGER) END)"
    if kind == "money":
        return (
            f"(CASE WHEN regexp_matches({expr}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN TRY_CAST({expr} AS DECIMAL(12,2)) END)"
        )
    return expr


def _rejected_sql(layout: str) -> str:
    """A DuckDB condition, over the line ``value`` and its fields ``f``, that rejects the line."""
    spec = LAYOUTS[layout]
    n = spec.width
    checks = [
        f"trim({_LINE}, {_PAD}) = ''",
        f"len(f) < {n}",
        f"(len(f) > {n} AND len(list_filter(f[{n + 1}:], lambda x: x IS NOT NULL)) > 0)",
    ]
    for i, (name, kind) in enumerate(spec.fields):
        if kind != "string":
            checks.append(f"{_typed_sql(f'f[{i + 1}]', kind)} IS NULL")
    return "(" + " OR ".join(checks) + ")"


def load_sql(layout: str, carry: tuple[str, ...] = ()) -> str:
    """DuckDB SQL for the accepted, typed rows of one layout; ``carry`` adds export_lines columns."""
    spec = LAYOUTS[layout]
    cols = ", ".join(f"{_typed_sql(f'f[{i + 1}]', kind)} AS {name}" for i, (name, kind) in enumerate(spec.fields))
    extra = "".join(f"{c}, " for c in carry)
    return (
        f"SELECT line_id, {extra}{cols} FROM (SELECT *, {_FIELDS} AS f FROM export_lines "
        f"WHERE starts_with(file_name, '{layout}-')) WHERE NOT {_rejected_sql(layout)}"
    )


LOAD_RECEIPT_EXPORT_SQL = load_sql("receipts")
LOAD_LINE_ITEM_EXPORT_SQL = load_sql("line_items")
LOAD_PRODUCT_EXPORT_SQL = load_sql("products")
LOAD_STORE_EXPORT_SQL = load_sql("stores")
LOAD_CUSTOMER_EXPORT_SQL = load_sql("customers")

_TRIM3 = "' ' || chr(9) || chr(13)"

PROJECT_EXPORT_FIELDS_SQL = f"""
SELECT line_id, TRY_CAST(trim(p[1], {_TRIM3}) AS BIGINT) AS store_id, trim(p[2], {_TRIM3}) AS store_name,
    trim(p[6], {_TRIM3}) AS state
FROM (SELECT line_id, string_split(value, ',') AS p FROM export_lines WHERE starts_with(file_name, 'stores-'))
WHERE len(p) >= 6 AND regexp_matches(trim(p[1], {_TRIM3}), '^[+-]?[0-9]+$') AND TRY_CAST(trim(p[1], {_TRIM3}) AS BIGINT) IS NOT NULL"""

STRIP_TRAILING_DELIMITERS_SQL = """
SELECT line_id, file_name, line_no,
    regexp_replace(regexp_replace(value, '[ \\t\\r\\n\\v\\f]+$', ''), ',+$', '') AS value
FROM export_lines"""

APPEND_RANDOM_COLUMNS_SQL = """
SELECT line_id, value,
    1 + CAST(('0x' || substr(md5('42:random_1:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS random_1,
    1 + CAST(('0x' || substr(md5('42:random_2:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 1000 AS random_2
FROM export_lines"""

_LAYOUT = "split_part(file_name, '-', 1)"
_REJECTED_ANY = "CASE " + " ".join(f"WHEN {_LAYOUT} = '{name}' THEN {_rejected_sql(name)}" for name in LAYOUTS) + " ELSE true END"

EXPORT_FILE_QUALITY_SQL = f"""
SELECT file_name, {_LAYOUT} AS layout, count(*) AS lines, count(*) FILTER (WHERE NOT rejected) AS accepted,
    count(*) FILTER (WHERE rejected) AS rejected, count(*) - count(DISTINCT value) AS repeated_lines
FROM (SELECT *, {_REJECTED_ANY} AS rejected FROM (SELECT *, {_FIELDS} AS f FROM export_lines))
GROUP BY file_name"""

STREAMING_EXPORT_LOADING_SQL = f"""
SELECT line_id, {_LAYOUT} AS layout, NOT ({_REJECTED_ANY}) AS accepted
FROM (SELECT *, {_FIELDS} AS f FROM export_lines)"""
