"""Properties that must hold whatever the data: totals agree, layout does not matter, generated inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.operators.baskets import frequent_itemsets
from tillroll.plans import daily
from tillroll.sources.tables import SCHEMAS, read_table


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_counts_add_up_to_the_sales_rows(spark, sf0001):
    rows = read_table(spark, sf0001, "receipts").count()
    assert total(daily.daily_sale_counts(spark, sf0001), "sale_count") == rows
    assert total(daily.calendar_sale_counts(spark, sf0001), "sale_count") == rows
    entries = daily.daily_sales_timeline(spark, sf0001).select(F.size("sales").alias("n"))
    assert total(entries, "n") == rows


def lenient_date(m: int, d: int, y_text: str) -> dt.date:
    y = int(y_text)
    if len(y_text) == 2:
        y += 1900 if y >= 50 else 2000
    first = dt.date(y, 1, 1)
    months = first.month - 1 + (m - 1)
    start = dt.date(first.year + months // 12, months % 12 + 1, 1)
    return start + dt.timedelta(days=d - 1)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 14), st.integers(1, 35), st.sampled_from(["00", "17", "49", "50", "98", "2017", "1999"]), st.sampled_from(["", " ", "\t"])),
        min_size=1,
        max_size=60,
    )
)
def test_lenient_dates_match_a_direct_calculation(spark, parts):
    texts = [f"{pad}{m}/{d}/{y}{pad}" for m, d, y, pad in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_mdy("t")).collect()]
    assert got == [lenient_date(m, d, y) for m, d, y, _ in parts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sets(st.integers(1, 6), min_size=1, max_size=5), min_size=1, max_size=25), st.integers(2, 4))
def test_itemsets_match_brute_force_on_generated_baskets(spark, baskets, min_count):
    rows = [(i, p) for i, basket in enumerate(baskets) for p in basket]
    df = spark.createDataFrame(rows, "sale_id long, product_id long")
    got = {tuple(r["items"]): r["sales"] for r in frequent_itemsets(df, min_count).collect()}
    expected = Counter()
    for basket in baskets:
        for k in range(1, len(basket) + 1):
            expected.update(itertools.combinations(sorted(basket), k))
    assert got == {s: c for s, c in expected.items() if c >= min_count}


def csv_encode(fields: list[str]) -> str:
    out = []
    for f in fields:
        if any(ch in f for ch in ',"') or f != f.strip(" \t"):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\tZé1')), max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=6), min_size=1, max_size=40))
def test_export_fields_round_trip(spark, rows):
    from tillroll.sources.exports import split_fields

    lines = [csv_encode(r) for r in rows]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.f for r in df.select("i", split_fields(F.col("value")).alias("f")).collect()}
    for i, fields in enumerate(rows):
        expected = [f.strip(" \t") or None for f in fields]
        assert got[i] == expected, (lines[i], got[i], expected)
