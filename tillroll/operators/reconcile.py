"""Comparing two copies of a table as bags of rows, nulls equal to nulls.

Rows are dealt into ranges by a hash of their key, and each range of both copies gets a
fingerprint: its number of rows and the sum of their hashes. Ranges with equal fingerprints hold
the same rows. Only rows of the other ranges are shuffled and counted one by one, so comparing
two copies that hardly differ costs little more than reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(table: DataFrame, export: DataFrame, key: str, ranges: int = 1 << 16) -> DataFrame:
    """Each distinct row that the copies hold a different number of times, with ``in_table`` and ``in_export``.

    Both have the same columns, of which none is called ``in_table`` or ``in_export``.
    """
    columns = table.columns
    part = F.pmod(F.xxhash64(key), F.lit(ranges))
    # Where a value is null matters too, as a hash passes over nulls.
    marks = [F.col(c).isNull() for c in columns]
    sides = [df.select(*columns).withColumns({"_range": part, "_hash": F.xxhash64(*columns, *marks).cast("decimal(38,0)")}) for df in (table, export)]
    prints = [s.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.sum("_hash").alias("sum")) for s in sides]
    same = prints[0].join(prints[1], ["_range", "n", "sum"]).select("_range")
    marked = [s.join(same, "_range", "left_anti").select(*columns, F.lit(k).alias("_side")) for k, s in enumerate(sides)]
    times = [F.count(F.when(F.col("_side") == k, 1)).alias(name) for k, name in enumerate(("in_table", "in_export"))]
    return marked[0].unionByName(marked[1]).groupBy(*columns).agg(*times).where("in_table <> in_export")
