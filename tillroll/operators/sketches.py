"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Spark's sketch aggregates keep a fixed-size summary per group in every map
task and merge the summaries after the shuffle, so the memory of a group does
not grow with its rows: distinct counts are theta sketches and
``percentile_approx`` a Greenwald-Khanna style quantile summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rankings import top_n


def distinct_estimate(df: DataFrame, group: str | Sequence[str], col: str, log_entries: int = 14) -> DataFrame:
    """Distinct non-null ``col`` values per group, in one pass: ``group..., estimate`` (BIGINT).

    A theta sketch keeps up to ``2 ** log_entries`` hashes per group. It is exact as
    long as all of them fit; beyond, the relative standard error is below 1%.
    """
    keys = [group] if isinstance(group, str) else list(group)
    sketch = F.theta_sketch_agg(col, log_entries)
    return df.groupBy(*keys).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("estimate"))


def quantiles(df: DataFrame, group: str | Sequence[str], col: Column, probs: Sequence[float], names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per group, each an actual value of the group.

    The rank error is at most ``1 / accuracy`` of the group's size.
    """
    keys = [group] if isinstance(group, str) else list(group)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent keys with their row counts, ranked 1..k by count, then key.

    Counting is an aggregation with map-side combining: each task keeps one
    counter per key it sees and spills to disk past its memory, so the count
    of a key is exact whatever its share of the rows; only ``k`` rows per task
    reach the final top-k merge.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return top_n(counts, [F.desc("count"), F.asc_nulls_last(key)], k, "rank")
