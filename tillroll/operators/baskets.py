"""Market-basket mining: frequent items, pairs, rules and itemsets of any size (Apriori).

A basket is the set of distinct products of one sale. Support thresholds are
counts of baskets. Every level of the search only extends sets whose subsets
are already frequent, and only with frequent items, so a basket contributes
candidates for the frequent products it holds, never for all its products;
the number of frequent items is bounded by the number of basket entries
divided by the threshold. Counting is always an aggregation with map-side
combining, and each level is checkpointed to keep the lineage short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import hashed_if_many, spread_by_key
from tillroll.session import StepTables, ensure_checkpoint_dir


def baskets_of(items: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (sale_id, product_id) of lines whose sale and product exist."""
    # The keys keep their repeats: a semi join needs no distinct ones, and without that
    # aggregation Spark can split a product that is on many lines.
    lines, n = items.select("sale_id", "product_id"), items.count()
    lines = lines.join(hashed_if_many(products.select("product_id"), n), "product_id", "left_semi")
    lines = lines.join(spread_by_key(receipts.select("sale_id"), "sale_id", n), "sale_id", "left_semi")
    return lines.distinct()


def basket_count(baskets: DataFrame) -> int:
    """N: the number of non-empty baskets (one number to the driver)."""
    return spread_by_key(baskets.select("sale_id"), "sale_id", baskets.count()).distinct().count()


def support_threshold(n_baskets: int, share: float, floor: int = 2) -> int:
    """The smallest basket count that is at least ``max(floor, share x N)``."""
    return max(floor, math.ceil(share * n_baskets - 1e-9))


def item_counts(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """``product_a < product_b, sales`` for pairs in at least ``min_count`` baskets.

    Pairs are only formed from items that are frequent on their own.
    """
    n = baskets.count()
    frequent = item_counts(baskets).where(F.col("n") >= min_count).select("product_id")
    fb = baskets.join(hashed_if_many(frequent, n), "product_id", "left_semi")
    a = fb.select("sale_id", F.col("product_id").alias("product_a"))
    b = spread_by_key(fb.select("sale_id", F.col("product_id").alias("product_b")), "sale_id", n)
    pairs = a.join(b, "sale_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sales"))
    return counted.where(F.col("sales") >= min_count)


def pair_rules(pairs: DataFrame, counts: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules a -> b in both directions of every frequent pair, with support, confidence and lift."""
    both = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "sales").unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "sales")
    )
    na = counts.select(F.col("product_id").alias("antecedent"), F.col("n").alias("n_a"))
    nb = counts.select(F.col("product_id").alias("consequent"), F.col("n").alias("n_b"))
    j = both.join(na, "antecedent").join(nb, "consequent")
    n = F.lit(float(n_baskets))
    confidence = F.col("sales").cast("double") / F.col("n_a").cast("double")
    rules = j.select(
        "antecedent",
        "consequent",
        (F.col("sales").cast("double") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b").cast("double") / n)).alias("lift"),
    )
    return rules.where(F.col("confidence") >= min_confidence)


def frequent_itemsets(baskets: DataFrame, min_count: int, max_size: int | None = None) -> DataFrame:
    """Every itemset in at least ``min_count`` baskets: ``items`` (ascending), ``size``, ``sales``.

    Level k extends each frequent (k-1)-set held by a basket with a larger
    frequent item of the same basket and keeps the k-sets that reach
    ``min_count``; a k-set can only be frequent if its prefix is, so nothing
    is missed. The search stops at the first empty level.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    steps = StepTables(baskets.sparkSession)
    level = (
        item_counts(baskets)
        .where(F.col("n") >= min_count)
        .select(F.array("product_id").alias("items"), F.col("n").alias("sales"))
        .checkpoint()
    )
    frequent = hashed_if_many(level.select(F.col("items")[0].alias("product_id")), baskets.count())
    fb = baskets.join(frequent, "product_id", "left_semi").checkpoint()
    held = fb.select("sale_id", F.array("product_id").alias("items"))
    fb = spread_by_key(fb, "sale_id", fb.count())
    results = [level]
    k = 1
    while (max_size is None or k < max_size) and not level.isEmpty():
        k += 1
        grown = held.join(fb, "sale_id").where(F.col("product_id") > F.element_at("items", -1))
        # Read twice, for the counts and for the sets to grow next: kept, not joined again.
        grown = steps.write(grown.select("sale_id", F.concat("items", F.array("product_id")).alias("items")))
        level = grown.groupBy("items").agg(F.count(F.lit(1)).alias("sales")).where(F.col("sales") >= min_count).checkpoint()
        steps.keep_last()
        held = grown.join(level.select("items"), "items", "left_semi")
        results.append(level)
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select("items", F.size("items").alias("size"), F.col("sales").cast("bigint").alias("sales"))


def _join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on ``on`` with null matching null; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def grouped_pair_rules(baskets: DataFrame, group: str, share: float, min_confidence: float, floor: int = 2) -> DataFrame:
    """Association rules between two products computed separately within each ``group`` value.

    ``baskets`` holds distinct (sale_id, product_id, group) rows, one group per
    sale; a null group value is a group of its own. Each group has its own
    basket count N and support threshold max(floor, share x N); pairs are
    formed only from items frequent within the group. Output: group,
    antecedent, consequent, sales, support, confidence, lift.
    """
    entries = baskets.count()
    sales = spread_by_key(baskets.select(group, "sale_id"), "sale_id", entries).distinct()
    sizes = sales.groupBy(group).agg(F.count("sale_id").alias("n_baskets"))
    need = F.greatest(F.lit(floor), F.ceil(F.lit(share) * F.col("n_baskets") - F.lit(1e-9))).cast("bigint")
    sizes = sizes.withColumn("need", need)
    counts = baskets.groupBy(group, "product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = _join_null_safe(counts, sizes, [group]).where(F.col("n") >= F.col("need")).select(group, "product_id")
    fb = _join_null_safe(baskets, hashed_if_many(frequent, entries), [group, "product_id"], "left_semi")
    a = fb.select(group, "sale_id", F.col("product_id").alias("product_a"))
    b = spread_by_key(fb.select("sale_id", F.col("product_id").alias("product_b")), "sale_id", entries)
    pairs = a.join(b, "sale_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy(group, "product_a", "product_b").agg(F.count(F.lit(1)).alias("sales"))
    counted = _join_null_safe(counted, sizes, [group]).where(F.col("sales") >= F.col("need"))
    both = counted.select(group, "n_baskets", F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "sales").unionByName(
        counted.select(group, "n_baskets", F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "sales")
    )
    na = counts.select(group, F.col("product_id").alias("antecedent"), F.col("n").alias("n_a"))
    nb = counts.select(group, F.col("product_id").alias("consequent"), F.col("n").alias("n_b"))
    j = _join_null_safe(_join_null_safe(both, na, [group, "antecedent"]), nb, [group, "consequent"])
    n = F.col("n_baskets").cast("double")
    confidence = F.col("sales").cast("double") / F.col("n_a").cast("double")
    rules = j.select(
        group,
        "antecedent",
        "consequent",
        "sales",
        (F.col("sales").cast("double") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b").cast("double") / n)).alias("lift"),
    )
    return rules.where(F.col("confidence") >= min_confidence)
