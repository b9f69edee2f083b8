"""Customers registered more than once under different ids, despite misspelt names and changed contact data.

Two registrations are compared if they share a birthday, phone number or address and also
one of the rarer letter groups of their names. How much an agreement says is learned: how
often a field agrees between different people comes from registrations paired at random, and
how often it does for one person is fitted to the compared pairs.

Every registration meets others under several keys, so the rows compared are many times the
customers. Spark judges a join's size by the customers; the joins of such rows are therefore
told to merge sorted rows, or they would be gathered at the driver and sent to every executor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.functions.text import squeeze_spaces
from tillroll.session import StepTables
from tillroll.sources.tables import read_table

FIELDS = ("name", "birthday", "phone", "address")
#: Part of their letter groups that two names share at least, and letters that close names may differ in.
SHARED, CLOSE = 0.5, 2
#: How sure a link must be.
SURE = 0.95
#: Comparison of a field: it differs, is close (names only), is equal, or is missing on one side.
DIFFERENT, NEAR, EQUAL, MISSING = range(4)


def registrations(customers: DataFrame) -> DataFrame:
    """Distinct registrations in comparable form; ``customer_id`` is the smallest id that has it."""
    text = lambda name: F.nullif(F.lower(squeeze_spaces(name)), F.lit(""))
    phone = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    where = F.concat_ws(" ", text("address"), text("zip"))
    rows = customers.select("customer_id", text("name").alias("name"), parse_mdy("birthday_text", on_error="null").alias("birthday"), phone.alias("phone"), F.when(text("address").isNotNull(), where).alias("address"))
    return rows.where("customer_id is not null and name is not null")


def _rare_groups(names: DataFrame) -> DataFrame:
    """``name, groups``: the rarest groups of three letters, so many that names sharing ``SHARED`` of theirs share one of these."""
    padded = F.concat(F.lit("  "), "name", F.lit(" "))
    every = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda at: F.substring(padded, at, F.lit(3))))
    split = names.select("name", F.explode(every).alias("group"))
    uses = split.groupBy("group").agg(F.count(F.lit(1)).alias("uses"))
    name = Window.partitionBy("name")
    placed = split.join(uses.hint("merge"), "group").withColumns({"place": F.row_number().over(name.orderBy("uses", "group")), "all": F.count(F.lit(1)).over(name)})
    return placed.where(F.col("place") <= F.col("all") - F.ceil(F.col("all") * SHARED) + 1).groupBy("name").agg(F.collect_list("group").alias("groups"))


def _compared(left: str, right: str, field: str) -> Column:
    a, b = F.col(f"{left}.{field}"), F.col(f"{right}.{field}")
    found = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
    if field == "name":
        found = found.when(F.levenshtein(a, b, CLOSE) >= 0, NEAR)
    return found.otherwise(DIFFERENT).alias(field)


def compared_pairs(rows: DataFrame) -> DataFrame:
    """``customer_id, other_id`` and how each field compares, for pairs of registrations that may be one person."""
    distinct = rows.groupBy(*FIELDS).agg(F.min("customer_id").alias("customer_id"))
    keyed = distinct.join(_rare_groups(distinct.select("name").distinct()).hint("merge"), "name")
    shared = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in FIELDS[1:]]))
    keyed = keyed.select(F.struct("customer_id", *FIELDS).alias("row"), shared.alias("shared"), "groups").where("shared.value is not null")
    keyed = keyed.select("row", "shared", F.explode("groups").alias("group"))
    a, b = (keyed.select(F.col("row").alias(side), "shared", "group") for side in ("a", "b"))
    pairs = a.join(b.hint("merge"), ["shared", "group"]).where("a.customer_id < b.customer_id").select("a", "b").distinct()
    return pairs.select(F.col("a.customer_id").alias("customer_id"), F.col("b.customer_id").alias("other_id"), *[_compared("a", "b", f) for f in FIELDS])


def random_pairs(rows: DataFrame, people: int) -> DataFrame:
    """About as many pairs as there are registrations, drawn by two hashes of their ids, and how each field compares."""
    drawn = lambda side, seed: rows.select(F.struct("customer_id", *FIELDS).alias(side), F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(people)).alias("drawn"))
    pairs = drawn("a", 1).join(drawn("b", 2).hint("merge"), "drawn").where("a.customer_id <> b.customer_id")
    return pairs.select(*[_compared("a", "b", f) for f in FIELDS])


def _levels(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share of each level among the comparisons of each field; half a pair is added, so that none is zero."""
    met = patterns[:, :, None] == np.arange(MISSING)
    found = np.einsum("p,pfl->fl", weights, met) + 0.5
    return found / found.sum(1, keepdims=True)


def match_chances(patterns: np.ndarray, counts: np.ndarray, strangers: np.ndarray, all_pairs: float, steps: int = 100) -> np.ndarray:
    """How likely the pairs of each pattern of comparisons are one person.

    ``strangers`` has the share of each level per field between different people; the same
    shares for one person, and how many of ``all_pairs`` are one person, are fitted.
    """
    met = (patterns[:, :, None] == np.arange(MISSING)).astype(float)
    equal = np.tile([0.1, 0.3, 0.6], (patterns.shape[1], 1))
    share = 0.5 * counts.sum() / all_pairs
    for _ in range(steps):
        odds = np.log(share / (1 - share)) + np.einsum("pfl,fl->p", met, np.log(equal / strangers))
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = np.clip((chance * counts).sum() / all_pairs, 1e-18, 0.5)
        equal = _levels(patterns, chance * counts)
    return chance


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The patterns of comparisons and their counts; four fields with at most four levels each make few."""
    found = pairs.groupBy(*FIELDS).count().collect()
    return np.array([[r[f] for f in FIELDS] for r in found]).reshape(-1, len(FIELDS)), np.array([r["count"] for r in found], float)


def link_customers(customers: DataFrame) -> DataFrame:
    """``customer_id, other_id, chance``: pairs of ids, the smaller first, that are surely one person.

    Ids whose registrations agree in every field are linked with the smallest such id and
    not with one another. Customers without a name are linked with nobody. Names must be
    equal or close, whatever else agrees: members of a household share address and phone.
    """
    steps = StepTables(customers.sparkSession)
    rows = steps.write(registrations(customers))
    pairs = steps.write(compared_pairs(rows))
    patterns, counts = _patterns(pairs)
    same = F.min("customer_id").over(Window.partitionBy(*FIELDS))
    copies = rows.where("birthday is not null and coalesce(phone, address) is not null").select(same.alias("customer_id"), F.col("customer_id").alias("other_id"), F.lit(1.0).alias("chance")).where("customer_id < other_id")
    if len(patterns):
        people = rows.count()
        chances = match_chances(patterns, counts, _levels(*_patterns(random_pairs(rows, people))), people * (people - 1) / 2)
        sure = [(*map(int, p), float(c)) for p, c in zip(patterns, chances, strict=True) if c >= SURE and p[0] in (NEAR, EQUAL)]
        known = customers.sparkSession.createDataFrame(sure, ", ".join(f"{f} int" for f in FIELDS) + ", chance double")
        copies = copies.unionByName(pairs.join(F.broadcast(known), list(FIELDS)).select("customer_id", "other_id", "chance"))
    return copies.groupBy("customer_id", "other_id").agg(F.max("chance").alias("chance"))


def link_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer ids that belong to one person."""
    return link_customers(read_table(spark, folder, "customers"))
