"""Mixing sources to target weights by pivotal rounding.

A source's target divided by its size is the number of copies expected of each
of its documents, mostly a fraction. Whole copies are certain; the fractional
rest of every document, counted in words, is rounded in pairs: at random, one
document gives words to the other until one of the two is taken whole or not at
all. The odds keep each document's expected share, and the words of the pair are
conserved. The one document still undecided in the end is rounded to the nearer
side, so a source misses its target by at most half a document.

Pairs are worked off along a reduction tree: blocks of about ``block`` documents
each leave one undecided document, which goes up to the next level. Chance comes
from hashes of the ids, so reruns agree. Only DataFrame functions are used.

Words are runs without white space; a null text has none. Rows that repeat an id
with the same text share their copies evenly. A null source is a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import packed, table
from tillroll.session import ensure_checkpoint_dir

WEIGHTS = (3.0, 1.0, 2.0)
ITEM = "struct<size:bigint,doc_id:bigint,text_key:bigint,rows:bigint,whole:bigint,mass:double>"


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, items, target`` from one row per source.

    Weights repeat over the sources in code point order, null last. A target is
    ``min(most * size, level * weight)``, where the level makes the targets sum to
    ``share`` of all words: what full sources leave over is reshared by weight.
    """
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(most))
    filling = Window.partitionBy(F.lit(0)).orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", "items", F.least(cap, F.col("level") * F.col("weight")).alias("target"))


def _chance(item: Column, salt: str) -> Column:
    """A number from 0 to 1 that depends on the item alone."""
    return F.pmod(F.xxhash64(item["doc_id"], item["text_key"], F.lit(salt)), F.lit(2**40)) / F.lit(float(2**40))


def _settled(item: Column, extra: Column) -> Column:
    return F.struct(item["doc_id"].alias("doc_id"), item["text_key"].alias("text_key"), item["size"].alias("size"), item["rows"].alias("rows"), (item["whole"] + extra).alias("copies"))


def _with_mass(item: Column, mass: Column) -> Column:
    return F.struct(*[item[c].alias(c) for c in ("size", "doc_id", "text_key", "rows", "whole")], mass.alias("mass")).cast(ITEM)


def _meet(state: Column, b: Column) -> Column:
    """Let the undecided document of ``state`` meet the next one: one of them is settled, the other goes on."""
    a = state["open"]
    words = a["mass"] + b["mass"]
    gain = F.least(a["size"] - a["mass"], b["mass"])
    loss = F.least(a["mass"], b["size"] - b["mass"])
    a_gains = _chance(b, "pair") * (gain + loss) < loss
    a_done = F.when(a_gains, a["size"] <= words).otherwise(words <= b["size"])
    size = F.when(a_done, a["size"]).otherwise(b["size"])
    taken = ((a_gains == a_done) & (size > 0)).cast("bigint")
    over = F.greatest(F.lit(0.0), words - taken * size)
    going_on = F.when(a_done, _with_mass(b, over)).otherwise(_with_mass(a, over))
    done = F.when(a_done, _settled(a, taken)).otherwise(_settled(b, taken))
    return F.struct(going_on.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))


def _reduce(items: Column) -> Column:
    """Settle all documents of a block but one; large ones first, so that little stays open."""
    start = F.struct(items[0].alias("open"), F.slice(F.transform(items, lambda x: _settled(x, F.lit(0).cast("bigint"))), 1, 0).alias("done"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, _meet)


def document_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, block: int = 32) -> DataFrame:
    """``source, source_size, target, doc_id, text_key, size, rows, copies`` per distinct document; ``copies`` counts for all its rows."""
    ensure_checkpoint_dir(docs.sparkSession)
    keys = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), _size().alias("size"), F.xxhash64("text").alias("text_key"))
    items = keys.groupBy("doc_id", "source", "size", "text_key").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    sizes = items.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("items"))
    # Written out, so that the join can split a source that holds many rows.
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of").checkpoint()
    expected = F.when(F.col("source_size") > 0, F.col("rows") * F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    item = F.struct(
        "size", "doc_id", "text_key", "rows", F.floor(expected).cast("bigint").alias("whole"),
        ((expected - F.floor(expected)) * F.col("size")).alias("mass"),
    ).cast(ITEM)
    level = items.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("source", "source_size", "target", "items", item.alias("item"))
    most_items, step, settled = targets.agg(F.max("items")).first()[0] or 0, 0, []
    while most_items > 1:
        blocks = F.ceil(F.col("items") / F.lit(block))
        place = F.pmod(F.xxhash64("item.doc_id", "item.text_key", F.lit(step)), blocks)
        grouped = level.groupBy("source", "source_size", "target", blocks.alias("items"), place.alias("place")).agg(F.array_sort(F.collect_list("item")).alias("list"))
        reduced = grouped.withColumn("state", _reduce(F.reverse("list"))).drop("list", "place").checkpoint()
        settled.append(reduced.select("source", "source_size", "target", F.explode("state.done").alias("done")))
        level = reduced.select("source", "source_size", "target", "items", F.col("state.open").alias("item"))
        most_items, step = -(-most_items // block), step + 1
    last = F.col("item")
    up = ((last["size"] > 0) & (last["mass"] * 2 >= last["size"])).cast("bigint")
    every = level.select("source", "source_size", "target", _settled(last, up).alias("done"))
    for part in settled:
        every = every.unionByName(part)
    return every.select("source", "source_size", "target", "done.*")


def _copies_of(place: Column) -> Column:
    """Copies of one of ``rows`` equal rows, counted from 1."""
    return F.floor(F.col("copies") / F.col("rows")) + (place <= F.pmod("copies", "rows")).cast("bigint")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    plan = document_copies(docs, **options).select(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.col("text_key").alias("key"), "rows", "copies")
    keyed = packed(docs, doc_id=F.col("doc_id").cast("bigint"), source=F.col("source").cast("string"), text_key=F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key"))
    place = F.row_number().over(Window.partitionBy("doc_id", "source", "text_key").orderBy(F.lit(0)))
    taken = keyed.join(plan.where("copies > 0"), same).withColumn("times", F.when(F.col("rows") == 1, F.col("copies")).otherwise(_copies_of(place)))
    return taken.select("row", F.explode(F.expr("array_repeat(0, int(times))"))).select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: words that the mix takes of each document."""
    copies = document_copies(table(spark, sf_dir, "documents"))
    each = copies.withColumn("place", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies_of(F.col("place"))).alias("taken"))
