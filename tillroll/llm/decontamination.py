"""Finding benchmark items inside training documents by a prefix-filtered set join.

An item is cut into windows of ``width`` consecutive words. A document can only
hold a window if it holds the window's rarest word, so that one word is the prefix
to join on; rarity is counted over all documents. The place of the rare word in
the window and in the document fixes where the window would begin, which rules out
windows that would stick out. What is left is compared word by word.

Only DataFrame functions are used. Words are runs of letters, digits and
non-ASCII characters after lower-casing A-Z. A null text has no words; an item
without words is never found, one without an id is found but not named. Items are
few beside documents, and a window lists the items that share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import UPPER, packed, table
from tillroll.session import ensure_checkpoint_dir

#: ASCII characters that separate words.
SEPARATORS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: A table of words or windows is broadcast up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 50_000


def _words(text: Column) -> Column:
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def _small(df: DataFrame) -> DataFrame:
    """A written table with a broadcast hint if it has few enough rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_windows(benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``window, items``: the distinct word windows of ``item_id, text``; a shorter item is one window."""
    words = benchmark.select(F.col("item_id").cast("string"), _words(F.col("text")).alias("words")).where("size(words) > 0").distinct()
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def anchored_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``anchor, windows``: for each word that is the rarest of some window, these windows and its place in them."""
    places = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    vocabulary = _small(places.select(F.col("word").alias("known")).distinct().checkpoint())
    spoken = docs.select(F.explode(_words(F.col("text"))).alias("word"))
    counts = spoken.join(vocabulary, F.col("word") == F.col("known")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    # A window with a word that no document has cannot occur; the inner minimum drops it.
    rated = places.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "place")).alias("rarest"), F.first("items").alias("items")
    )
    entry = F.struct(F.col("rarest.place").alias("place"), F.col("window").alias("words"), "items")
    return rated.where("rarest.uses > 0").groupBy(F.col("rarest.word").alias("anchor")).agg(F.collect_list(entry).alias("windows"))


def _covered(found: Column) -> Column:
    """Words inside any of the windows, which are sorted by where they start."""

    def add(state: Column, x: Column) -> Column:
        end = x["start"] + F.size(x["words"])
        new = F.greatest(F.lit(0), end - F.greatest(state["end"], x["start"]))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["hit"] + new).alias("hit"))

    return F.aggregate(found, F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")), add, lambda s: s["hit"])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, least_percent: int = 5) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_words, n_hit, items, contaminated``.

    ``items`` are the ids of the items found, sorted. A document is contaminated when
    windows cover at least ``least_percent`` of its words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    anchors = _small(anchored_windows(docs, item_windows(benchmark, width).checkpoint()).checkpoint())
    keyed = docs.withColumn("words", _words(F.col("text")))
    spoken = keyed.select("doc_id", F.size("words").alias("length"), F.posexplode("words").alias("at", "word"))
    met = spoken.join(anchors, F.col("word") == F.col("anchor"))
    fits = lambda x: (F.col("at") >= x["place"]) & (F.col("at") - x["place"] + F.size(x["words"]) <= F.col("length"))
    placed = lambda x: F.struct((F.col("at") - x["place"]).alias("start"), x["words"].alias("words"), x["items"].alias("items"))
    possible = met.select("doc_id", F.explode(F.transform(F.filter("windows", fits), placed)).alias("window"))
    candidates = possible.groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_set("window")).alias("candidates"))
    both = docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("of")), "left").withColumn("words", _words(F.col("text")))
    same = lambda x: F.slice("words", x["start"] + 1, F.size(x["words"])) == x["words"]
    found = both.withColumn("found", F.filter(F.coalesce("candidates", F.array()), same))
    counted = found.withColumns({
        "n_words": F.size("words").cast("bigint"),
        "n_hit": _covered(F.col("found")).cast("bigint"),
        "items": F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda x: x["items"])))),
    })
    bad = (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * least_percent)
    return counted.withColumn("contaminated", bad).drop("text", "of", "candidates", "words", "found")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    marked = mark_contamination(packed(docs, doc_id=F.col("doc_id"), text=F.col("text")), benchmark, **options)
    return marked.where("not contaminated").select("row.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items (as a digest of their ids)."""
    marked = mark_contamination(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    ids = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), ids.alias("items_sha256"), "contaminated")
