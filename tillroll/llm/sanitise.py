"""Finding personal data, and the words that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern. Words
can disclose them too: a name that stands in nearly every text with one address.
How much a word tells about an entity is their pointwise mutual information over
the corpus, as a part of the information in the entity itself. That part reaches
``disclosure`` when the word is used in at most ``together * (all texts / texts) **
(1 - disclosure)`` texts, where ``texts`` hold the entity and ``together`` hold
both. Such a word is marked beside the entity if chance does not explain that they meet:
among all words of the corpus, fewer than ``chance`` would be expected to meet the entity
as often if words were spread at random. Two texts are mostly enough. In a single text all
its rare words are alike, and they pass only where rare words are few. One or two letters,
such as "at", are a name only if a text with an entity writes them with a capital or in a
script without capitals.

Only DataFrame functions are used. Spans are worked out once per distinct text. A
null text is empty. All counts are over distinct texts, so copies neither make a word
telling nor hide one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import packed, table
from tillroll.session import ensure_checkpoint_dir

#: Patterns in order of kind. A run of characters is tried once, from its beginning.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    card = F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.when(kind == 0, True).when(kind == 1, found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")).when(kind == 2, card).otherwise(F.length(digits).between(9, 15))


def pattern_spans(texts: DataFrame) -> DataFrame:
    """``key, kind, start, end, value`` from distinct ``key, text``; places in characters, kinds numbered as in ``KINDS``."""
    parts = []
    for number, pattern in enumerate(PATTERNS.values()):
        gaps = F.transform(F.split("text", pattern, -1), lambda piece: F.length(piece))
        found = F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda m, i: F.struct(F.get(F.col("gaps"), i).alias("gap"), m.alias("value")))
        parts.append(texts.withColumn("gaps", gaps).select("key", F.lit(number).alias("kind"), F.posexplode(found).alias("at", "hit")))
    hits = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).select("key", "kind", "at", "hit.*")
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("key", "kind").orderBy("at"))
    placed = hits.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return placed.where(_valid(F.col("kind"), F.col("value"))).select("key", "kind", "start", "end", "value")


def _text_key() -> Column:
    return F.struct(F.xxhash64("text"), F.hash("text"), F.length("text")).cast("string")


def _terms(text: Column) -> Column:
    """Text cut at every character that is not a letter."""
    return F.split(F.lower(text), r"[^\p{L}]", -1)


def _log_chance(everything: int) -> Column:
    """Upper bound of the log probability that a word of ``uses`` texts stands in ``together`` of an entity's ``texts`` by chance."""
    texts, together = F.col("texts"), F.col("together")
    ways = sum((sign * n * F.log(F.greatest(n, F.lit(1))) for sign, n in ((-1, together), (-1, texts - together))), texts * F.log(texts))
    return ways + together * F.log(F.col("uses") / everything)


def telling_terms(docs: DataFrame, texts: DataFrame, spans: DataFrame, disclosure: float = 0.95, chance: float = 0.01) -> DataFrame:
    """``key, kind, start, end, value`` of the words that disclose an entity of their text."""
    different = docs.select(_text_key().alias("key"), "text").dropDuplicates(["key"])
    everything = different.count()
    words = different.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).where("term != ''").groupBy("term").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
    allowed = math.log(chance / max(words.count(), 1))
    # With ``texts`` texts, a word that stands in all of them and nowhere else is the least likely by chance.
    entities = spans.groupBy("kind", "value").agg(F.countDistinct("key").alias("texts")).where(F.col("texts") * F.log(F.col("texts") / everything) <= allowed)
    near = spans.select("key", "kind", "value").distinct().join(entities, ["kind", "value"]).select("key", F.xxhash64("kind", "value").alias("entity"), "texts").checkpoint()
    concerned = texts.join(near.select("key").distinct(), "key").checkpoint()
    pairs = concerned.select("key", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).where("term != ''").join(near, "key")
    met = pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"), F.first("texts").alias("texts"))
    most = F.col("together") * F.pow(F.lit(float(everything)) / F.col("texts"), F.lit(1 - disclosure))
    telling = met.join(words, "term").where((F.col("uses") <= most) & (_log_chance(everything) <= allowed)).select("entity", "term")
    short = concerned.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<!\p{L})\p{L}{1,2}(?!\p{L})"), F.lit(0))).alias("name")).where(F.col("name").rlike(r"[^\p{Ll}]"))
    telling = telling.join(short.select(F.lower("name").alias("name")).distinct(), F.col("term") == F.col("name"), "left").where("length(term) > 2 or name is not null").select("entity", "term").checkpoint()
    marked = near.join(telling, "entity").select("key", "term").distinct()
    words = concerned.select("key", F.posexplode(_terms(F.col("text"))).alias("at", "term"))
    end = F.sum(F.length("term") + 1).over(Window.partitionBy("key").orderBy("at")) - 1
    places = words.withColumn("end", end).withColumn("start", F.col("end") - F.length("term")).join(marked, ["key", "term"])
    inside = spans.select("key", F.col("start").alias("from"), F.col("end").alias("to"))
    free = places.join(inside, (places["key"] == inside["key"]) & (F.col("start") < F.col("to")) & (F.col("end") > F.col("from")), "left_anti")
    return free.select("key", F.lit(len(PATTERNS)).alias("kind"), "start", "end", F.col("term").alias("value"))


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """The columns of ``docs`` with ``spans``: structs of ``kind, start, end``, sorted."""
    ensure_checkpoint_dir(docs.sparkSession)
    key = _text_key()
    suspects = docs.where(F.col("text").rlike("@|[0-9]")).select(key.alias("key"), "text").dropDuplicates(["key"]).checkpoint()
    spans = pattern_spans(suspects).checkpoint()
    every = spans.unionByName(telling_terms(docs, suspects, spans, **options))
    listed = every.groupBy(F.col("key").alias("of")).agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("spans")).checkpoint()
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    return docs.withColumn("key", key).join(listed, F.col("key") == F.col("of"), "left").withColumn("spans", F.coalesce("spans", none)).drop("key", "of")


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced by its kind, and telling words by ``[term]``."""
    names = F.array(*map(F.lit, KINDS))
    found = find_personal_data(packed(docs, text=F.coalesce("text", F.lit(""))), **options)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), (state["end"] + 1).cast("int"), (s["start"] - state["end"]).cast("int"))
        mark = F.concat(state["out"], between, F.lit("["), F.get(names, s["kind"]), F.lit("]"))
        new = s["start"] >= state["end"]
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), F.when(new, mark).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("out"))
    clean = F.aggregate(ordered, start, replace, lambda s: F.concat(s["out"], F.substring(F.col("text"), (s["end"] + 1).cast("int"), F.length("text"))))
    return found.withColumn("clean", clean).select(*[F.when(F.size("spans") > 0, F.col("clean")).otherwise(F.col("row.text")).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the pattern spans, and all spans."""
    found = find_personal_data(table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    counts = {f"n_{k}": F.size(F.array_remove(F.col("spans.kind"), n)).cast("bigint") for n, k in enumerate(KINDS)}
    counts = {k: F.size("spans").cast("bigint") - others for k, others in counts.items()}
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    digest = F.sha2(written(base).cast("binary"), 256)
    return found.select("doc_id", *[counts[f"n_{k}"].alias(f"n_{k}") for k in PATTERNS], digest.alias("base_sha256"), written(F.col("spans")).alias("spans"), counts["n_term"].alias("n_term"))
