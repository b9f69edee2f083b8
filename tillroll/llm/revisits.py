"""Resolving not-modified captures of a web archive.

A crawler that is told "not modified" stores a revisit without a body. Its content is
that of the latest earlier full response with the same canonical URL, if the validators
agree: the entity tag if the revisit has one, else the modification date; a revisit
without validators is taken at its word. Headers that a not-modified answer may renew
replace the old ones; those that describe the body stay.

The as-of join works per URL and period, then carries the last response of each period
over to later ones, so a URL captured very often is spread over its periods. Records
without a URL or a time are never matched. Only earlier responses count, not
simultaneous ones; of several at one time, the largest id is the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

#: Headers that describe the stored body; a not-modified answer cannot change them.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, default port, fragment, campaign parameters and last slash.

    An address without ``://``, such as ``dns:host`` or ``urn:uuid:1``, stays as it is.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?]*)", 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^:]+://[^/?]*([^?]*)", 1), "/+$", "")
    fields = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.startswith("utm_"))
    page = F.concat_ws("?", F.concat(host, path), F.when(F.size(fields) > 0, F.array_join(F.array_sort(fields), "&")))
    return F.when(bare.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), page).otherwise(F.trim(url))


def _plain(headers: Column) -> Column:
    """Headers as pairs with lower-case names; of names that then agree, the last counts."""
    pairs = F.transform(F.map_entries(headers), lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    last = lambda x, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda y: y["key"] == x["key"])
    return F.coalesce(F.map_from_entries(F.filter(pairs, last)), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame, period_seconds: int = 86_400) -> DataFrame:
    """``record_id, response_id, headers, body`` per revisit of ``record_id, url, fetched_at, revisit, headers, body``.

    ``response_id`` and ``body`` are null where no response fits; ``headers`` are then the revisit's own.
    """
    ensure_checkpoint_dir(records.sparkSession)
    plain = records.select("record_id", canonical_url(F.col("url")).alias("page"), F.unix_micros("fetched_at").alias("at"), F.coalesce("revisit", F.lit(False)).alias("revisit"), _plain(F.col("headers")).alias("headers"))
    plain = plain.withColumn("period", F.floor(F.col("at") / (period_seconds * 1_000_000))).withColumn("response", F.when(~F.col("revisit") & F.col("at").isNotNull(), F.struct("record_id", "headers"))).checkpoint()
    known = plain.where(F.col("page").isNotNull() & F.col("at").isNotNull())
    within = Window.partitionBy("page", "period").orderBy("at", F.col("revisit").desc(), "record_id").rowsBetween(Window.unboundedPreceding, 0)
    near = known.withColumn("found", F.last("response", ignorenulls=True).over(within)).where("revisit")
    ends = known.groupBy("page", "period").agg(F.max_by("response", F.when(~F.col("revisit"), F.struct("at", "record_id"))).alias("end"))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("page").alias("of"), F.col("period").alias("during"), F.last("end", ignorenulls=True).over(before).alias("carried")).where("carried is not null")
    met = near.join(carried.checkpoint(), (F.col("page") == F.col("of")) & (F.col("period") == F.col("during")), "left").withColumn("found", F.coalesce("found", "carried"))
    old, new = F.col("found.headers"), F.col("headers")
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    agree = F.when(new["etag"].isNotNull(), tag(new) == tag(old)).when(new["last-modified"].isNotNull(), new["last-modified"] == old["last-modified"]).otherwise(True)
    fits = F.coalesce(F.col("found").isNotNull() & agree, F.lit(False))
    renewed = F.map_filter(new, lambda k, _: ~k.isin(BODY_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(renewed, k)), renewed)
    resolved = met.select("record_id", F.when(fits, F.col("found.record_id")).alias("response_id"), F.when(fits, merged).otherwise(new).alias("headers"))
    unplaced = plain.where("revisit and (page is null or at is null)").select("record_id", F.lit(None).cast(records.schema["record_id"].dataType).alias("response_id"), "headers")
    bodies = records.where(~F.coalesce("revisit", F.lit(False))).select(F.col("record_id").alias("id"), "body").dropDuplicates(["id"])
    return resolved.unionByName(unplaced).join(bodies, F.col("response_id") == F.col("id"), "left").drop("id")
