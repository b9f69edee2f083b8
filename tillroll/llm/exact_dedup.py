"""Exact deduplication against an index of texts seen before.

The index is a set of minimal perfect hash functions, one per bucket of SHA-256
digests. A function maps the n distinct digests of its bucket to the slots
0..n-1; a slot holds the whole digest, the winning document and the number of
copies. A lookup is one probe followed by a comparison of all 32 bytes, so a
text that is not in the index is never taken for one that is.

Digests are uniform, so buckets are even however often one text repeats: copies
are summed per digest before they are shuffled.

Texts are equal when they agree after lower-casing A-Z. The largest ``doc_id``
of equal texts wins. A null text counts as empty, a null id loses to any other.
Rows that repeat both id and text are copies of one another: one of them stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import ascii_lower, packed, table
from tillroll.session import ensure_checkpoint_dir

INDEX = "bucket int, level_sizes array<int>, level_bits binary, digests binary, winners binary, copies binary"
GROUPS = "digest binary, keep_id bigint, group_size bigint, known boolean"
#: Stands for a null id inside the index; smaller than any id in use.
NO_ID = -(2**63)


def _place(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Position of each digest (four 64-bit words) in the bit array of a level."""
    odd = np.uint64((0x9E3779B97F4A7C15 * (2 * level + 1)) % 2**64)
    mixed = (words[:, level % 4] ^ (words[:, (level + 1) % 4] >> np.uint64(level // 4 + 1))) * odd
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, the bits of all levels, and the slot of each of the distinct digests.

    On each level a digest that is alone at its position sets the bit there and
    is done; the others go on to the next level. A slot is the rank of its bit.
    """
    left, sizes, bits, places, offset = np.arange(len(words)), [], [], np.zeros(len(words), np.int64), 0
    while len(left):
        size = 2 * len(left)
        at = _place(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        done = alone[at]
        places[left[done]] = offset + at[done]
        left, offset = left[~done], offset + size
        sizes.append(size)
        bits.append(alone)
    bits = np.concatenate(bits) if bits else np.zeros(0, bool)
    return sizes, bits, (np.cumsum(bits) - 1)[places]


def find_slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The only slot where each digest can be; -1 if there is none."""
    rank, slots, left, offset = np.cumsum(bits) - 1, np.full(len(words), -1), np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = offset + _place(words[left], level, size)
        slots[left[bits[at]]] = rank[at[bits[at]]]
        left, offset = left[~bits[at]], offset + size
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _build(group: pd.DataFrame) -> pd.DataFrame:
    words = _words(group.digest)
    sizes, bits, slots = perfect_hash(words)
    order = np.argsort(slots)
    return pd.DataFrame([{
        "bucket": group.bucket.iloc[0], "level_sizes": sizes, "level_bits": np.packbits(bits).tobytes(),
        "digests": words[order].tobytes(), "winners": group.keep_id.to_numpy(np.int64)[order].tobytes(),
        "copies": group.group_size.to_numpy(np.int64)[order].tobytes(),
    }])


def _probe(batch: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The bucket's groups after the batch: slots with their new copies, then digests that were not in the index."""
    digests, winners, copies = np.zeros((0, 4), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words, ids, counts = _words(batch.digest), batch.keep_id.to_numpy(np.int64), batch.group_size.to_numpy(np.int64)
    known = np.zeros(len(words), bool)
    if len(index):
        entry = index.iloc[0]
        digests = np.frombuffer(entry.digests, np.uint64).reshape(-1, 4)
        winners, copies = np.frombuffer(entry.winners, np.int64).copy(), np.frombuffer(entry.copies, np.int64).copy()
        sizes = [int(n) for n in entry.level_sizes]
        slots = find_slots(words, sizes, np.unpackbits(np.frombuffer(entry.level_bits, np.uint8), count=sum(sizes)).astype(bool))
        known = (slots >= 0) & (digests[slots] == words).all(axis=1)
        winners[slots[known]] = np.maximum(winners[slots[known]], ids[known])
        copies[slots[known]] += counts[known]
    return pd.DataFrame({
        "digest": [d.tobytes() for d in digests] + list(batch.digest[~known]),
        "keep_id": np.concatenate([winners, ids[~known]]), "group_size": np.concatenate([copies, counts[~known]]),
        "known": np.repeat([True, False], [len(digests), int((~known).sum())]),
    })


def digests_of(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, copies``: one row per distinct id and text."""
    digest = F.unhex(F.sha2(ascii_lower(F.col("text")).cast("binary"), 256))
    return docs.select(F.col("doc_id").cast("bigint"), digest.alias("digest")).groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"))


def _groups(rows: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")
    grouped = rows.groupBy("digest").agg(F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keep_id"), F.sum("copies").alias("group_size"))
    return grouped.withColumn("bucket", bucket)


def build_index(rows: DataFrame, buckets: int) -> DataFrame:
    """The index over rows of :func:`digests_of`: one row per bucket, columns of ``INDEX``."""
    return _groups(rows, buckets).groupBy("bucket").applyInPandas(_build, INDEX)


def merge_batch(index: DataFrame, rows: DataFrame, buckets: int) -> DataFrame:
    """``digest, keep_id, group_size, known`` for all texts of the index and of a new batch."""
    batch = _groups(rows, buckets).groupBy("bucket")
    found = batch.cogroup(index.groupBy("bucket")).applyInPandas(_probe, GROUPS)
    return found.withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))


def duplicate_groups(docs: DataFrame, digests_per_bucket: int = 512) -> tuple[DataFrame, DataFrame]:
    """The digests of all documents, and the group of each distinct digest.

    The documents with the lower half of the ids are indexed as the history, the
    others are looked up as the new batch.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = digests_of(docs).checkpoint()
    n, low, high = rows.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    buckets = n // digests_per_bucket + 1
    old = F.coalesce(F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2), F.lit(True))
    index = build_index(rows.where(old), buckets)
    # Written out, so that a join with it can split a digest that many rows share.
    return rows, merge_batch(index, rows.where(~old), buckets).checkpoint()


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per row of ``docs``, dropped ones too."""
    rows, groups = duplicate_groups(docs)
    each = rows.join(groups, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return each.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they are."""
    rows, groups = duplicate_groups(docs)
    digest = F.unhex(F.sha2(ascii_lower(F.col("text")).cast("binary"), 256))
    same = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    winners = rows.join(groups, "digest").where(same).select(F.col("digest").alias("won"), F.col("keep_id"), "copies")
    keyed = packed(docs, doc_id=F.col("doc_id").cast("bigint"), digest=digest)
    stay = keyed.join(winners, (F.col("digest") == F.col("won")) & same)
    single = stay.where("copies = 1").select("row.*")
    if rows.where("copies > 1").isEmpty():
        return single
    return single.unionByName(stay.where("copies > 1").dropDuplicates(["digest"]).select("row.*"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays."""
    return find_exact_duplicates(table(spark, sf_dir, "documents"))
