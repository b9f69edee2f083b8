"""Removing passages that already stand earlier in the corpus, byte for byte.

A byte goes when a string of ``length`` bytes that covers it also starts earlier: in
a document of smaller id, or earlier in the same one. Such strings are found by
sorting suffixes, but not all of them:

1. Anchors. Of every ``length - GRAM + 1`` neighbouring ``GRAM``-byte strings, the one
   with the smallest hash, the first of equals, is an anchor. Equal strings of ``length`` bytes have equal
   anchors at equal places, so only anchors that occur twice are looked at further.
2. Contexts. An anchor stands for the strings in which it is the smallest, a few
   dozen in a row. Of equal contexts the earliest can be new, all others are repeats
   as a whole. Here only hashes travel, and each task sends a context once.
3. Deep-shallow sorting. Where an anchor has different contexts, their suffixes are
   sorted by a multikey sort on eight bytes at a time down to ``SHALLOW`` bytes.
   Groups that still agree go into a blind trie, which compares each suffix with one
   other only. Of suffixes that agree in ``length`` bytes, the earliest stays.
4. Frequent anchors. More than ``TOGETHER`` contexts of one anchor are dealt over several
   groups. Each group keeps the earliest of equal strings, and a 128-bit digest of these
   finds the earliest of all groups.

Null texts are empty. Of rows with one id the smaller text hash counts as earlier;
rows that repeat both id and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import table
from tillroll.llm.words import Rolling, blocks, buffers, squeezed, widened
from tillroll.session import ensure_checkpoint_dir

GRAM = 32
#: Stands for a missing id.
NO_ID = -(2**63)
SHALLOW = 32
#: Texts of this many bytes give one group of anchors.
GROUP_BYTES = 1 << 24
#: Contexts of one anchor that are compared in one group.
TOGETHER = 1 << 12
PLACES = "doc_id bigint, text_key bigint, start int, strings int, anchor bigint"


def anchors(data: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each ``length``-byte string of a block, as runs: first string, number of strings, hash."""
    window = length - GRAM + 1
    ends = begins[1:] - 1  # a space follows each text
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.arange(len(data) - GRAM + 1)
    grams = Rolling(data).spans(places, places + GRAM)
    # The first of the smallest hashes in each window, by doubling; the low bits hold its place.
    bits = np.uint64(len(data).bit_length())
    low, span = grams >> bits << bits | places.astype(np.uint64), 1
    while span * 2 <= window:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    low = np.minimum(low[:count], low[window - span : window - span + count])
    document = np.searchsorted(begins, np.arange(count), "right") - 1
    whole = np.arange(count) + length <= ends[document]
    edges = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (document[1:] != document[:-1])]))
    runs = np.add.reduceat(whole.astype(np.int64), edges)
    kept = runs > 0
    anchor = grams[(low[edges[kept]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
    return edges[kept], runs[kept], anchor


def _entries(length: int, parts: int):
    """Contexts of a batch by group of anchors: one row per group, with compressed columns."""

    def rows(part: int, table: pd.DataFrame, decided: bool) -> tuple:
        return part, decided, len(table), [squeezed(table[c].to_numpy()) for c in table]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, found = batch["doc_id"].fill_null(NO_ID).to_numpy(), batch["text_key"].to_numpy(), []
            for at, data, begins in blocks(batch["text"]):
                first, strings, anchor = anchors(data, begins, length)
                document = np.searchsorted(begins, first, "right") - 1
                context = Rolling(data).spans(first, first + strings + length - 1)
                found.append(pd.DataFrame({
                    "anchor": anchor, "context": context, "doc_id": ids[at][document], "text_key": keys[at][document],
                    "start": (first - begins[document]).astype(np.int32), "strings": strings.astype(np.int32),
                }))
            if not found:
                continue
            every = _by_place(pd.concat(found, ignore_index=True))
            again = every.duplicated(["anchor", "context"])
            out = [rows(int(keys[0]) % parts, every[again], True)]
            once = every[~again]
            out += [rows(int(part), group, False) for part, group in once.groupby(once.anchor % parts)]
            yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], ["part", "decided", "n", "columns"])

    return run


def _by_place(entries: pd.DataFrame) -> pd.DataFrame:
    """Distinct entries, the earliest of each context first."""
    order = np.lexsort([entries[c].to_numpy() for c in ("start", "text_key", "doc_id", "context", "anchor")])
    return entries.iloc[order].drop_duplicates(["anchor", "context", "doc_id", "text_key", "start"])


def _resolve(group: pd.DataFrame) -> pd.DataFrame:
    """Contexts that repeat an earlier one as a whole, and those whose strings must be compared."""
    kinds = {"anchor": np.uint64, "context": np.uint64, "doc_id": np.int64, "text_key": np.int64, "start": np.int32, "strings": np.int32}

    def entries(rows: pd.DataFrame) -> pd.DataFrame:
        read = [{c: widened(blob, r.n, kind) for (c, kind), blob in zip(kinds.items(), r.columns_, strict=True)} for r in rows.itertuples()]
        return pd.DataFrame({c: np.concatenate([x[c] for x in read]) if read else np.zeros(0, k) for c, k in kinds.items()})

    group = group.rename(columns={"columns": "columns_"})
    every = _by_place(entries(group[~group.decided]))
    again = every.duplicated(["anchor", "context"])
    once = every[~again]
    unlike = once[once.duplicated("anchor", keep=False)]
    out = pd.concat([entries(group[group.decided]).assign(open=False), every[again].assign(open=False), unlike.assign(open=True)])
    return out.assign(anchor=out.anchor.to_numpy().view(np.int64))[["doc_id", "text_key", "start", "strings", "anchor", "open"]]


def _contexts(length: int):
    """The bytes of the contexts listed for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begins = buffers(batch["text"])
            runs = batch["runs"].flatten()
            document = np.repeat(np.arange(batch.num_rows), np.diff(batch["runs"].offsets.to_numpy()))
            start, strings, anchor = (runs.field(k).to_numpy() for k in range(3))
            at = begins[document] + start
            texts = [data[a:b].tobytes() for a, b in zip(at, at + strings + length - 1, strict=True)]
            columns = [batch["doc_id"].take(pa.array(document)), batch["text_key"].take(pa.array(document)), pa.array(start), pa.array(strings), pa.array(anchor), pa.array(texts, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "text_key", "start", "strings", "anchor", "context"])

    return run


class BlindTrie:
    """Suffixes by the places where they branch; a new one is compared in full with a single other."""

    def __init__(self, first: bytes, number: int):
        self.root: tuple = (None, first, number)

    def add(self, suffix: bytes, number: int) -> int:
        """Insert a suffix; the number of the equal one that came before it, or its own."""
        node = self.root
        while node[0] is not None:
            node = node[1].get(suffix[node[0]]) or next(iter(node[1].values()))
        unlike = int.from_bytes(suffix) ^ int.from_bytes(node[1])
        if not unlike:
            return node[2]
        agree = len(suffix) - (unlike.bit_length() + 7) // 8
        other, above, node = node[1], None, self.root
        while node[0] is not None and node[0] < agree:
            above, node = node, node[1][suffix[node[0]]]
        leaf = (None, suffix, number)
        if node[0] == agree:
            node[1][suffix[agree]] = leaf
        else:
            branch = (agree, {other[agree]: node, suffix[agree]: leaf})
            if above:
                above[1][suffix[above[0]]] = branch
            else:
                self.root = branch
        return number


def earliest_equal(suffixes: np.ndarray) -> np.ndarray:
    """For each row of bytes, the first row that equals it, by deep-shallow sorting."""
    wide = np.ascontiguousarray(suffixes[:, :SHALLOW]).view(">u8").astype(np.uint64)
    order = np.lexsort([*wide.T[::-1]])
    edges = np.flatnonzero(np.concatenate([[True], (wide[order[1:]] != wide[order[:-1]]).any(axis=1), [True]]))
    first = np.arange(len(suffixes))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a > 1:
            group = order[a:b].tolist()
            trie = BlindTrie(suffixes[group[0]].tobytes(), group[0])
            for k in group[1:]:
                first[k] = trie.add(suffixes[k].tobytes(), k)
    return first


def dealt(contexts: DataFrame, places: DataFrame, groups: int, together: int = TOGETHER) -> DataFrame:
    """``contexts`` with the ``group`` that compares them, and whether their anchor is ``spread`` over several."""
    frequent = places.groupBy(F.col("anchor").alias("of")).agg(F.ceil(F.count(F.lit(1)) / together).alias("slices")).where("slices > 1")
    own = F.when(F.col("slices").isNotNull(), F.pmod(F.xxhash64("doc_id", "text_key", "start"), "slices")).otherwise(0)
    known = contexts.join(F.broadcast(frequent), F.col("anchor") == F.col("of"), "left")
    return known.withColumn("group", F.pmod(F.xxhash64("anchor", own), F.lit(groups))).withColumn("spread", F.col("slices").isNotNull()).drop("of", "slices")


def _compare(length: int):
    """Strings of one group that also start earlier in it, and digests of the others if their anchor is spread."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text_key", "start"], ignore_index=True)
        data = np.frombuffer(b"".join(group.context), np.uint8)
        sizes, strings = group.context.str.len().to_numpy(), group.strings.to_numpy(np.int64)
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(group)), strings)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[begins[owner] + step]
        again = earliest_equal(suffixes) != np.arange(len(owner))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)) | np.concatenate([[True], owner[1:] != owner[:-1], [True]]))
        edges = edges[:-1][again[edges[:-1]]], edges[1:][again[edges[:-1]]]
        rows = group.iloc[owner[edges[0]]]
        repeats = pd.DataFrame({"doc_id": rows.doc_id.to_numpy(), "text_key": rows.text_key.to_numpy(), "start": (rows.start.to_numpy() + step[edges[0]]).astype(np.int32), "strings": (edges[1] - edges[0]).astype(np.int32), "digest": None})
        left = np.flatnonzero(~again & group.spread.to_numpy(bool)[owner])
        if not len(left):
            return repeats
        rows, digests = group.iloc[owner[left]], [blake2b(suffixes[k].tobytes(), digest_size=16).digest() for k in left]
        return pd.concat([repeats, pd.DataFrame({"doc_id": rows.doc_id.to_numpy(), "text_key": rows.text_key.to_numpy(), "start": (rows.start.to_numpy() + step[left]).astype(np.int32), "strings": np.int32(1), "digest": digests})])

    return run


def _cut(length: int):
    """What is left of each text without the listed strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"], strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if runs.is_valid and len(runs.values):
                    start, strings = (runs.values.field(k).to_numpy() for k in range(2))
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + strings + length - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = [batch["doc_id"], *[pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = 100, together: int = TOGETHER) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per row of ``docs``; ``kept`` are the bytes that stay."""
    ensure_checkpoint_dir(docs.sparkSession)
    # A missing id comes before all others.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    entries = texts.mapInArrow(_entries(length, parts), "part bigint, decided boolean, n bigint, columns array<binary>")
    found = entries.groupBy("part").applyInPandas(_resolve, f"{PLACES}, open boolean").checkpoint()
    texts = texts.withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    here = (F.col("doc_id") == F.col("id")) & (F.col("text_key") == F.col("key"))
    unclear = found.where("open").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "strings", "anchor")).alias("runs"))
    fetched = unclear.join(texts, here).select("doc_id", "text_key", "text", "runs")
    contexts = fetched.mapInArrow(_contexts(length), f"{PLACES}, context binary").dropDuplicates(["doc_id", "text_key", "start"])
    groups = dealt(contexts, found.where("open"), 4 * parts, together).groupBy("group")
    compared = groups.applyInPandas(_compare(length), "doc_id bigint, text_key bigint, start int, strings int, digest binary").checkpoint()
    order = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id", "text_key", "start"))
    later = compared.where("digest is not null").withColumn("order", order).where("order > 1").drop("order")
    repeats = compared.where("digest is null").unionByName(later).drop("digest")
    gone = found.where("not open").select("doc_id", "text_key", "start", "strings").unionByName(repeats)
    listed = gone.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    whole = texts.join(listed, here, "left").select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text", "runs")
    return whole.mapInArrow(_cut(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of what is left."""
    left = remove_repeats(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
