"""Near-duplicate documents: an exact Jaccard join on word n-grams, by vertical partitioning.

A document is its set of hashed n-grams. The global order of n-grams (by hash) is
cut into fragments, each fragment is worked on alone, and the partial counts of
the fragments are summed:

1. Per document, count the n-grams that some other document has too. A document
   with a partner at threshold t shares at least a part t of its n-grams, so most
   documents are done here. Fragments hold hashes and counts, never texts.
2. The others, one for each distinct set, fall into families: two sets over the
   threshold share several of their rarest n-grams. Such overlaps are counted per
   fragment and summed per pair; families are the connected components.
3. Within a family, overlaps of all pairs are counted per fragment as a matrix
   product and summed. A large family is cut into blocks and each pair of blocks
   is a task of its own; only one row per member leaves it, not one per pair.

Every pair over the threshold is found; none is decided on a sample or estimate.
Null and empty texts have no n-grams and no partner. Rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import packed, table
from tillroll.llm.words import LOWER, Rolling, blocks, mixed, squeezed, widened, words_of
from tillroll.operators.graphs import component_labels
from tillroll.session import ensure_checkpoint_dir

SETS = "doc_id bigint, n int, class bigint, grams binary"
PIECES = "chunk bigint, fragment int, heads binary, codes binary, owners binary"
#: N-grams that a task gathers before it passes them on, and that a fragment holds.
CHUNK, FRAGMENT = 1 << 20, 1 << 21
#: Sets that share an n-gram are paired up to this number, and tied to one of them beyond. So an
#: n-gram makes no more pairs than it has sets, however large a family of near copies is.
COMMON = 3
#: Members of a family that one task compares with as many others, and n-grams it compares at once.
MEMBERS, COLUMNS = 768, 2048


def gram_sets(width: int):
    """Turn batches of ``doc_id, text`` into batches of ``SETS``: sorted distinct hashes as 64-bit values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, begins in blocks(batch["text"]):
                data = LOWER[data]
                starts, ends, first = words_of(data, begins)
                word = Rolling(data).spans(starts, ends)
                padded = np.concatenate([word, np.zeros(width, np.uint64)])
                gram = np.zeros(len(word), np.uint64)
                for k in range(width):
                    gram = gram * np.uint64(0x9E3779B97F4A7C15) + padded[k : k + len(word)]
                gram = mixed(gram)
                sets = []
                for a, b in zip(first[:-1], first[1:], strict=True):
                    if b - a >= width:
                        sets.append(np.unique(gram[a : b - width + 1]))
                    else:  # too short: all words are one n-gram
                        sets.append(np.array([hash((width, *word[a:b].tolist())) % 2**64] if b > a else [], np.uint64))
                classes = [int(np.add.reduce(mixed(x + np.uint64(len(x)))).astype(np.int64)) for x in sets]
                columns = [batch["doc_id"][rows], pa.array([len(x) for x in sets], pa.int32()), pa.array(classes, pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "n", "class", "grams"])

    return run


def _cut(bits: int):
    """Cut chunks of sets into fragments of the order: per fragment, the next 32 bits of each hash and the set it is from."""

    def pieces(chunk: int, ids: list, grams: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        all_grams = np.concatenate(grams)
        owners = np.repeat(np.arange(len(grams), dtype=np.uint32), [len(g) for g in grams])
        order = np.argsort(all_grams)
        all_grams, owners = all_grams[order], owners[order]
        fragment = (all_grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(order), np.int64)
        edges = np.searchsorted(fragment, np.arange((1 << bits) + 1))
        codes = (all_grams >> np.uint64(32 - bits)).astype(np.uint32)
        rows = []
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            heads = pa.serialize_pandas(pd.DataFrame(ids, columns=["doc_id", "n", "class"]).astype({"doc_id": "Int64"})).to_pybytes() if k == 0 else None
            steps = np.diff(codes[a:b], prepend=np.uint32(0))
            rows.append((chunk, k, heads, int(b - a).to_bytes(4, "little") + len(grams).to_bytes(4, "little") + squeezed(steps), squeezed(owners[a:b])))
        names = ["chunk", "fragment", "heads", "codes", "owners"]
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, grams, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, n, key, blob in zip(*[batch[c].to_pylist() for c in ("doc_id", "n", "class", "grams")], strict=True):
                ids.append((doc_id, n, key))
                grams.append(np.frombuffer(blob, np.uint64))
                held += n
                if held >= CHUNK:
                    yield from pieces(chunk, ids, grams)
                    chunk, ids, grams, held = chunk + 1, [], [], 0
        if ids:
            yield from pieces(chunk, ids, grams)

    return run


def _frequencies(group: pd.DataFrame) -> tuple[list[int], np.ndarray]:
    """N-grams per chunk of a fragment, and for each n-gram how many sets have it."""
    sizes = [int.from_bytes(c[:4], "little") for c in group.codes]
    codes = np.concatenate([_codes(c) for c in group.codes])
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))) if len(codes) else np.zeros(0, np.int64)
    counts = np.zeros(len(codes), np.int64)
    counts[order] = np.repeat(runs, runs)
    return sizes, counts


def _codes(blob: bytes) -> np.ndarray:
    return np.cumsum(widened(blob[8:], int.from_bytes(blob[:4], "little"), np.uint32), dtype=np.uint32)


def _count_shared(group: pd.DataFrame) -> pd.DataFrame:
    """Per chunk, how many n-grams of each set are in another set too, in this fragment."""
    sizes, counts = _frequencies(group)
    out, at = [], 0
    for row, n in zip(group.itertuples(), sizes, strict=True):
        members = int.from_bytes(row.codes[4:8], "little")
        shared = np.bincount(widened(row.owners, n, np.uint32)[counts[at : at + n] > 1], minlength=members).astype(np.int32)
        out.append((row.chunk, row.fragment, row.heads, squeezed(shared), None))
        at += n
    return pd.DataFrame(out, columns=["chunk", "fragment", "heads", "codes", "owners"])


def _sum_fragments(group: pd.DataFrame) -> pd.DataFrame:
    heads = pa.deserialize_pandas(next(h for h in group.heads if h is not None))
    return heads.assign(shared=sum(widened(c, len(heads), np.int32) for c in group.codes))


def _add_frequencies(group: pd.DataFrame) -> pd.DataFrame:
    """The pieces of a fragment with the frequency of each n-gram, up to 65,535."""
    sizes, counts = _frequencies(group)
    parts = np.split(np.minimum(counts, 65535).astype(np.uint16), np.cumsum(sizes)[:-1])
    return group.assign(counts=[squeezed(x) for x in parts])


def _first_grams(percent: int):
    """The n-grams of each set that a partner shares in part: enough of them, the rarest first.

    Of two sets over the threshold, the first ``n - percent% of n + e`` n-grams of
    each have ``e`` in common; ``e`` is an eighth of the smaller set.
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        heads = pa.deserialize_pandas(next(h for h in group.heads if h is not None))
        sizes = [int.from_bytes(c[:4], "little") for c in group.codes]
        grams = np.concatenate([_codes(c).astype(np.int64) | int(f) << 32 for c, f in zip(group.codes, group.fragment, strict=True)])
        owners = np.concatenate([widened(o, n, np.uint32) for o, n in zip(group.owners, sizes, strict=True)])
        counts = np.concatenate([widened(c, n, np.uint16) for c, n in zip(group.counts, sizes, strict=True)])
        order = np.lexsort((grams, counts, owners))
        n = heads.n.to_numpy(np.int64)
        place = np.arange(len(order)) - np.repeat(np.cumsum(n) - n, n)
        shared = np.bincount(owners[counts > 1], minlength=len(n))
        enough = n // 8 + 1
        length = np.where(shared * 100 >= n * percent, n - -(-percent * n // 100) + enough, 0)
        chosen = order[place < np.repeat(length, n)]
        return pd.DataFrame({"class": heads["class"].to_numpy()[owners[chosen]], "enough": enough[owners[chosen]], "gram": grams[chosen]})

    return run


def _partial_overlaps(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of sets that meet in this fragment, with the n-grams they share here.

    The many sets that share a common n-gram are tied to the first of them instead.
    """
    group = group.sort_values(["gram", "class"], ignore_index=True)
    gram, key, enough = group.gram.to_numpy(), group["class"].to_numpy(), group.enough.to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1], [True]]))
    runs = np.diff(edges)
    size, first = np.repeat(runs, runs), np.repeat(edges[:-1], runs)
    common = np.flatnonzero((size > COMMON) & (first != np.arange(len(gram))))
    low, high, need = [key[first[common]]], [key[common]], [np.zeros(len(common), np.int64)]
    rare = np.flatnonzero((size > 1) & (size <= COMMON))
    for step in range(1, COMMON):
        rare = rare[rare + step < first[rare] + size[rare]]
        low.append(key[rare])
        high.append(key[rare + step])
        need.append(np.minimum(enough[rare], enough[rare + step]))
    pairs = pd.DataFrame({"low": np.concatenate(low), "high": np.concatenate(high), "need": np.concatenate(need)})
    return pairs.groupby(["low", "high"], as_index=False).agg(need=("need", "min"), overlap=("need", "size"))


def _compare(percent: int):
    """Link members of two blocks of a family (or of one) and label the parts that hang together."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("class", ignore_index=True)
        sizes = group.n.to_numpy(np.int64)
        owner = np.repeat(np.arange(len(group)), group.n)
        grams = np.frombuffer(b"".join(group.grams), np.uint64)
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
        edges = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
        runs = np.diff(edges)
        owner, columns = owner[np.repeat(runs > 1, runs)], np.repeat(np.arange((runs > 1).sum()), runs[runs > 1])
        overlap = np.zeros((len(group), len(group)), np.float32)
        for start in range(0, int((runs > 1).sum()), COLUMNS):
            a, b = np.searchsorted(columns, [start, start + COLUMNS])
            part = np.zeros((len(group), min(COLUMNS, int(columns[b - 1]) - start + 1)), np.float32)
            part[owner[a:b], columns[a:b] - start] = 1
            overlap += part @ part.T
        overlap = overlap.astype(np.int64)
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
        np.fill_diagonal(linked, False)
        label, before = np.arange(len(group)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label, len(group)).min(axis=1, initial=len(group)))
        side = group.side.to_numpy()
        counted = linked & ((side[:, None] != side) | (group.a == group.b).to_numpy())
        links = counted @ group.copies.to_numpy(np.int64)
        return pd.DataFrame({"class": group["class"], "label": group["class"].to_numpy()[label], "links": links})

    return run


def near_duplicate_components(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links, class``: one row per row of ``docs``.

    Two documents link when they share at least ``percent`` of the ``width``-word
    n-grams that either has. ``component_id`` is the smallest id reachable by links,
    ``n_links`` the number of documents linked directly, ``class`` a hash of the set.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // 6 // FRAGMENT).bit_length())
    pieces = texts.mapInArrow(gram_sets(width), SETS).mapInArrow(_cut(bits), PIECES).groupBy("fragment").applyInPandas(_count_shared, PIECES)
    rows = pieces.groupBy("chunk").applyInPandas(_sum_fragments, "doc_id bigint, n int, class bigint, shared int").checkpoint()

    partnered = rows.where((F.col("n") > 0) & (F.col("shared") * 100 >= F.col("n") * percent))
    classes = partnered.groupBy("class").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n")).checkpoint()
    chosen = classes.select("first_id", F.col("class").alias("key"), "copies")
    again = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("doc_id", "text").mapInArrow(gram_sets(width), SETS)
    sets = again.join(chosen.select("key", "copies"), F.col("class") == F.col("key")).dropDuplicates(["class"]).select("doc_id", "n", "class", "grams", "copies").checkpoint()

    # Copies are one set now, so the same test leaves only sets with a different partner.
    bits = max(0, ((sets.agg(F.sum("n")).first()[0] or 0) // FRAGMENT).bit_length())
    rated = sets.drop("copies").mapInArrow(_cut(bits), PIECES).groupBy("fragment").applyInPandas(_add_frequencies, f"{PIECES}, counts binary")
    firsts = rated.groupBy("chunk").applyInPandas(_first_grams(percent), "class bigint, enough bigint, gram bigint")
    part = F.pmod(F.xxhash64("gram"), F.lit(8 << bits))
    partial = firsts.groupBy(part).applyInPandas(_partial_overlaps, "low bigint, high bigint, need bigint, overlap bigint")
    met = partial.groupBy("low", "high").agg(F.min("need").alias("need"), F.sum("overlap").alias("overlap")).where("overlap >= need")
    families = component_labels(met, "low", "high").checkpoint()
    cuts = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(MEMBERS)).cast("int").alias("parts")).withColumnRenamed("component", "family").checkpoint()
    placed = families.join(cuts, F.col("component") == F.col("family")).select("node", "family", "parts", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("side"))
    members = sets.join(placed, F.col("class") == F.col("node")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    compared = members.select("family", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"), "side", "class", "n", "grams", "copies")
    linked = compared.groupBy("family", "a", "b").applyInPandas(_compare(percent), "class bigint, label bigint, links bigint").checkpoint()

    groups = component_labels(linked.select("class", "label").distinct(), "class", "label")
    links = linked.groupBy("class").agg(F.sum("links").alias("links"))
    whole = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").join(links, "class", "left").select("class", "first_id", "copies", F.coalesce("component", "class").alias("group"), F.coalesce("links", F.lit(0)).alias("links"))
    whole = whole.checkpoint()
    smallest = whole.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = whole.join(smallest, "group").select(F.col("class").alias("key"), "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links")).checkpoint()
    joined = rows.join(found, (F.col("class") == F.col("key")) & (F.col("n") > 0), "left")
    return joined.select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "class")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those that a document of smaller id stands for."""
    found = near_duplicate_components(docs, **options)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("drop")).distinct()
    return packed(docs, doc_id=F.col("doc_id").cast("bigint")).join(dropped, F.col("doc_id") == F.col("drop"), "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word sequences."""
    return near_duplicate_components(table(spark, sf_dir, "documents"))
