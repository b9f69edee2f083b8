"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Scores are inner products of vectors scaled to integers, so they are exact and their ties
are real. Anchors and candidates are dealt into blocks, and every block of anchors meets
every block of candidates in a group of its own. There, tiles of the score matrix come from
Strassen's multiplication: halves of both matrices, padded with zeros to even sizes, are
combined so that seven products do for eight. Two passes follow:

1. Each tile keeps the best candidates of each anchor's own label. The best of all tiles and
   blocks are the anchor's positives.
2. A positive's score sets a window. Each tile keeps the best candidates of other labels in
   every window, and these are put together in the same way.

A tile's picks are lists of at most a few rows per anchor, whose union always holds the
picks of the whole, so no group grows with the table. Rows with a null id, label, vector or
component, or a component that isn't finite, take no part. Rows of one ``vec_id`` count once,
the one with the smallest label, then vector. Shorter vectors are filled up with zeros. Sums
beyond 64 bits wrap around, as everywhere in Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

#: Anchors and candidates of a block, and of a tile within it.
ANCHORS, CANDIDATES, TILE = 16384, 16384, (512, 4096)
#: Matrices with a side this short are multiplied directly.
DIRECT = 32
PICKS = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integers by Strassen's scheme."""
    if min(*a.shape, b.shape[1]) <= DIRECT:
        if a.size and b.size and float(np.abs(a.astype(float)).max()) * float(np.abs(b.astype(float)).max()) * a.shape[1] < 2**53:
            return (a.astype(float) @ b.astype(float)).astype(np.int64)  # exact, as no sum leaves the range of whole doubles
        return a @ b
    rows, inner, columns = (n + n % 2 for n in (*a.shape, b.shape[1]))
    result = np.empty((rows, columns), np.int64)
    a11, a12, a21, a22 = _quarters(a, rows, inner)
    b11, b12, b21, b22 = _quarters(b, inner, columns)
    m1, m2, m3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    m4, m5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    h, w = rows // 2, columns // 2
    result[:h, w:], result[h:, :w] = m3 + m5, m2 + m4
    result[:h, :w] = m1 + m4 - m5 + multiply(a12 - a22, b21 + b22)
    result[h:, w:] = m1 - m2 + m3 + multiply(a21 - a11, b11 + b12)
    return result[: a.shape[0], : b.shape[1]]


def _quarters(x: np.ndarray, rows: int, columns: int) -> tuple[np.ndarray, ...]:
    x = np.pad(x, ((0, rows - x.shape[0]), (0, columns - x.shape[1])))
    h, w = rows // 2, columns // 2
    return x[:h, :w], x[:h, w:], x[h:, :w], x[h:, w:]


def first_of_rows(scores: np.ndarray, open_to: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` highest open scores of each row; of equal ones, those in the first columns."""
    held = np.where(open_to, scores, np.iinfo(np.int64).min)
    if held.shape[1] > most:
        held_back = held.shape[1] - most
        open_to = open_to & (held >= np.partition(held, held_back, axis=1)[:, held_back, None])
    row, column = np.nonzero(open_to)
    order = np.lexsort((column, ~held[row, column], row))
    row, column = row[order], column[order]
    near = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[near], column[near]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    column = table["scaled"].combine_chunks()
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width), np.int64)
    out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy()
    return out


def _picks(most: int, openings):
    """For a block of anchors and one of candidates: the best candidates per anchor and slot.

    ``openings`` yields, for a tile, each slot and the mask of the pairs that count in it.
    """

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            width = max(x["scaled"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for x in (anchors, candidates))
            a, c = _matrix(anchors, width), _matrix(candidates, width).T
            ids, others = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            for i in range(0, len(a), TILE[0]):
                own = anchors.slice(i, TILE[0])
                for j in range(0, c.shape[1], TILE[1]):
                    scores = multiply(a[i : i + TILE[0]], c[:, j : j + TILE[1]])
                    for slot, open_to in openings(own, candidates.slice(j, TILE[1]), scores):
                        row, column = first_of_rows(scores, open_to, most)
                        found.append((ids[i + row], np.full(len(row), slot), others[j + column], scores[row, column]))
        if not found:
            return pa.table({"anchor_id": pa.array([], pa.int64()), "slot": pa.array([], pa.int32()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        anchor, slot, other, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((other, ~score, slot, anchor))
        anchor, slot, other, score = anchor[order], slot[order], other[order], score[order]
        begins = np.append(True, (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1]))
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))
        near = place < most
        return pa.table({"anchor_id": anchor[near], "slot": pa.array(slot[near], pa.int32()), "vec_id": other[near], "score": score[near]})

    return run


def _same_label(anchors: pa.Table, candidates: pa.Table, scores: np.ndarray):
    same = anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()
    yield 0, same & (anchors["vec_id"].to_numpy()[:, None] != candidates["vec_id"].to_numpy())


def _in_windows(low: int, high: int):
    """A slot per positive: other labels that score from ``low`` to ``high`` percent of it."""

    def openings(anchors: pa.Table, candidates: pa.Table, scores: np.ndarray):
        other = anchors["label"].to_numpy()[:, None] != candidates["label"].to_numpy()
        column = anchors["positives"].combine_chunks()
        size = column.value_lengths().to_numpy(zero_copy_only=False)
        starts, values = np.cumsum(size) - size, column.flatten().to_numpy()
        for slot in range(int(size.max())):
            has = size > slot
            positive = np.where(has, values[np.minimum(starts + slot, len(values) - 1)], 0)[:, None]
            # Whole scores between low% and high% of the positive's.
            yield slot, other & has[:, None] & (scores >= -(-positive * low // 100)) & (scores <= positive * high // 100)

    return openings


def scaled_vectors(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id, label, scaled``: the rows that take part, each component ``x`` as ``floor(factor * x)``."""
    x = F.col("embedding")
    whole = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & whole)
    scaled = F.transform(x, lambda v: F.floor(F.lit(float(factor)) * v.cast("double")))
    rows = kept.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), scaled.alias("scaled")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _best(picks: DataFrame, most: int, *keys: str) -> DataFrame:
    """The picks of all blocks put together, with their rank."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return picks.withColumn("rank", place).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, embedding, label``.

    ``is_anchor`` chooses anchors by ``vec_id``. The positives of an anchor are the best other rows of
    its label, the negatives of a positive the best rows of other labels that score ``low`` to ``high``
    percent of it; fewer if there are no more. Equal scores go by smaller ``vec_id``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = scaled_vectors(vectors).checkpoint()
    anchors = rows.where(is_anchor)
    total, chosen = rows.count(), anchors.count()
    down, across = chosen // ANCHORS + 1, total // CANDIDATES + 1
    row, column = F.pmod(F.xxhash64("vec_id"), F.lit(down)), F.pmod(F.xxhash64("vec_id"), F.lit(across))

    def paired(own: DataFrame, most: int, openings) -> DataFrame:
        left = own.select("*", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across")).withColumn("block", row * across + F.col("across"))
        # New names for the same columns keep the two sides of the group apart.
        right = rows.select(*[F.col(c).alias(c) for c in rows.columns], F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down")).withColumn("block", F.col("down") * across + column)
        left, right = (x.repartition(down * across, "block") for x in (left, right))
        return left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(_picks(most, openings), PICKS)

    best = _best(paired(anchors, positives, _same_label), positives, "anchor_id").select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    scores = best.groupBy(F.col("anchor_id").alias("of")).agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("list"))
    judged = anchors.join(scores, F.col("vec_id") == F.col("of")).select("vec_id", "label", "scaled", F.col("list.positive_score").alias("positives"))
    found = _best(paired(judged, negatives, _in_windows(low, high)), negatives, "anchor_id", "slot")
    return best.join(found, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
