"""A text quality classifier on learned word and character n-gram vectors.

Every word, every pair of neighbouring words and every run of three or four bytes
of a text is hashed to one of ``BUCKETS`` learned vectors. A document is the mean
of its vectors; a softmax layer turns it into the probability of good quality.
Vectors and layer are trained together by stochastic gradient descent in numpy.

Training takes at most ``sample`` labelled documents, drawn by the hash of their
id, so its cost does not grow with the corpus. Because the layer is linear, a
vector counts in a score only through one number; scoring sends these numbers to
the executors (256 KB, whatever the input) and averages them over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chunks import packed_numbers, unpacked_numbers
from tillroll.llm.tables import packed, table
from tillroll.llm.words import LOWER, Rolling, blocks, words_of

BUCKETS = 1 << 16
#: Documents with a lower score are rejected.
GOOD = 0.7


def features(data: np.ndarray, begins: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the buckets in text order, and where each document's begin."""
    data = LOWER[data]
    starts, ends, first = words_of(data, begins)
    word = Rolling(data).spans(starts, ends)
    pair = word[:-1] * np.uint64(3) ^ word[1:]
    pair[word[:-1] == word[1:]] = 0  # a repeated word is a feature of its own
    last = np.maximum(first[1:] - 1, first[:-1])
    pairs = np.ones(len(word), bool)
    pairs[last[last < len(word)]] = False
    counts = np.concatenate([[0], np.cumsum(pairs)])
    found = [(word, first), (pair[pairs[:-1]], counts[first])]
    wide = np.concatenate([data, np.full(3, 32, np.uint8)]).astype(np.uint64)
    three = wide[:-3] | wide[1:-2] << np.uint64(8) | wide[2:-1] << np.uint64(16)
    found += [(three, begins), (three | wide[3:] << np.uint64(24) | np.uint64(1 << 32), begins)]
    return [((x * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16), at) for x, at in found]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each labelled document and how often each occurs, compressed."""
    for batch in batches:
        for rows, data, begins in blocks(batch["text"]):
            kinds = features(data, begins)
            ids, uses = [], []
            for k in range(rows.stop - rows.start):
                counts = np.bincount(np.concatenate([x[at[k] : at[k + 1]] for x, at in kinds]), minlength=BUCKETS)
                own = np.flatnonzero(counts)
                ids.append(packed_numbers(np.diff(own, prepend=0)))
                uses.append(packed_numbers(counts[own]))
            yield pa.record_batch({"quality": batch["quality"][rows], "ids": pa.array(ids, pa.binary()), "uses": pa.array(uses, pa.binary())})


def train(docs: DataFrame, labels: DataFrame, sample: int = 4096, width: int = 8, steps: int = 16384, rate: float = 4.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Each bucket's part in the score, and the bias, learned from ``doc_id, quality``.

    Training takes ``steps`` documents in turn, so a few labels are gone through more often.
    Of an id labelled more than once the lower quality counts; null labels and ids are left out.
    """
    known = labels.select("doc_id", F.col("quality").cast("int")).dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    counted = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality").mapInArrow(_counted, "quality int, ids binary, uses binary")
    columns = counted.toArrow().columns
    rows = sorted(zip(*(c.to_pylist() for c in columns), strict=True))
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    layer, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    rounds = -(-steps // len(rows)) if rows else 0
    for step, k in enumerate(k for _ in range(rounds) for k in draw.permutation(len(rows))):
        quality, ids, uses = rows[k]
        ids, uses = np.cumsum(unpacked_numbers(ids)), unpacked_numbers(uses)
        shares = (uses / max(uses.sum(), 1)).astype(np.float32)
        pace = rate * (1 - step / (rounds * len(rows)))
        mean = shares @ vectors[ids]
        out = mean @ layer + bias
        error = np.exp(out - out.max())
        error /= error.sum()
        error[quality] -= 1
        back = layer @ error
        layer -= pace * 0.1 * np.outer(mean, error)
        bias -= pace * 0.01 * error
        vectors[ids] -= (pace * shares)[:, None] * back
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def _scorer(parts: np.ndarray, bias: float, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for rows, data, begins in blocks(batch["text"]):
                total, number = np.zeros(len(begins) - 1), np.zeros(len(begins) - 1)
                for buckets, at in features(data, begins):
                    sums = np.concatenate([[0.0], np.cumsum(parts[buckets], dtype=np.float64)])
                    total += sums[at[1:]] - sums[at[:-1]]
                    number += np.diff(at)
                scores[rows] = 1 / (1 + np.exp(-(total / np.maximum(number, 1) + bias)))
            yield pa.record_batch([*[batch[c] for c in shared], pa.array(scores)], [*shared, "score"])

    return run


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``score``: the probability of good quality."""
    kept = [f for f in docs.schema if f.name != "text"]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "score double"])
    return docs.mapInArrow(_scorer(*model, [f.name for f in kept]), schema)


def held_out(doc_id) -> Column:
    """Whether a document is kept from training, to measure the classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_low_quality(docs: DataFrame, known: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier trained on the labelled rows of ``known`` accepts."""
    model = train(known, labels)
    scored = score(packed(docs, text=F.col("text")), model)
    return scored.where(F.col("score") >= GOOD).select("row.*")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; held-out labels are not learned."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = train(docs, labels.where(~held_out("doc_id")))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
