"""Scoring texts with a Katz backoff model of n-grams learned from the corpus.

``P(w | context)`` is the Good-Turing discounted share of ``w`` after the context if that
n-gram was learned, and otherwise ``alpha(context) * P(w | shorter context)``, down to single
words; ``alpha`` makes all shares after a context sum to one. ``P(w)`` is ``(count + 1) /
(tokens + words + 1)``; all unknown words together are one word. One count per context is
held back, so that ``alpha`` is never zero. A text begins after start tokens.

Words are 64-bit hashes. Texts become chunks of token numbers, stored once in buckets, so that
they stay where they are while answers come to them. Counts live in tables partitioned by
context, one per order. A chunk asks the table of each order for the counts of its distinct
n-grams, except those after a context that no other chunk has: it counts these itself. Where one was never learned, it also hears how many words have
each small count after the context, which is all that ``alpha`` needs. It works out its probabilities itself, so the
discounts come from the counts of the whole corpus, and a score does not depend on how the
tables are cut. N-grams after a frequent context are spread over several parts, whose sums
are added up and handed to all chunks: a context is spread only if it makes up a millionth
of the corpus, so there are at most a million per order.

Null texts are empty; every text ends with an end token. Rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chunks import MOST_TASKS
from tillroll.llm.tables import table
from tillroll.llm.words import LOWER, Rolling, blocks, mixed, squeezed, widened, words_of
from tillroll.session import StepTables, ensure_checkpoint_dir

START, END = np.uint64(1), np.uint64(2)
#: Tokens of a chunk, text bytes per part of the tables, and uses of a context from which its n-grams are spread.
CHUNK, PART_BYTES, SPLIT = 3 << 19, 1 << 24, 1 << 20
#: Contexts that may be spread, and words of the longest n-gram.
MOST_SPREAD, ORDER = 1_000_000, 3
#: Bits of a hash that are left out: contexts are told apart by 48 bits, and words after one context by 40.
CONTEXT, WORD = np.uint64(16), np.uint64(24)
#: Counts above this are reliable and not discounted.
RELIABLE = 5


def _pack(**columns: np.ndarray) -> bytes:
    blobs = {k: squeezed(v) for k, v in columns.items()}
    batch = pa.record_batch([pa.array([k for k in blobs]), pa.array([len(v) for v in columns.values()]), pa.array([v.dtype.str for v in columns.values()]), pa.array(list(blobs.values()), pa.binary())], ["name", "n", "kind", "blob"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    rows = pa.ipc.open_stream(data).read_all().to_pylist()
    return {r["name"]: widened(r["blob"], r["n"], r["kind"]) for r in rows}


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents: ids, lengths, distinct words with their learned uses, and tokens as places in them."""
    chunk, held = TaskContext.get().partitionId() << 32, []

    def done() -> pa.RecordBatch:
        ids, empty, learn, lengths, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
        words, places, counts = np.unique(np.concatenate([[START], tokens]), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress well
        words, places = words[order], np.argsort(order)[places]
        learned = np.bincount(places[1:][np.repeat(learn, lengths)], minlength=len(words)).astype(np.uint32)
        # The start is a context only; it is as frequent as there are learned texts.
        learned[places[0]] = learn.sum()
        docs = _pack(ids=ids, empty=empty, learn=learn, lengths=lengths.astype(np.uint32))
        return pa.record_batch([pa.array([chunk]), pa.array([docs]), pa.array([_pack(words=words, learned=learned)]), pa.array([_pack(tokens=places[1:].astype(np.uint32))])], ["chunk", "docs", "words", "tokens"])

    for batch in batches:
        for rows, data, begins in blocks(batch["text"]):
            data = LOWER[data]
            starts, ends, first = words_of(data, begins)
            lengths = np.diff(first) + 1
            tokens = np.full(lengths.sum(), END, np.uint64)
            last = np.cumsum(lengths) - 1
            inner = np.ones(len(tokens), bool)
            inner[last] = False
            tokens[inner] = Rolling(data).spans(starts, ends)
            ids = batch["doc_id"][rows]
            held.append((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), batch["learn"][rows].to_numpy(zero_copy_only=False), lengths, tokens))
            if sum(len(x[4]) for x in held) >= CHUNK:
                yield done()
                chunk, held = chunk + 1, []
    if held:
        yield done()


def _ask_words(parts: int):
    """The distinct words of each chunk, cut into the parts of the word table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, blob in zip(batch["chunk"].to_pylist(), batch["words"].to_pylist(), strict=True):
                own = _unpack(blob)
                order = np.argsort(own["words"])
                words, learned = own["words"][order], own["learned"][order]
                edges = np.searchsorted(words, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64))
                pieces = [_pack(words=np.diff(w, prepend=np.uint64(0)), learned=c) for w, c in zip(np.split(words, edges), np.split(learned, edges), strict=True)]
                yield pa.record_batch([pa.array([chunk] * parts), pa.array(range(parts)), pa.array(pieces)], ["chunk", "part", "words"])

    return run


def _count_words(group: pd.DataFrame) -> pd.DataFrame:
    """Answer each chunk with the learned uses of its words; the first row also has the part's totals."""
    asked = [_unpack(x) for x in group.words]
    words, places = np.unique(np.concatenate([np.cumsum(x["words"], dtype=np.uint64) for x in asked]), return_inverse=True)
    uses = np.bincount(places, np.concatenate([x["learned"] for x in asked]), len(words)).astype(np.uint64)
    real = uses[words != START]
    answers = np.split(uses[places], np.cumsum([len(x["words"]) for x in asked])[:-1])
    out = pd.DataFrame({"chunk": group.chunk, "part": group.part, "uses": [_pack(uses=x) for x in answers], "tokens": 0, "distinct": 0})
    out.iloc[0, 3:] = int(real.sum()), int((real > 0).sum())
    return out


def good_turing(having: np.ndarray) -> np.ndarray:
    """Discount factor of each count from 0 to ``RELIABLE + 1``, from how many n-grams have each count; 1 where too few do."""
    n, factors = np.asarray(having, float), np.ones(RELIABLE + 2)
    if n[1]:
        cut = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        for r in range(1, RELIABLE + 1):
            if n[r] and cut < 1:
                factor = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut)
                factors[r] = factor if 0 < factor < 1 else 1
    return factors


@dataclass(frozen=True)
class Spread:
    """Spread contexts in ascending order: how many words have each small count after them, and the words' lower share."""

    contexts: np.ndarray
    having: np.ndarray
    below: np.ndarray


@dataclass(frozen=True)
class Model:
    """What all chunks need to know: table parts, the size of the corpus, and per order from 2 the discounts and spread contexts."""

    parts: int
    split: int
    total: float
    orders: tuple[tuple[np.ndarray, Spread], ...] = ()


def _places(order: np.ndarray) -> np.ndarray:
    """Where each item stands in ``order``."""
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return places


def _grouped(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``key``, and where each distinct value begins in it."""
    order = np.argsort(key)
    key = key[order]
    return order, np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))


class _Grams:
    """The distinct n-grams of one order in a chunk, sorted by part of the table, context and word.

    ``context`` has a number for the context of each token; ``names``, ``uses`` and ``alone`` describe the contexts by number.
    """

    def __init__(self, model: Model, words: np.ndarray, place: np.ndarray, context: np.ndarray, names: np.ndarray, uses: np.ndarray, alone: np.ndarray, learn: np.ndarray):
        # Contexts repeat, so their names are sorted once each; the tokens are then sorted by whole numbers.
        by_gram, starts = _grouped(_places(np.argsort(names))[context] * len(words) + place)
        first = by_gram[starts]
        learned = np.add.reduceat(learn[by_gram], starts, dtype=np.uint32)
        name, uses, alone = (x[context[first]] for x in (names, uses, alone))
        spread = (uses >= model.split) & ~alone
        slices = np.where(spread, uses // np.uint64(model.split) + np.uint64(1), np.uint64(1))
        # Short integers are sorted in linear time.
        part = (mixed(name + words[place[first]] % slices) % np.uint64(model.parts)).astype(np.min_scalar_type(model.parts))
        # What follows a context that only this chunk has is counted here, behind all parts.
        part[alone] = model.parts
        order = np.argsort(part, kind="stable")
        self.of_token = np.empty_like(by_gram)
        self.of_token[by_gram] = np.repeat(_places(order), np.diff(starts, append=len(by_gram)))
        del by_gram, starts, slices
        self.first, self.part, self.spread, self.learned = first[order], part[order], spread[order], learned[order]
        self.own = int(np.searchsorted(self.part, model.parts))
        self.name, self.uses = name[order], uses[order].astype(float)
        self.context = self.name >> CONTEXT
        new = np.concatenate([[True], (self.part[1:] != self.part[:-1]) | (self.context[1:] != self.context[:-1])])
        self.starts = np.flatnonzero(new)
        self.of_context = np.cumsum(new) - 1


def _after(count: np.ndarray, lower: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words have each small count after each context, and the lower share of all learned after it."""
    having = np.array([np.add.reduceat(count == r, starts, dtype=np.int64) for r in range(1, RELIABLE + 1)])
    return having, np.add.reduceat(np.where(count > 0, lower, 0), starts)


def _by_count(count: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(count, RELIABLE + 2), minlength=RELIABLE + 3)


def _asked(grams: _Grams, words: np.ndarray, chance: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """What the chunk sends to each part of the table."""
    cuts = np.searchsorted(grams.part, np.arange(parts + 1))
    sizes = np.diff(np.append(grams.starts, len(grams.first)))
    for k in np.unique(grams.part[: grams.own]).tolist():
        own = slice(cuts[k], cuts[k + 1])
        at = slice(*np.searchsorted(grams.starts, cuts[k : k + 2]))
        lexicon, word = np.unique(words[own], return_inverse=True)
        lower, lower_of = np.unique(chance[own], return_inverse=True)
        yield k, _pack(
            contexts=np.diff(grams.context[grams.starts[at]], prepend=np.uint64(0)), sizes=sizes[at].astype(np.uint32), spread=grams.spread[grams.starts[at]],
            lexicon=np.diff(lexicon >> WORD, prepend=np.uint64(0)), words=word.astype(np.uint32), learned=grams.learned[own], lower=lower, lower_of=lower_of.astype(np.uint32),
        )


def _probabilities(grams: _Grams, answers: list[bytes], chance: np.ndarray, discounts: np.ndarray, spread: Spread) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count and probability of each n-gram and whether only this chunk has it, from the answers of the parts in order and the probabilities one order below."""
    answers = [_unpack(x) for x in answers]
    for x in answers:
        x["single"] = np.unpackbits(x["single"], count=len(x["counts"]))
    if grams.own < len(grams.first):
        counts = grams.learned[grams.own :]
        starts = grams.starts[np.searchsorted(grams.starts, grams.own) :] - grams.own
        having, below = _after(counts, chance[grams.own :], starts)
        backed = np.minimum.reduceat(counts, starts) == 0
        answers.append({"counts": counts, "single": np.ones(len(counts), bool), "having": having[:, backed], "below": below[backed]})
    count = np.concatenate([x["counts"] for x in answers])
    # Only contexts with a word that was never learned after them need an alpha.
    backed = np.flatnonzero(np.minimum.reduceat(count, grams.starts) == 0)
    having = np.concatenate([x["having"].reshape(RELIABLE, -1) for x in answers], axis=1).astype(float)
    below = np.concatenate([x["below"] for x in answers])
    starts = grams.starts[backed]
    hot = np.flatnonzero(grams.spread[starts])
    if len(hot):
        known = np.searchsorted(spread.contexts, grams.context[starts[hot]])
        having[:, hot], below[hot] = spread.having[:, known], spread.below[known]
    # A context is followed by as many words as it has uses; only small counts are discounted.
    small = np.arange(1, RELIABLE + 1)
    alpha = np.ones(len(grams.starts))
    alpha[backed] = (1 + ((1 - discounts[small]) * small) @ having) / (grams.uses[starts] + 1) / (1 - below)
    share = discounts[np.minimum(count, RELIABLE + 1)] * count / (grams.uses + 1)
    return count, np.where(count > 0, share, alpha[grams.of_context] * chance), np.concatenate([x["single"] for x in answers]).astype(bool)


def _evaluate(model: Model, ask: bool):
    """Follow a chunk's n-grams up the orders answered so far; then ask the next table, or return the scores."""

    def run(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = chunk.iloc[0], answers.sort_values(["size", "part"])
        docs, words, place = _unpack(row.docs), _unpack(row.words)["words"], _unpack(row.tokens)["tokens"].astype(np.int64)
        told = {size: own.data.tolist() for size, own in answers.groupby("size")}
        uses = np.zeros(len(words), np.uint64)
        uses[np.argsort(words)] = np.concatenate([_unpack(x)["uses"] for x in told[1]])
        lengths = docs["lengths"].astype(np.int64)
        first = np.cumsum(lengths) - lengths
        begun = uses[np.flatnonzero(words == START)[0]]
        learn = np.repeat(docs["learn"], lengths)
        # The n-grams of the order below: one number per token, and by number their names, counts, probabilities and whether only this chunk has them.
        gram, names, count, chance, single = place, words, uses, (uses + 1) / model.total, np.zeros(len(words), bool)
        base = chance
        for size in range(2, len(model.orders) + 2 + ask):
            # They are the contexts now; the start of a text comes behind them.
            context = np.roll(gram, 1)
            context[first] = len(names)
            grams = _Grams(model, words, place, context, np.append(names, START), np.append(count, begun).astype(np.uint64), np.append(single, False), learn)
            word, lower = words[place[grams.first]], chance[gram[grams.first]]
            if size == len(model.orders) + 2:
                out = [(row.chunk, part, data) for part, data in _asked(grams, word, lower, model.parts)]
                # The discounts need the n-grams counted here too; such rows have parts of their own.
                out.append((row.chunk, model.parts + row.chunk % model.parts, _pack(by_count=_by_count(grams.learned[grams.own :]))))
                return pd.DataFrame(out, columns=["chunk", "part", "data"])
            count, chance, single = _probabilities(grams, told.get(size, []), lower, *model.orders[size - 2])
            gram, names = grams.of_token, mixed(grams.name * np.uint64(3) + word)
            del grams, context, word, lower  # The next order needs the memory.
        ids = pd.Series(docs["ids"], dtype="Int64").mask(docs["empty"].astype(bool))
        sums = lambda values: np.add.reduceat(values, first)
        return pd.DataFrame({"doc_id": ids, "held_out": ~docs["learn"].astype(bool), "n_tokens": lengths, "n_known": sums((uses[place] > 0).astype(np.int64)), "base_score": sums(np.log10(base)[place]), "score": sums(np.log10(chance)[gram])})

    return run


def _numbered(values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of several arrays in ascending order, and each array as places among them."""
    distinct, places = np.unique(np.concatenate(values), return_inverse=True)
    return distinct, np.split(places, np.cumsum([len(x) for x in values])[:-1])


def _count_grams(group: pd.DataFrame) -> pd.DataFrame:
    """Answer each chunk; the first row also has the part's numbers of n-grams by count and its pieces of spread contexts."""
    sent = [_unpack(x) for x in group.data]
    if "by_count" in sent[0]:
        return pd.DataFrame({"chunk": group.chunk[:1], "part": group.part[:1], "data": None, "by_count": [sum(x["by_count"] for x in sent).tolist()], "spread": None})
    # Contexts and words get numbers in ascending order, so that all n-grams are sorted by one number each.
    names, contexts = _numbered([np.cumsum(x["contexts"], dtype=np.uint64) for x in sent])
    lexicon, words = _numbered([np.cumsum(x["lexicon"], dtype=np.uint64) for x in sent])
    key = np.concatenate([np.repeat(c, x["sizes"]) * len(lexicon) + w[x["words"]] for c, w, x in zip(contexts, words, sent, strict=True)])
    order, at = _grouped(key)
    asking = np.diff(at, append=len(order))
    count = np.add.reduceat(np.concatenate([x["learned"] for x in sent])[order].astype(np.int64), at)
    lower = np.concatenate([x["lower"][x["lower_of"]] for x in sent])[order][at]
    starts = np.searchsorted(key[order[at]], np.arange(len(names)) * len(lexicon))
    having, below = _after(count, lower, starts)
    single = asking == 1
    of_row = np.empty(len(order), np.int64)
    of_row[order] = np.repeat(np.arange(len(at)), asking)
    cuts = np.cumsum([0, *[len(x["words"]) for x in sent]])
    out = []
    for k, (own, x) in enumerate(zip(contexts, sent, strict=True)):
        rows = of_row[cuts[k] : cuts[k + 1]]
        counts = count[rows].astype(np.uint32)
        backed = np.minimum.reduceat(counts, np.cumsum(x["sizes"], dtype=np.int64) - x["sizes"]) == 0
        places = own[backed]
        out.append(_pack(counts=counts, single=np.packbits(single[rows]), having=having[:, places].astype(np.uint32).ravel(), below=below[places]))
    spread = np.unique(np.concatenate([c[x["spread"]] for c, x in zip(contexts, sent, strict=True)]))
    pieces = [{"context": int(names[p]), "having": having[:, p].tolist(), "below": float(below[p])} for p in spread]
    found = pd.DataFrame({"chunk": group.chunk, "part": group.part, "data": out, "by_count": None, "spread": None}).astype({"by_count": object, "spread": object}).reset_index(drop=True)
    found.at[0, "by_count"] = _by_count(count).tolist()
    found.at[0, "spread"] = pieces
    return found


def _learned_order(answers: DataFrame) -> tuple[np.ndarray, Spread]:
    """Discounts of one order, and its spread contexts with the pieces of all parts added up."""
    by_count = answers.agg(*[F.sum(F.col("by_count")[k]) for k in range(RELIABLE + 3)]).first()
    piece = answers.select(F.explode("spread").alias("of")).select("of.*")
    hot = piece.groupBy("context").agg(*[F.sum(F.col("having")[k]).alias(f"n{k}") for k in range(RELIABLE)], F.sum("below").alias("below")).orderBy("context").toPandas()
    having = hot[[f"n{k}" for k in range(RELIABLE)]].to_numpy(float).T
    return good_turing([x or 0 for x in by_count]), Spread(hot.context.to_numpy(np.uint64), having, hot.below.to_numpy(float))


def score_texts(docs: DataFrame, learn: str = "learn", split: int = SPLIT, order: int = ORDER, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row of ``doc_id, text`` and a flag.

    The model learns n-grams of up to ``order`` words from rows whose flag is true. ``score``
    is its log10 probability of the text, ``base_score`` that of single words. ``split`` and
    ``part_bytes`` set how the tables are cut and change no score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.col(learn).alias("learn"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    chunks = texts.mapInArrow(_tokenise, "chunk bigint, docs binary, words binary, tokens binary")
    chunks = StepTables(docs.sparkSession).write_buckets(chunks, "chunk", min(2 * parts, MOST_TASKS))
    asked = chunks.select("chunk", "words").mapInArrow(_ask_words(parts), "chunk bigint, part bigint, words binary")
    uses = asked.groupBy("part").applyInPandas(_count_words, "chunk bigint, part bigint, uses binary, tokens bigint, distinct bigint").checkpoint()
    tokens, distinct = (x or 0 for x in uses.agg(F.sum("tokens"), F.sum("distinct")).first())
    model = Model(parts, max(split, tokens // MOST_SPREAD), float(tokens + distinct + 1))
    answers = uses.select("chunk", "part", F.lit(1).alias("size"), F.col("uses").alias("data"))
    schema = "chunk bigint, part bigint, data binary, by_count array<bigint>, spread array<struct<context bigint, having array<bigint>, below double>>"
    for size in range(2, order + 1):
        asked = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_evaluate(model, True), "chunk bigint, part bigint, data binary")
        told = asked.groupBy("part").applyInPandas(_count_grams, schema).checkpoint()
        model = replace(model, orders=(*model.orders, _learned_order(told)))
        answers = answers.unionByName(told.where("data is not null").select("chunk", "part", F.lit(size).alias("size"), "data"))
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    found = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_evaluate(model, False), schema)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; one in seven, by its id, is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(table(spark, sf_dir, "documents").withColumn("learn", ~held_out))
