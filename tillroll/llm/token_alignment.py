"""Aligning the tokens of two tokenizers, so that a model of one can learn from a model of the other.

Both tokenizers cover the same bytes. The places where tokens of both end cut a text into the
smallest groups that hold the same bytes on both sides. Within a group, two tokens are linked if
their bytes overlap. How often two ids are linked in the whole corpus tells which partner of an
id is the usual one.

A tokenizer can't start just anywhere in a text, but both start anew at a space behind a word.
Long texts are therefore cut into byte ranges, each a fragment of three parts: an open prefix up
to its first such space, a closed middle, and an open suffix from its last one. Joining two
fragments closes what lies between them, and as the order of joining doesn't matter, a tree of
joins across tasks leaves every long text in closed pieces. These are tokenized like short texts,
each distinct word of a chunk once.

A null or empty text has no tokens, and neither has one with the sign U+2581, which the second
tokenizer can't tell from a space. Rows may repeat and keep their own results, though each counts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chunks import EDGE, SPACE, character_kinds, dealt, distinct_words, joined_bytes, packed_numbers, split_bytes, text_blocks, unpacked_numbers
from tillroll.llm.tables import table
from tillroll.llm.words import squeezed, widened
from tillroll.session import ensure_checkpoint_dir

#: Bytes of a range of a long text, words of a chunk, text bytes per task of the later steps, and words tokenized at once.
RANGE, CHUNK, PART_BYTES, AT_ONCE = 1 << 16, 1 << 20, 1 << 24, 1 << 14
BREAK = re.compile(r"(?<=\S) ")
FRAGMENT = "doc bigint, doc_id bigint, place bigint, cut bigint, head string, middle string, tail string"
CHUNKS = "chunk bigint, docs array<bigint>, doc_ids array<bigint>, places array<bigint>, sizes array<bigint>, tokens binary, lengths binary, groups binary, counts binary, links binary, pairs binary, uses binary"
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
RESULT = ["doc", "doc_id", "place", *NUMBERS, "groups"]


class Tokenizers:
    """A byte-level BPE tokenizer and a piece tokenizer, with the bytes that each of their tokens covers."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor()
        self.a.encode_special_tokens = True
        self.b.LoadFromSerializedProto(pieces)
        self.a_size = np.array([len(self.a.id_to_token(k) or "") for k in range(self.a.get_vocab_size())])
        names = [self.b.id_to_piece(k) for k in range(len(self.b))]
        self.b_size = np.array([1 if self.b.is_byte(k) else len(n.replace("▁", " ").encode()) for k, n in enumerate(names)])
        self.space = self.b.piece_to_id("▁")
        self.a_text = [str(k).encode() for k in range(len(self.a_size))]
        self.b_text = [str(k).encode() for k in range(len(names))]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of words that begin with the space before them; the second tokenizer adds this space itself."""
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        return a, [ids or [self.space] for ids in self.b.encode([w[1:] for w in words], num_threads=1)]


@cache
def load_tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def read_tokenizers(byte_level: str, pieces: str) -> tuple[str, bytes]:
    """The contents of a tokenizers JSON file and of a sentencepiece model without normalisation."""
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        return a.read(), b.read()


def _fragments(size: int):
    """Cut long texts into byte ranges with an open prefix, a closed middle and an open suffix.

    A range without a break is all prefix and has no suffix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data, at, rows = b" " + text.as_py().encode(), 0, []
                while at < len(data):
                    end = min(at + size, len(data))
                    while end < len(data) and data[end] & 0xC0 == 0x80:  # within a character
                        end += 1
                    own, at = data[at:end].decode(), end
                    first = BREAK.search(own)
                    if first is None:
                        rows.append((doc, doc_id.as_py(), len(rows), None, own, None, None))
                        continue
                    last = own.rindex(" ")
                    while last > first.start() and own[last - 1].isspace():
                        last = own.rindex(" ", 0, last)
                    rows.append((doc, doc_id.as_py(), len(rows), len(rows), own[: first.start()], own[first.start() : last], own[last:]))
                names, kinds = ["doc", "doc_id", "place", "cut", "head", "middle", "tail"], [pa.int64()] * 4 + [pa.string()] * 3
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                doc += 1

    return run


def closed_pieces(fragments: DataFrame) -> DataFrame:
    """``doc, doc_id, place, text``: what the joined fragments of each document close, in the order of ``place``."""
    edges = fragments.select("doc", "doc_id", "place", "cut", "head", "tail", F.array().cast("array<struct<place:bigint,text:string>>").alias("closed"))
    most = fragments.agg(F.max("place")).first()[0] or 0
    for _ in range(int(most).bit_length()):
        whole = F.struct("place", "cut", "head", "tail", "closed")
        pairs = edges.groupBy("doc", "doc_id", F.shiftright("place", 1).alias("above")).agg(F.min_by(whole, "place").alias("l"), F.max_by(whole, "place").alias("r"))
        alone, open_left, open_right = F.col("l.place") == F.col("r.place"), F.col("l.cut").isNull(), F.col("r.cut").isNull()
        between = F.array(F.struct((F.col("r.cut") * 2).alias("place"), F.concat("l.tail", "r.head").alias("text")))
        edges = pairs.select(
            "doc", "doc_id", F.col("above").alias("place"), F.coalesce("l.cut", "r.cut").alias("cut"),
            F.when(~alone & open_left, F.concat("l.head", "r.head")).otherwise(F.col("l.head")).alias("head"),
            F.when(alone | open_left, F.col("r.tail")).when(open_right, F.concat("l.tail", "r.head")).otherwise(F.col("r.tail")).alias("tail"),
            F.when(alone, F.col("l.closed")).when(open_left | open_right, F.concat("l.closed", "r.closed")).otherwise(F.concat("l.closed", "r.closed", between)).alias("closed"),
        )
    # Nothing stands before the first prefix or behind the last suffix, so these are closed too.
    ends = F.array(F.struct(F.lit(-1).cast("bigint").alias("place"), F.col("head").alias("text")), F.struct(F.lit(2 * most + 2).cast("bigint").alias("place"), F.col("tail").alias("text")))
    joined = edges.select("doc", "doc_id", F.explode(F.concat("closed", ends)).alias("piece")).select("doc", "doc_id", "piece.place", "piece.text")
    middles = fragments.select("doc", "doc_id", (F.col("place") * 2 + 1).alias("place"), F.col("middle").alias("text"))
    return joined.unionByName(middles).where(F.length("text") > 0)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, where each word with the space before it begins and ends, and the words of each text."""
    whole = "\0".join([*texts, ""])
    code = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    kind = character_kinds()[code]
    edges = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind[edges] = EDGE
    begins = np.append(True, (code[1:] == 32) & (kind[:-1] != SPACE))
    begins[edges] = True
    begins[edges[:-1] + 1] = True
    data, starts = np.frombuffer(whole.encode(), np.uint8), np.flatnonzero(begins)
    real = kind[starts] != EDGE
    counts = np.diff(np.searchsorted(starts[real], np.append(0, edges)))
    if len(data) != len(code):
        starts = np.flatnonzero((data & 0xC0) != 0x80)[starts]
    return data, starts[real], np.append(starts, len(data))[1:][real], counts


def align_words(words: list[str], tokenizers: Tokenizers) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Per word: tokens of both sides, groups and links; the groups written out; the pair of ids of every link."""
    a, b = tokenizers.encode(words)
    counts = [np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b)]
    a, b = (np.fromiter((i for ids in x for i in ids), np.int64, n.sum()) for x, n in zip((a, b), counts, strict=True))
    a_ends, b_ends = np.cumsum(tokenizers.a_size[a]), np.cumsum(tokenizers.b_size[b])
    ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)))
    if not all(np.array_equal(x[np.cumsum(n) - 1], ends) for x, n in zip((a_ends, b_ends), counts, strict=True)):
        raise ValueError("the tokenizers must keep every byte of a text")
    side = np.zeros(ends[-1] + 1, np.uint8)
    side[a_ends] = 1
    side[b_ends] += 2
    bounds, shared = np.flatnonzero(side), np.flatnonzero(side == 3)
    # Between two neighbouring bounds lies one token of each side, and no two stretches have the same two.
    pairs = a[np.searchsorted(a_ends, bounds)] << 32 | b[np.searchsorted(b_ends, bounds)]
    numbers = [np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (a_ends, b_ends, shared, bounds)]

    # Tokens in the order of writing, group by group, with what follows each.
    group = np.concatenate([np.searchsorted(shared, x) * 2 + k for k, x in enumerate((a_ends, b_ends))])
    order = np.argsort(group, kind="stable")
    last = np.append(np.diff(group[order]) > 0, True)
    marks = np.where(last, np.where(group[order] % 2, 2, 1), 0).tolist()
    texts = [tokenizers.a_text[k] for k in a.tolist()] + [tokenizers.b_text[k] for k in b.tolist()]
    written = [texts[k] + b",|;"[m : m + 1] for k, m in zip(order.tolist(), marks, strict=True)]
    cuts = np.cumsum(numbers[0] + numbers[1]).tolist()
    groups = [b"".join(written[x:y]) for x, y in zip([0, *cuts[:-1]], cuts, strict=False)]
    return np.stack(numbers), groups, pairs


def _align(models: tuple[str, bytes]):
    """Chunks of texts as numbers of distinct words, with the alignment of each word and the uses of each pair of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(*models)
        chunk, rows, sizes, blocks = TaskContext.get().partitionId() << 32, [], [], []

        def done() -> pa.RecordBatch:
            lengths, data, tokens = distinct_words(blocks)
            ends = np.cumsum(lengths).tolist()
            words = [data[a:b].decode() for a, b in zip([0, *ends[:-1]], ends, strict=False)]
            found = [align_words(words[k : k + AT_ONCE], tokenizers) for k in range(0, len(words), AT_ONCE)]
            counts, alignments, pairs = (np.concatenate([np.zeros((4, 0), np.int64), *(x[0] for x in found)], axis=1), [g for x in found for g in x[1]], np.concatenate([np.zeros(0, np.int64), *(x[2] for x in found)]))
            pairs, links = np.unique(pairs, return_inverse=True)
            used = np.repeat(np.bincount(tokens, minlength=len(lengths)), counts[3])
            uses = np.bincount(links, used, len(pairs)).astype(np.uint32)
            written, groups = joined_bytes(alignments)
            steps = len(pairs).to_bytes(8, "little") + squeezed(np.diff(pairs, prepend=0))
            values = [chunk, *(x.to_pylist() for x in map(pa.chunked_array, zip(*rows, strict=True))), np.concatenate(sizes), packed_numbers(tokens), written, groups, packed_numbers(counts.ravel()), packed_numbers(links), steps, packed_numbers(uses)]
            kinds = [pa.int64(), *[pa.list_(pa.int64())] * 4, *[pa.binary()] * 7]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in CHUNKS.split(", ")])

        for batch in batches:
            at = 0
            for _, texts in text_blocks(batch, RANGE * 4):
                *words, counts = _words(texts)
                blocks.append(words)
                sizes.append(counts)
                rows.append([batch[c].slice(at, len(texts)) for c in ("doc", "doc_id", "place")])
                at += len(texts)
                if sum(len(x[1]) for x in blocks) >= CHUNK:
                    yield done()
                    chunk, rows, sizes, blocks = chunk + 1, [], [], []
        if blocks:
            yield done()

    return run


def _pairs(blob: bytes) -> np.ndarray:
    return np.cumsum(widened(blob[8:], int.from_bytes(blob[:8], "little"), np.int64))


def _pair_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of ids of each chunk."""
    for batch in batches:
        for chunk, pairs, uses in zip(*(batch[c].to_pylist() for c in ("chunk", "pairs", "uses")), strict=True):
            pair = _pairs(pairs)
            yield pa.record_batch({"chunk": np.full(len(pair), chunk), "pair": pair, "uses": unpacked_numbers(uses).astype(np.int64)})


def _finish(cut: bool):
    """The texts of a chunk with their groups, and what the corpus says about their links.

    Takes either the chunks of cut texts or all others.
    """

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if len(chunk) and (chunk["docs"][0][0].as_py() is not None) != cut:
            chunk = chunk.slice(0, 0)
        if not len(chunk):
            return pa.table({n: pa.array([], pa.string() if n == "groups" else pa.int64()) for n in RESULT})
        row, answers = chunk.to_pylist()[0], answers.sort_by("pair")
        tokens, links, groups = unpacked_numbers(row["tokens"]), unpacked_numbers(row["links"]), split_bytes(row["lengths"], row["groups"])
        counts = unpacked_numbers(row["counts"]).reshape(4, -1).astype(np.int64)
        first = np.cumsum(counts[3]) - counts[3]  # every word has a link
        per_word = [*counts, *(np.add.reduceat(answers[c].to_numpy().astype(np.int64)[links], first) if len(links) else links for c in ("best", "count"))]
        ends = np.append(0, np.cumsum(row["sizes"])).astype(np.int64)
        sums = [np.append(0, np.cumsum(x[tokens]))[ends] for x in per_word]
        written = [b"".join(map(groups.__getitem__, tokens[a:b].tolist()))[:-1] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        keys = {c: pa.array(row[f"{c}s"], pa.int64()) for c in ("doc", "doc_id", "place")}
        return pa.table({**keys, **{n: np.diff(s) for n, s in zip(NUMBERS, sums, strict=True)}, "groups": pa.array(written, pa.binary()).cast(pa.string())})

    return run


def align_tokens(docs: DataFrame, models: tuple[str, bytes], size: int = RANGE) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` per row of ``doc_id, text``.

    ``models`` come from ``read_tokenizers``; each text is read with a space before it. ``groups``
    lists the ids of both sides as ``a1,a2|b1;a3|b2,b3``. A link's count is how many links of the
    corpus join the same two ids: ``count_sum`` adds these counts up, and ``n_best`` counts the links
    whose pair is the most frequent one of its second id. Texts beyond ``size`` bytes are cut.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text: Column = F.when(~F.contains(F.col("text"), F.lit("▁")) & (F.col("text") != ""), F.col("text"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    is_long = F.coalesce(F.octet_length("text") > size, F.lit(False))
    short = texts.where(~is_long).select(F.lit(None).cast("bigint").alias("doc"), "doc_id", F.lit(0).cast("bigint").alias("place"), F.concat(F.lit(" "), "text").alias("text"))
    fragments = texts.where(is_long).mapInArrow(_fragments(size), FRAGMENT).repartition(parts, "doc", "place").checkpoint()
    chunks = short.unionByName(closed_pieces(fragments)).mapInArrow(_align(models), CHUNKS).checkpoint()

    uses = chunks.select("chunk", "pairs", "uses").mapInArrow(_pair_uses, "chunk bigint, pair bigint, uses bigint")
    counts = uses.groupBy("pair").agg(F.sum("uses").alias("count"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    judged = counts.join(highest, second == F.col("second")).select(F.col("pair").alias("of"), "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = uses.join(judged, F.col("pair") == F.col("of")).select(F.col("chunk").alias("for"), "pair", "count", "best")
    chunks, answers = dealt(chunks.drop("pairs", "uses"), parts, "chunk"), dealt(answers, parts, "for")
    schema = ", ".join(f"{c} {'string' if c == 'groups' else 'bigint'}" for c in RESULT)
    short, pieces = (chunks.groupBy("chunk").cogroup(answers.groupBy("for")).applyInArrow(_finish(cut), schema) for cut in (False, True))
    found = short.select("doc_id", *NUMBERS, "groups")
    if fragments.isEmpty():
        return found
    pieces = pieces.groupBy("doc", "doc_id").agg(*[F.sum(c).alias(c) for c in NUMBERS], F.array_sort(F.collect_list(F.struct("place", "groups"))).alias("all"))
    return found.unionByName(pieces.select("doc_id", *NUMBERS, F.array_join("all.groups", ";").alias("groups")))


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's alignment in numbers, with a digest of its groups."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    models = read_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    found = align_tokens(table(spark, sf_dir, "documents"), models)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
