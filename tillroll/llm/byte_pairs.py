"""Byte-level BPE: encoding a corpus by replaying the merges over its distinct words.

A vocabulary of ranked byte strings turns a word into tokens by joining, again and
again, the neighbours whose joined bytes have the lowest rank. Instead of doing so
for every word of every text, the merges are replayed over the corpus:

1. Texts are split into words. A chunk of texts keeps them as numbers and sends its
   distinct words to the parts of a word table, but for words that are tokens themselves.
2. A part holds each of its words once. An index leads from every pair that can be
   joined to its positions in all words. Merges are applied in rank order, each at all
   its positions; only the pairs beside a joined one change in the index.
3. Each chunk gets the tokens of its words back and puts its texts together.

Ids are those of a sequential encoder with the same ranks and split pattern. Letters
newer than Unicode 16 may be split differently. A null text is empty and has no tokens;
rows may repeat and keep their own results.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chunks import EDGE, LETTER, SPACE, Numbering, character_kinds, dealt, distinct_words, joined_bytes, lists, packed_bytes, packed_numbers, split_bytes, text_blocks, unpacked_numbers
from tillroll.llm.tables import table

#: The words into which texts are split before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters split at once, words of a chunk, and text bytes per part of the word table.
SLICE, CHUNK, PART_BYTES = 1 << 18, 1 << 20, 1 << 24
#: What can stand in place of a pair's rank: no token has the joined bytes, the word ends, the position is used up.
NONE, END, GONE = -1, -2, -3


class Vocabulary:
    """Tokens by id, ids by bytes, and which two ids join to a third."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        tokens, pairs = [b""] * (max(self.ids.values()) + 1), {}
        for token, rank in self.ids.items():
            tokens[rank] = token
            for k in range(1, len(token)):
                left, right = self.ids.get(token[:k]), self.ids.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        #: Tokens that join with a neighbour to one of lower rank.
        self.late = {k for both, rank in pairs.items() for k in (both >> 32, both & 0xFFFFFFFF) if k > rank}
        self.single = np.array([self.ids[bytes([k])] for k in range(256)], np.int64)
        self.pairs = self.joined(self.single[:, None], self.single)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that pairs of ids join to, or ``NONE``."""
        if not len(self.keys):
            return np.full(np.broadcast(left, right).shape, NONE)
        both = np.left_shift(left, 32) | right
        place = np.minimum(np.searchsorted(self.keys, both), len(self.keys) - 1)
        return np.where(self.keys[place] == both, self.ranks[place], NONE)


@cache
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def read_ranks(path: str) -> bytes:
    """A file of ``<token in base64> <rank>`` lines, as the tiktoken library reads it."""
    with open(path, "rb") as file:
        return file.read()


def words_of_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, where each word by ``SPLIT`` begins and ends in them, and how many words each text has."""
    whole = "\0".join([*texts, ""])
    code = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    kind = character_kinds()[code]
    edges = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind[edges] = EDGE
    begins = np.append(True, kind[1:] != kind[:-1])
    begins[edges] = True
    # White space gives its last character up before a word, which takes it if it is a space.
    after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE)) + 1
    begins[after - 1] = True
    begins[after[code[after - 1] == 32]] = False
    # An apostrophe that begins a word takes the letters of a contraction.
    mark = np.flatnonzero((code[:-1] == 39) & begins[:-1] & (kind[1:] == LETTER))
    first, second = code[mark + 1], code[np.minimum(mark + 2, len(code) - 1)]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.isin(first, [ord(c) for c in "rv"]) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    begins[mark[short | long] + 1] = False
    begins[mark[short] + 2] = True
    begins[mark[long] + 3] = True

    data = np.frombuffer(whole.encode(), np.uint8)
    starts = np.flatnonzero(begins)
    real = kind[starts] != EDGE
    counts = np.diff(np.searchsorted(starts[real], np.append(0, edges)))
    if len(data) != len(code):
        starts = np.flatnonzero((data & 0xC0) != 0x80)[starts]
    return data, starts[real], np.append(starts, len(data))[1:][real], counts


def split_long(text: str, piece: int = SLICE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A long text as bytes, a slice at a time, and where the words begin and end in each.

    The last two words of a slice may go on, or read otherwise, in the next, so it begins with them.
    """
    at, size = 0, piece
    while at < len(text):
        data, starts, ends, _ = words_of_texts([text[at : at + size]])
        if at + size < len(text):
            if len(starts) < 3:
                size *= 2
                continue
            size -= len(data[starts[-2] : ends[-1]].tobytes().decode())
            starts, ends = starts[:-2], ends[:-2]
        yield data, starts, ends
        at, size = at + size, piece


def replay_merges(words: list[bytes], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words one after another, and how many each has."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint32), lengths
    word, token = np.repeat(np.arange(len(words), dtype=np.int32), lengths), np.append(known.single[data], 0)
    after, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data), dtype=np.int32)
    pair = np.append(known.pairs[data[:-1], data[1:]], END)
    pair[np.flatnonzero(word[1:] != word[:-1])] = END
    index, waiting = {}, []

    def note(places: np.ndarray) -> None:
        """Enter positions in the index under the rank of their pair."""
        ranks = pair[places]
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
        edges = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        for rank, own in zip(ranks[order[edges]].tolist(), np.split(places[order], edges[1:]), strict=False):
            if rank not in index:
                index[rank] = []
                heappush(waiting, rank)
            index[rank].append(own)

    note(np.arange(len(data), dtype=np.int32))
    while waiting:
        rank = heappop(waiting)
        found = np.sort(np.concatenate(index.pop(rank)))
        at = found = found[(pair[found] == rank) & (np.diff(found, prepend=-1) > 0)]
        linked = np.append(False, after[at[:-1]] == at[1:])[: len(at)]
        if linked.any():  # of pairs that overlap, as in a row of equal tokens, every second one is joined
            row = np.arange(len(at))
            at = at[(row - np.maximum.accumulate(np.where(linked, 0, row))) % 2 == 0]
        if rank in known.late:  # a pair of lower rank may arise, which comes first: one merge at a time in such words
            follows, left = after[after[at]], before[at]
            touching = np.append(False, follows[:-1] == at[1:])[: len(at)]
            right_rank = np.where(pair[after[at]] != END, known.joined(rank, token[follows]), NONE)
            left_rank = np.where((left >= 0) & (pair[left] != END), known.joined(np.where(touching, rank, token[left]), rank), NONE)
            early = (right_rank >= 0) & (right_rank < rank) | (left_rank >= 0) & (left_rank < rank)
            slow = np.unique(word[at[early]])
            at = at[~np.isin(word[at], slow) | np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]]
            note(np.setdiff1d(found[np.isin(word[found], slow)], at))
        right = after[at]
        follows, last = after[right], pair[right] == END
        token[at], after[at], before[follows], pair[right], pair[at] = rank, follows, at, GONE, np.where(last, END, NONE)
        left = before[at]
        changed = np.concatenate([at[~last], left[(left >= 0) & (pair[left] != END)]])
        pair[changed] = known.joined(token[changed], token[after[changed]])
        note(changed)
    alive = pair != GONE
    return token[:-1][alive].astype(np.uint32), np.bincount(word[alive], minlength=len(words))


def _split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: ids, words per text, the distinct words with the most frequent first, and texts as their numbers."""
    chunk, ids, sizes, blocks = TaskContext.get().partitionId() << 32, [], [], []

    def done() -> pa.RecordBatch:
        lengths, words, places = distinct_words(blocks)
        return pa.record_batch({"chunk": pa.array([chunk]), "ids": pa.array([ids], pa.list_(pa.int64())), "sizes": pa.array([np.concatenate(sizes)]), "lengths": pa.array([packed_numbers(lengths)]), "words": pa.array([packed_bytes(words)]), "tokens": pa.array([packed_numbers(places)])})

    for batch in batches:
        for own, texts in text_blocks(batch, SLICE):
            if len(texts[0]) > SLICE:
                found = list(split_long(texts[0]))
                sizes.append(np.array([sum(len(x[1]) for x in found)]))
            else:
                *words, counts = words_of_texts(texts)
                found = [words]
                sizes.append(counts)
            blocks += found
            ids += own
            if sum(len(x[1]) for x in blocks) >= CHUNK:
                yield done()
                chunk, ids, sizes, blocks = chunk + 1, [], [], []
    if blocks:
        yield done()


def _parts_of(words: list[bytes], parts: int) -> np.ndarray:
    """The part of the word table that holds each word."""
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * np.uint64(parts) >> np.uint64(32)


def _ask(ranks: bytes, parts: int):
    """The distinct words of each chunk that are no token, by part of the word table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks).ids
        for batch in batches:
            for row in batch.to_pylist():
                words = [w for w in split_bytes(row["lengths"], row["words"]) if w not in known]
                part = _parts_of(words, parts)
                order = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.diff(part[order], prepend=np.uint64(parts)))
                asked = [joined_bytes([words[k] for k in own]) for own in np.split(order, edges[1:])] if words else []
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([row["chunk"]] * len(asked), pa.int64()), "part": pa.array(part[order][edges], pa.int64()), "lengths": pa.array([a for a, _ in asked], pa.binary()), "words": pa.array([b for _, b in asked], pa.binary())})

    return run


def _answer(ranks: bytes):
    """Encode the words of a part, each once, and send every chunk the tokens of its own."""

    def run(group: pa.Table) -> pa.Table:
        numbers = Numbering()
        asked = [numbers.of(split_bytes(a, b)) for a, b in zip(group["lengths"].to_pylist(), group["words"].to_pylist(), strict=True)]
        tokens, counts = replay_merges(list(numbers), vocabulary(ranks))
        starts = np.cumsum(counts) - counts
        answers = []
        for own in asked:
            size = counts[own]
            places = np.repeat(starts[own] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            answers.append((packed_numbers(size), packed_numbers(tokens[places])))
        return pa.table({"chunk": group["chunk"], "part": group["part"], "lengths": pa.array([a for a, _ in answers], pa.binary()), "words": pa.array([b for _, b in answers], pa.binary())})

    return run


def _decoded(ids: pa.ListArray, known: Vocabulary) -> pa.Array:
    """The bytes that each list of ids stands for."""
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    starts, size = np.cumsum(known.sizes) - known.sizes, known.sizes[flat]
    ends = np.append(0, np.cumsum(size))
    data = known.data[np.repeat(starts[flat] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
    edges = ends[np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)].tolist()
    return pa.array([data[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())


def _put_together(ranks: bytes, parts: int, decoded: bool):
    """The token ids of each text of a chunk."""

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row, known = chunk.to_pylist()[0], vocabulary(ranks).ids
        words = split_bytes(row["lengths"], row["words"])
        own = np.array([known.get(w, -1) for w in words], np.int64)
        asked = np.flatnonzero(own < 0)
        asked = asked[np.argsort(_parts_of([words[k] for k in asked], parts), kind="stable")]
        answers = sorted(answers.to_pylist(), key=lambda a: a["part"])
        # The tokens of all words: those that are a token, then those that a part encoded.
        counts, starts = np.ones(len(words), np.int64), np.arange(len(words))
        if answers:
            counts[asked] = np.concatenate([unpacked_numbers(a["lengths"]) for a in answers])
        starts[asked] = len(words) + np.cumsum(counts[asked]) - counts[asked]
        tokens = np.concatenate([own, *[unpacked_numbers(a["words"]) for a in answers]]).astype(np.int32)
        text = unpacked_numbers(row["tokens"])
        size = counts[text]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = tokens[np.repeat(starts[text] - ends[:-1], size) + np.arange(ends[-1])]
        edges = np.concatenate([[0], np.cumsum(np.array(row["sizes"], np.int64))])
        found = {"doc_id": pa.array(row["ids"], pa.int64()), "ids": lists(ids, np.diff(ends[edges]), pa.int32())}
        del words, answers, own, tokens, text, size, ids
        return pa.table(found | ({"decoded": _decoded(found["ids"], vocabulary(ranks))} if decoded else {}))

    return run


def encode(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: the token ids of each row's ``text``, an empty list for null and empty texts.

    With ``decoded``, also the bytes that the ids stand for, as from ``decode`` but in the same pass.

    ``ranks`` is the content of a rank file (``read_ranks``) that has all single bytes.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    # Both readers of the chunks take all columns, so that Spark splits the texts once and reads one shuffle twice.
    chunks = dealt(texts.mapInArrow(_split_texts, "chunk bigint, ids array<bigint>, sizes array<bigint>, lengths binary, words binary, tokens binary"), parts, "chunk")
    asked = "chunk bigint, part bigint, lengths binary, words binary"
    answers = dealt(chunks.mapInArrow(_ask(ranks, parts), asked), parts, "part").groupBy("part").applyInArrow(_answer(ranks), asked)
    return chunks.groupBy("chunk").cogroup(dealt(answers, parts, "chunk").groupBy("chunk")).applyInArrow(_put_together(ranks, parts, decoded), "doc_id bigint, ids array<int>" + ", decoded binary" * decoded)


def _bytes_of(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch["ids"], vocabulary(ranks))], [*batch.schema.names, "decoded"])

    return run


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids`` with ``decoded``, the bytes that the ids stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(_bytes_of(ranks), "doc_id bigint, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = encode(table(spark, sf_dir, "documents"), ranks, decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
