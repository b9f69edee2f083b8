"""Documents in chunks: distinct strings numbered once, texts as sequences of these numbers.

Most words of a corpus repeat. A job that works on words sends each distinct word of
a chunk once and keeps the texts as compressed numbers beside them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pyspark.sql import DataFrame

from tillroll.llm.words import Rolling, squeezed, widened


#: Kinds of characters, and the end of a text.
LETTER, NUMBER, OTHER, SPACE, EDGE = range(5)
#: Tasks among which the parts of a job are dealt at most.
MOST_TASKS = 20_000


class Numbering(dict):
    """Numbers from 0 for distinct strings, in the order of their first use."""

    def __missing__(self, word: str | bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: Iterable[str | bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint32)


def joined_bytes(words: list[bytes]) -> tuple[bytes, bytes]:
    """A list of byte strings as two compressed blobs: their lengths, and all bytes."""
    return packed_numbers(np.fromiter(map(len, words), np.uint32, len(words))), packed_bytes(b"".join(words))


def split_bytes(lengths: bytes, data: bytes) -> list[bytes]:
    whole, ends = unpacked_bytes(data), np.cumsum(unpacked_numbers(lengths), dtype=np.int64).tolist()
    return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=False)]


def packed_bytes(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked_bytes(blob: bytes) -> bytes:
    return pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True)


def packed_numbers(values: np.ndarray) -> bytes:
    """An array of 32-bit numbers as one compressed blob."""
    return len(values).to_bytes(8, "little") + squeezed(values.astype(np.uint32))


def unpacked_numbers(blob: bytes) -> np.ndarray:
    return widened(blob[8:], int.from_bytes(blob[:8], "little"), np.uint32)


@cache
def character_kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def distinct_words(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, bytes, np.ndarray]:
    """The distinct words of blocks of bytes, each with where its words begin and end.

    Returns the lengths and the bytes of the distinct words, and all words as numbers. The
    most frequent come first, as small numbers compress well. Words are told apart by 64 bits.
    """
    shifts = np.repeat(np.cumsum([0, *[len(x[0]) for x in blocks[:-1]]]), [len(x[1]) for x in blocks])
    starts, ends = np.concatenate([x[1] for x in blocks]) + shifts, np.concatenate([x[2] for x in blocks]) + shifts
    hashes = np.concatenate([Rolling(data).spans(a, b) for data, a, b in blocks])
    data = np.concatenate([x[0] for x in blocks])
    _, first, tokens, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-uses, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    first = first[order]
    lengths = ends[first] - starts[first]
    words = data[np.repeat(starts[first] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]
    return lengths, words.tobytes(), place[tokens]


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Flat values as one list per length."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, kind))


def text_blocks(batch: pa.RecordBatch, most: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a batch, some ``most`` bytes at a time; a longer text stands alone. Null is empty."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + most, "right")))
        yield batch["doc_id"][first:last].to_pylist(), [t or "" for t in batch["text"][first:last].to_pylist()]
        first = last


def dealt(packed: DataFrame, parts: int, key: str) -> DataFrame:
    """Rows of compressed work dealt out by a key to about ``parts`` tasks.

    Left alone, Spark would merge their small partitions into few tasks, by size and not by the work in them.
    """
    return packed.repartition(min(parts, MOST_TASKS), key)
