"""Byte-level BPE against a sequential encoder with the same ranks."""

from __future__ import annotations

import base64
import os
import random

import pytest
import regex
import tiktoken

from tillroll.llm.byte_pairs import SPLIT, Vocabulary, decode, encode, read_ranks, replay_merges, split_long, vocabulary, words_of_texts

SIGNS = ["a", "b", "'", "r", "e", "l", "s", " ", " ", "\n", "1", ".", "é", "　", "\0"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def sequential(known: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=known.ids, special_tokens={})


def test_words_are_those_of_the_pattern():
    draw, pattern = random.Random(3), regex.compile(SPLIT)
    for _ in range(2000):
        texts = ["".join(draw.choices(SIGNS, k=draw.randint(0, 30))) for _ in range(4)]
        wanted = [[w.encode() for w in pattern.findall(t)] for t in texts]
        data, starts, ends, counts = words_of_texts(texts)
        assert [data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)] == sum(wanted, [])
        assert counts.tolist() == [len(w) for w in wanted]
        assert [d[a:b].tobytes() for d, s, e in split_long(texts[0], 5) for a, b in zip(s, e, strict=True)] == wanted[0]


@pytest.mark.parametrize("seed", range(20))
def test_merges_in_any_order(seed):
    """Vocabularies in which a longer token may have a lower rank than its parts."""
    draw, tokens = random.Random(seed), set()
    while len(tokens) < 60:
        tokens.add(bytes(draw.choices(b"abc"[: 2 + seed % 2], k=draw.randint(2, 6))))
    tokens = draw.sample(sorted(tokens), len(tokens))
    known = Vocabulary(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate([*(bytes([b]) for b in range(256)), *tokens])))
    words = [w for w in (bytes(draw.choices(b"abc", k=draw.randint(1, 20))) for _ in range(300)) if w not in known.ids]
    found, counts = replay_merges(words, known)
    single = sequential(known)
    assert found.tolist() == [k for w in words for k in single._encode_single_piece(w)]
    assert counts.sum() == len(found)


def test_texts_encode_and_decode(spark, ranks):
    rows = [(1, None), (2, ""), (None, "null id"), (3, "It's  twice\n\n"), (3, "It's  twice\n\n"), (4, "日本語 <|endoftext|> \0 naïve 123"), (5, "ab" * 40_000 + " end"), (6, " \t　")]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id bigint, text string, ids string")
    single = sequential(vocabulary(ranks))
    found = decode(encode(docs, ranks), ranks).collect()
    wanted = [(i, single.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in found), key=str) == sorted(wanted, key=str)
    assert sorted(map(tuple, encode(docs, ranks, decoded=True).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert encode(docs.limit(0), ranks).collect() == []
