"""Token alignment against a walk along both token lists."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from tillroll.llm.token_alignment import align_tokens, load_tokenizers, read_tokenizers

PARTS = ["a", "the", "'s", "é", "日本", "　", " ", " ", "\n", "\t", "\x85", "12", ".", "<|endoftext|>", "<s>", "\0", "</s>"]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return read_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def walked(rows: list[tuple], models) -> list[tuple]:
    both, found, uses = load_tokenizers(*models), [], Counter()
    for doc_id, text in rows:
        a, b, links, groups = [], [], [], []
        if text and "▁" not in text:
            a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
        x = y = a_end = b_end = 0
        while x < len(a):
            own = ([], [])
            while not own[0] or a_end != b_end:
                if a_end <= b_end:
                    own[0].append(a[x])
                    a_end += int(both.a_size[a[x]])
                    x += 1
                if b_end < a_end and (not own[1] or b_end < a_end):
                    own[1].append(b[y])
                    b_end += int(both.b_size[b[y]])
                    y += 1
            groups.append("|".join(",".join(map(str, side)) for side in own))
            spans = []
            for ids, size in zip(own, (both.a_size, both.b_size), strict=True):
                at, side = 0, []
                for k in ids:
                    side.append((k, at, at := at + int(size[k])))
                spans.append(side)
            links += [(p, q) for p, s, e in spans[0] for q, t, f in spans[1] if s < f and t < e]
        uses.update(links)
        found.append((doc_id, len(a), len(b), groups, links))
    top = Counter()
    for (_, q), n in uses.items():
        top[q] = max(top[q], n)
    return [(i, a, b, len(g), len(k), sum(uses[p] == top[p[1]] for p in k), sum(uses[p] for p in k), ";".join(g)) for i, a, b, g, k in found]


@pytest.mark.parametrize("size", [1 << 16, 16])
def test_alignment_does_not_depend_on_the_cuts(spark, models, size):
    draw = random.Random(2)
    rows = [(k, "".join(draw.choices(PARTS, k=draw.randint(0, 60)))) for k in range(150)]
    rows += [(None, None), (None, "x"), (7, ""), (8, "held▁out"), (9, "twice"), (9, "twice"), (10, "long " * 5000), (11, "x" * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, groups int")
    found = align_tokens(docs, models, size)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(walked(rows, models), key=str)
    assert align_tokens(docs.limit(0), models, size).collect() == []
