"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives
from tillroll.llm.hard_negatives import mine_hard_negatives, multiply


def test_products_of_any_shape():
    draw = np.random.default_rng(1)
    for k in range(30):
        a = draw.integers(-300, 300, draw.integers(1, 150, 2)) * (2**55 if k % 3 == 0 else 1)
        b = draw.integers(-300, 300, (a.shape[1], draw.integers(1, 150)))
        assert (multiply(a, b) == a @ b).all()


def sorted_fully(rows: list[tuple]) -> list[tuple]:
    whole = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            own = (label, np.floor(256 * np.float32(vector).astype(float)).astype(int).tolist())
            whole[vec_id] = min(whole.get(vec_id, own), own)
    ids, found = sorted(whole), []
    labels, matrix = np.array([whole[i][0] for i in ids]), np.array([whole[i][1] for i in ids])
    for k, anchor in enumerate(ids):
        if anchor % 5 == 0:
            scores = matrix @ matrix[k]
            order = np.lexsort((ids, -scores))
            for p in [j for j in order if labels[j] == labels[k] and j != k][:5]:
                near = [j for j in order if labels[j] != labels[k] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
                found += [(anchor, ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block", [16384, 40])
def test_picks_of_all_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", block)
    draw = np.random.default_rng(4)
    rows = [(k, draw.choice([-0.5, 0.25, 0.5, 1.0], 6).tolist(), int(draw.integers(0, 3))) for k in range(150)]
    rows += [(None, [1.0] * 6, 1), (200, None, 1), (205, [1.0] * 6, None), (210, [1.0, None] * 3, 1), (215, [float("nan")] * 6, 1), (220, [float("inf")] * 6, 2), rows[5], (10, [0.5] * 6, 0)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, label int, scaled int")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == sorted_fully(rows)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []
