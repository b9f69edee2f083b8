"""Page texts that look like boilerplate, addresses without a host, and the pipeline from end to end. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

import corpus_pipeline
from tillroll.llm.revisits import resolve_revisits

WORDS = [f"w{k}" for k in range(400)]


def test_addresses_without_a_host_match_only_themselves(spark):
    at = dt.datetime(2024, 1, 1)
    names = ["dns:a.example", "urn:uuid:9", "b.example/page"]
    rows = [(k, n, at, False, {}, n) for k, n in enumerate(names)] + [(10 + k, n, at + dt.timedelta(hours=1), True, {}, None) for k, n in enumerate([*names, "urn:uuid:8"])]
    records = spark.createDataFrame(rows, "record_id bigint, url string, fetched_at timestamp, revisit boolean, headers map<string,string>, body string")
    assert {r.record_id: r.body for r in resolve_revisits(records).collect()} == {10: names[0], 11: names[1], 12: names[2], 13: None}


def test_pipeline_drops_what_each_stage_should(spark, scratch_dir):
    text = lambda k: " ".join(f"good{(k * 37 + j * j) % 997}" for j in range(60))
    rows = [(k, text(k), "a" if k % 2 else "b") for k in range(40)] + [(40 + k, "bad junk spam " * 20 + str(k), "a") for k in range(40)]
    item = " ".join(WORDS[:20])
    rows += [(100, text(1), "a"), (101, text(2) + " tail", "b"), (102, item + " " + text(99), "a"), (103, None, "b")]
    spark.createDataFrame([(*r, "en", len(r[1] or "")) for r in rows], "doc_id bigint, text string, source string, lang string, n_chars int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, int(k < 40)) for k in range(80)], "doc_id bigint, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not kept & ({*range(40, 80)} | {1, 101, 102})
    assert len(kept & {*range(40), 100}) > 20
