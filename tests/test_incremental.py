"""Stored tables: atomic versions, restart-safe incremental counts and idempotent upserts."""

from __future__ import annotations

import datetime as dt
import os
from tillroll.sources.stored import BatchLog, StoredTable


def counts(df):
    return sorted((r.sale_date, r.sale_count) for r in df.collect())


def test_uncommitted_version_is_ignored(spark, scratch_dir):
    table = StoredTable(spark, os.path.join(scratch_dir, "t"))
    table.commit({"data": spark.range(3)})
    # An interrupted write: a version folder without its commit marker.
    spark.range(10).write.parquet(os.path.join(scratch_dir, "t", "v00000002", "data"))
    assert table.version() == 1 and table.read().count() == 3
    assert table.commit({"data": spark.range(5)}) == 3
    assert table.read().count() == 5


def test_batch_log_commits_each_batch_once(spark, scratch_dir):
    log = BatchLog(spark, os.path.join(scratch_dir, "log"))
    assert log.commit(0, {"rows": spark.range(2)})
    assert not log.commit(0, {"rows": spark.range(2)})
    assert log.commit(1, {"rows": spark.range(3)})
    assert log.read("rows", "id bigint").count() == 5


def test_a_writer_keeps_its_last_versions_only(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    StoredTable(spark, path).commit({"data": spark.range(1)})
    table = StoredTable(spark, path)
    for n in range(2, 8):
        table.commit({"data": spark.range(n)})
    # The first version was written by another object and stays.
    assert sorted(os.listdir(path)) == ["v00000001", "v00000005", "v00000006", "v00000007"]
    assert table.read().count() == 7
