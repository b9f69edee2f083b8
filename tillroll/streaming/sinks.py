"""Exactly-once sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch with the same ``batch_id`` when a
query restarts after a failure. These sinks record the last batch they
committed and ignore a replay, and they commit each batch atomically through
``tillroll.sources.stored``, so a restart neither loses nor repeats output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.stored import StoredTable

BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


def last_batch(table: StoredTable) -> int | None:
    if table.version() is None:
        return None
    row = table.read("batch").agg(F.max("batch_id")).first()
    return None if row is None else row[0]


def replace_by_key(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``current`` with the rows of every key in ``updates`` replaced by the update (nulls match nulls)."""
    upd_keys = updates.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(upd_keys[f"_k_{k}"]) for k in keys])
    return current.join(upd_keys, cond, "left_anti").unionByName(updates.select(*current.columns))


class UpsertSink:
    """Keeps a table of the latest row per key from an update-mode stream.

    Each micro-batch holds the new values of the keys that changed; they
    replace the stored rows of those keys. ``derive`` may add further parts
    computed from the merged table (for example a leaderboard), committed in
    the same version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: T.StructType,
        derive: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
    ):
        self.spark = spark
        self.table = StoredTable(spark, path)
        self.keys = list(keys)
        self.schema = schema
        self.derive = derive

    def current(self) -> DataFrame:
        if self.table.version() is None:
            return self.spark.createDataFrame([], self.schema)
        return self.table.read("data")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = last_batch(self.table)
        if done is not None and batch_id <= done:
            return
        batch = batch.persist()
        try:
            merged = replace_by_key(self.current(), batch.select(*self.schema.fieldNames()), self.keys)
            parts = {"data": merged}
            if self.derive is not None:
                parts.update(self.derive(merged))
            parts["batch"] = self.spark.createDataFrame([(batch_id,)], BATCH_SCHEMA)
            self.table.commit(parts)
        finally:
            batch.unpersist()
