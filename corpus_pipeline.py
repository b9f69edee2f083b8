"""From raw documents to a training mix: reject, deduplicate, decontaminate, mix.

Each stage works on all rows that the stage before it kept. Between stages the
rows are written as Parquet below the session's checkpoint folder and read again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, exact_dedup, jaccard_join, mixing, quality
from tillroll.llm.tables import table
from tillroll.session import checkpoint_root


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs, table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word sequences, similarity 0.8."""
    return jaccard_join.keep_one_of_each(docs, width=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = table(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
