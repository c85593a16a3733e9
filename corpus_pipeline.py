"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. :func:`run`
writes every stage's result as Parquet and reads it again for the next one, so a
stage never repeats earlier work when a task or an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchcredit.llm import decontamination, mixing, near_duplicates, placement, repetition
from touchcredit.llm.queries import SHARDS
from touchcredit.session import checkpoint_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return repetition.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def place_on_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return placement.place_on_shards(docs, SHARDS)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``root``; intermediate results go to the checkpoint folder."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
