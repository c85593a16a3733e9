"""The corpus operators over the tables of a folder.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``,
``pages``, ``benchmark`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import (
    automaton_dedup, chat, decontamination, hard_negatives, main_text, mixing, near_duplicates, periodic_runs, placement,
    repetition, suffix_dedup, toxicity, warc,
)
from touchcredit.session import checkpoint_dir

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations without their earlier snapshots, rendered as chat text."""
    return chat.format_conversations(_read(spark, root, "conversations"))


def place_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return placement.place_on_shards(_read(spark, root, "documents"), SHARDS).select("doc_id", "shard")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = decontamination.find_benchmark_text(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "spans")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mixing.mix_sources(_read(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, repeated passages and the verdict of the quality rules for every document."""
    return repetition.quality_rules(_read(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_read(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """The capture history of every page, after a round through WARC archives.

    Pages carry no capture time. Their ids grow in the order of the crawl, so
    the id counts as seconds since the crawl began.
    """
    pages = _read(spark, root, "pages").withColumn("captured_at", F.timestamp_seconds("page_id"))
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(pages, folder)
    return warc.merge_index(warc.index_runs(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page as plain text."""
    pages = _read(spark, root, "pages")
    found = main_text.extract_text(pages, main_text.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that occur in several places, by document."""
    return suffix_dedup.find_repeated_passages(_read(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return automaton_dedup.remove_repeated_passages(_read(spark, root, "documents")).drop("kept")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the table ``labels``.

    A quarter of all documents, chosen by id, is held out: their labels are never
    learned from, so that they show how good the scores are.
    """
    docs = _read(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(True))
    model = toxicity.train(docs, _read(spark, root, "labels"), ~held_out)
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document, its number of periodic runs, the one with the most rounds, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def hard_negative_triples(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector, to train an embedding model on."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
