"""Comparing stored credit with simpler rules, and with what later scoring runs said."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.ordering import previous_rows, ranged_by
from touchcredit.operators.responses import credit_offers
from touchcredit.schemas import JOURNEY_ORDER
from touchcredit.session import materialize

RULES = ("first_touch", "last_touch", "linear", "stored")
PAIR = ["conv_id", "session_id"]


def touch_rule_comparison(journeys: DataFrame, credit: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per channel, the credit and revenue that first touch, last touch, equal parts and stored credit give.

    ``journeys`` are those of the orders to compare: each has rows in ``credit``. They are reduced
    to one row per order and channel before anything else, so that long journeys stay cheap. Stored
    credit of sessions that aren't in ``sessions`` is left out.
    """
    place = F.struct(*JOURNEY_ORDER[1:])
    per_channel = journeys.groupBy("conv_id", "channel_name").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("lo"), F.max(place).alias("hi"), F.first("revenue").alias("revenue"))
    orders = materialize(per_channel.groupBy("conv_id").agg(
        F.sum("n").alias("n"), F.first("revenue").alias("revenue"), F.min_by("channel_name", "lo").alias("first"),
        F.max_by("channel_name", "hi").alias("last"), F.collect_list(F.struct("channel_name", "n")).alias("channels")))
    none = F.lit(0.0)
    touched = orders.select("revenue", "first", "last", F.col("n").alias("all"), F.inline("channels")).select(
        "channel_name", "revenue", (F.col("channel_name") == F.col("first")).cast("double").alias("first_touch"),
        (F.col("channel_name") == F.col("last")).cast("double").alias("last_touch"),
        (F.col("n") / F.col("all")).alias("linear"), none.alias("stored"))
    stored = credit.select(*PAIR, "ihc").join(orders.select("conv_id", "revenue"), "conv_id").join(
        sessions.select("session_id", "channel_name"), "session_id").select(
        "channel_name", "revenue", none.alias("first_touch"), none.alias("last_touch"), none.alias("linear"),
        F.col("ihc").alias("stored"))
    return touched.unionByName(stored).groupBy("channel_name").agg(
        *[F.sum(r).alias(r) for r in RULES], *[F.sum(F.col(r) * F.col("revenue")).alias(f"{r}_revenue") for r in RULES])


def credit_drift_by_run(responses: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per scoring run and channel, how far repeated offers of credit differ from the offers before them.

    Offers of the same (order, session) pair are compared in order of arrival, across
    runs. They are range-partitioned, so a pair with very many offers spreads over many tasks.
    """
    offers = credit_offers(responses.select("response_id", "run_id", "received_at", "body"), keep=("run_id",))
    offers = offers.groupBy(*PAIR, "received_at", "response_id", "run_id").agg(F.min_by("ihc", "position").alias("ihc"))
    order = ["received_at", "response_id"]
    repeats = previous_rows(ranged_by(offers, [*PAIR, *order]), PAIR, order, F.struct("ihc"))
    repeats = repeats.where("previous IS NOT NULL").select("session_id", "run_id", "ihc", F.col("previous.ihc").alias("before"))
    change = F.abs(F.col("ihc") - F.col("before"))
    return repeats.join(sessions.select("session_id", "channel_name"), "session_id", "left").groupBy(
        "run_id", "channel_name").agg(
        F.count(F.lit(1)).alias("repeats"), F.count_if(F.col("ihc") != F.col("before")).alias("changed"),
        F.sum("before").alias("old_ihc"), F.sum("ihc").alias("new_ihc"), F.sum(change).alias("absolute_change"))
