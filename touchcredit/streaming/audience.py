"""Visitors to win back: they showed interest in buying and haven't ordered since.

Sessions and orders are read as streams of files, in any order of arrival. A micro-batch only
says which rows are new. What it means for their users is worked out from the source tables,
which must keep their files: late orders, amended rows and replays then need no special care, and
a batch that is run again ends the same. One row per user is kept in between, with the latest
open intent and the last sign of the user, as the newest of those signs tells how old an intent is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators.cohorts import ANONYMOUS
from touchcredit.operators.journeys import conversion_moments, session_moments
from touchcredit.schemas import AUDIENCE, AUDIENCE_STATE, CONVERSIONS, SCHEMAS, SESSION_SOURCES
from touchcredit.session import materialize
from touchcredit.sources import conform as C
from touchcredit.sources.store import read_path, replace_table, table_exists, table_path

WAIT_HOURS = 24


def open_intents(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per user: the latest session with purchase intent after the last order, the number of such
    sessions, and ``last_seen``. Without an open intent, or for unknown visitors, only ``last_seen`` is set."""
    visits = session_moments(sessions).where("session_datetime IS NOT NULL").withColumnRenamed("session_datetime", "moment")
    orders = conversion_moments(conversions).where("conv_datetime IS NOT NULL").withColumnRenamed("conv_datetime", "moment")
    seen = visits.select("user_id", "moment").unionByName(orders.select("user_id", "moment"))
    seen = seen.groupBy("user_id").agg(F.max("moment").alias("last_seen"))
    # One row per second at most, so that a busy user's rows stay few in the join.
    intents = visits.where((F.col("closer_engagement") > 0) & (F.col("user_id") != ANONYMOUS)).groupBy("user_id", "moment").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("session_id", "channel_name")).alias("session"))
    ordered = orders.groupBy("user_id").agg(F.max("moment").alias("ordered"))
    later = intents.join(ordered, "user_id", "left").where("ordered IS NULL OR moment > ordered")
    latest = later.groupBy("user_id").agg(F.max(F.struct("moment", "session")).alias("latest"), F.sum("n").alias("intents"))
    return seen.join(latest, "user_id", "left").select(
        "user_id", F.col("latest.session.session_id").alias("session_id"),
        F.col("latest.session.channel_name").alias("channel_name"), F.col("latest.moment").alias("intent_at"),
        "intents", "last_seen")


def _rows_about(table: DataFrame, key: str, users: DataFrame) -> DataFrame:
    """All rows with the keys of some users' rows; whether a row counts depends on the others with its key."""
    keys = table.join(users, "user_id", "left_semi").select(key).distinct()
    return table.join(keys, key, "left_semi")


def refresh_audience(spark: SparkSession, session_source: str, order_source: str, root: str, arrived: DataFrame,
                     wait_hours: float = WAIT_HOURS) -> None:
    """Bring the stored audience up to date with new rows, given by ``kind`` and ``id``."""
    sessions = read_path(spark, session_source, SESSION_SOURCES)
    orders = read_path(spark, order_source, CONVERSIONS)
    users = None
    for table, kind, key in ((sessions, "session", "session_id"), (orders, "order", "conv_id")):
        ids = arrived.where(F.col("kind") == kind).select(F.col("id").alias(key)).distinct()
        found = table.join(ids, key, "left_semi").select("user_id")
        users = found if users is None else users.unionByName(found)
    users = materialize(users.where("user_id IS NOT NULL").distinct())
    kept = C.conform_session_sources(_rows_about(sessions, "session_id", users)).kept.join(users, "user_id", "left_semi")
    bought = C.conform_conversions(_rows_about(orders, "conv_id", users)).kept.join(users, "user_id", "left_semi")
    state = open_intents(kept, bought)
    if table_exists(spark, root, AUDIENCE_STATE):
        before = read_path(spark, table_path(root, AUDIENCE_STATE), AUDIENCE_STATE)
        state = state.unionByName(before.join(users, "user_id", "left_anti"))
    replace_table(spark, root, AUDIENCE_STATE, state)
    state = read_path(spark, table_path(root, AUDIENCE_STATE), AUDIENCE_STATE)
    now = F.broadcast(state.agg(F.max("last_seen").alias("now")))
    waited = F.timestamp_diff("SECOND", F.col("intent_at"), F.col("now")) >= wait_hours * 3600
    replace_table(spark, root, AUDIENCE, state.where("intent_at IS NOT NULL").crossJoin(now).where(waited))


def retargeting_audience(spark: SparkSession, session_source: str, order_source: str, root: str, checkpoint: str,
                         wait_hours: float = WAIT_HOURS, files_per_trigger: int | None = None) -> DataFrame:
    """Take in all sessions and orders that have arrived since the last run, and return the stored audience.

    A user belongs to it whose latest session with purchase intent is at least ``wait_hours`` older than the
    newest session or order of all, with no order since. ``intents`` counts such sessions after the last order.
    """
    def arrivals(source: str, name: str, kind: str, key: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(source).select(F.lit(kind).alias("kind"), F.col(key).alias("id"))

    stream = arrivals(session_source, SESSION_SOURCES, "session", "session_id").unionByName(
        arrivals(order_source, CONVERSIONS, "order", "conv_id"))
    query = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(
        lambda rows, _: refresh_audience(rows.sparkSession, session_source, order_source, root, rows, wait_hours)).start()
    query.awaitTermination()
    if not table_exists(spark, root, AUDIENCE):
        return spark.createDataFrame([], SCHEMAS[AUDIENCE])
    return read_path(spark, table_path(root, AUDIENCE), AUDIENCE)
