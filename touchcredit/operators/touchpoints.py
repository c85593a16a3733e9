"""Touchpoints: journey rows in the shape the scorer takes, in journey order.

Journey order is order id, session date, session time, session id, all
compared as text by code point, so order ``10`` sorts before ``9`` and a time
``12:30`` before ``12:30:00``. The last session of a journey in that order is
the converting one, whatever its engagement flags; ties in time are broken by
session id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.ordering import HOME, with_journey_positions, with_positions_in_tasks

FLAGS = ("holder_engagement", "closer_engagement", "impression_interaction")
# The journey columns that touchpoints and the built-in model are made from.
JOURNEY_FIELDS = ("conv_id", "session_id", "event_date", "event_time", "channel_name", *FLAGS)


def required_flag(name: str) -> Column:
    """The flag as an integer; a NULL flag stops the job instead of becoming a value."""
    c = F.col(name)
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL {name} in a journey row"))).otherwise(c).cast("int")


def position_journeys(journeys: DataFrame) -> DataFrame:
    """Journey rows with ``position``, ``journey_length``, ``global_position`` and ``conversion``.

    Journeys that still lie in the tasks of their join stay there and get no ``global_position``.
    """
    in_tasks = set(HOME) <= set(journeys.columns)
    positioned = with_positions_in_tasks(journeys) if in_tasks else with_journey_positions(journeys)
    return positioned.withColumn(
        "conversion", (F.col("position") == F.col("journey_length")).cast("int")
    )


def order_journeys(positioned: DataFrame) -> DataFrame:
    """Presentation rank of every journey row over the whole journey set."""
    return positioned.select("conv_id", "session_id", F.col("global_position").alias("position"))


def flag_converting_session(positioned: DataFrame) -> DataFrame:
    return positioned.select("conv_id", "session_id", "conversion")


def format_touchpoints(positioned: DataFrame, *extra: str) -> DataFrame:
    """The eight touchpoint fields and the ``extra`` columns; user, revenue and cost are not carried."""
    return positioned.select(
        F.col("conv_id").alias("conversion_id"),
        "session_id",
        F.concat(F.col("event_date"), F.lit(" "), F.col("event_time")).alias("timestamp"),
        F.col("channel_name").alias("channel_label"),
        required_flag("holder_engagement").alias("holder_engagement"),
        required_flag("closer_engagement").alias("closer_engagement"),
        F.col("conversion").cast("int").alias("conversion"),
        required_flag("impression_interaction").alias("impression_interaction"),
        *extra,
    )
