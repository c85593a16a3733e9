"""Bringing the spellings of a channel's label together.

Tracking systems spell one channel in many ways: other case, white space, dashes,
ligatures or accents. What is left without all of these, a label's core, tells
which labels name the same channel.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.session import materialize


def label_core(label: str) -> str:
    """Letters and digits of a label in decomposed, case-folded form."""
    plain = unicodedata.normalize("NFKD", label)
    return "".join(c for c in plain if unicodedata.category(c)[0] in "LN").casefold()


@F.pandas_udf(T.StringType())
def _core(labels: pd.Series) -> pd.Series:
    return labels.map(label_core)


def unify_channel_labels(sessions: DataFrame) -> DataFrame:
    """One row per exact ``channel_name``: ``unified_name``, the spelling with the most sessions among
    those of its channel (of equal ones the smallest by code point), and ``sessions``.

    A label without letters and digits is a channel of its own. Cores are worked out
    once per distinct label.
    """
    labels = materialize(sessions.groupBy("channel_name").agg(F.count(F.lit(1)).alias("sessions")))
    labels = materialize(labels.withColumn("_core", _core("channel_name")))
    labels = labels.withColumn("_own", F.when(F.col("_core") == "", F.col("channel_name")).otherwise(F.lit("")))
    channel = ["_core", "_own"]
    best = F.min(F.struct(-F.col("sessions"), F.col("channel_name").alias("name")))["name"]
    return labels.join(labels.groupBy(*channel).agg(best.alias("unified_name")), channel).select(
        "channel_name", "unified_name", "sessions")
