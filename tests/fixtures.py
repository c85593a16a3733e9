"""Small hand-built tables for exact-value tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from touchcredit.schemas import SCHEMAS

EVE, DAY = "2026-10-04", "2026-10-05"

# Made-up visitors: the first comes back in the morning and orders, the second orders at once and returns at night.
SESSIONS = [
    ("s1", "u1", EVE, "21:30:00", "Podcast", 0, 0, 0),
    ("s2", "u1", DAY, "08:15:00", "Price Comparison", 0, 0, 1),
    ("s3", "u2", DAY, "06:00:00", "Podcast", 0, 1, 0),
    ("s4", "u2", DAY, "23:10:00", "Direct", 1, 0, 0),
]
COSTS = [("s1", 4.0), ("s2", 0.6), ("s4", 0.0)]
CONVERSIONS = [("c1", "u1", DAY, "09:45:00", 80.0), ("c2", "u2", DAY, "06:30:00", 35.5)]


def frames(spark: SparkSession, sessions=SESSIONS, costs=COSTS, conversions=CONVERSIONS, credit=()):
    return (
        spark.createDataFrame(list(sessions), SCHEMAS["session_sources"]),
        spark.createDataFrame(list(costs), SCHEMAS["session_costs"]),
        spark.createDataFrame(list(conversions), SCHEMAS["conversions"]),
        spark.createDataFrame(list(credit), SCHEMAS["attribution_customer_journey"]),
    )


def write_warehouse(spark: SparkSession, root: str, sessions=SESSIONS, costs=COSTS,
                    conversions=CONVERSIONS, credit=(), report=(), responses=None):
    from touchcredit.sources.store import table_path
    s, k, c, cr = frames(spark, sessions, costs, conversions, credit)
    for name, df in [("session_sources", s), ("session_costs", k), ("conversions", c),
                     ("attribution_customer_journey", cr),
                     ("channel_reporting", spark.createDataFrame(list(report), SCHEMAS["channel_reporting"]))]:
        df.write.parquet(table_path(root, name))
    if responses is not None:
        spark.createDataFrame(list(responses), SCHEMAS["scorer_responses"]).write.parquet(
            table_path(root, "scorer_responses"))
    return root
