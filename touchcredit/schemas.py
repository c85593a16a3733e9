"""Declared schemas and keys of the attribution tables.

Every table is read with its declared schema; nothing is inferred. Columns are
matched by name, so a file whose columns come in another order still reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

CONVERSIONS = "conversions"
SESSION_COSTS = "session_costs"
SESSION_SOURCES = "session_sources"
STORED_CREDIT = "attribution_customer_journey"
CHANNEL_REPORT = "channel_reporting"
SCORER_RESPONSES = "scorer_responses"

# The five tables the job expects to find, in the order they are reported.
EXPECTED_TABLES = (CONVERSIONS, SESSION_COSTS, SESSION_SOURCES, STORED_CREDIT, CHANNEL_REPORT)

_S, _D, _I = T.StringType(), T.DoubleType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    CONVERSIONS: _struct(
        ("conv_id", _S), ("user_id", _S), ("conv_date", _S), ("conv_time", _S), ("revenue", _D)
    ),
    SESSION_COSTS: _struct(("session_id", _S), ("cost", _D)),
    SESSION_SOURCES: _struct(
        ("session_id", _S), ("user_id", _S), ("event_date", _S), ("event_time", _S),
        ("channel_name", _S), ("holder_engagement", _I), ("closer_engagement", _I),
        ("impression_interaction", _I),
    ),
    STORED_CREDIT: _struct(("conv_id", _S), ("session_id", _S), ("ihc", _D)),
    CHANNEL_REPORT: _struct(
        ("channel_name", _S), ("date", _S), ("cost", _D), ("ihc", _D), ("ihc_revenue", _D)
    ),
    SCORER_RESPONSES: _struct(
        ("response_id", T.LongType()), ("run_id", T.LongType()), ("batch_id", _I),
        ("received_at", T.TimestampNTZType()), ("attempts", _I), ("body", _S), ("error", _S),
    ),
}

# Declared primary keys.
KEYS: dict[str, tuple[str, ...]] = {
    CONVERSIONS: ("conv_id",),
    SESSION_COSTS: ("session_id",),
    SESSION_SOURCES: ("session_id",),
    STORED_CREDIT: ("conv_id", "session_id"),
    CHANNEL_REPORT: ("channel_name", "date"),
}

# Columns declared NOT NULL: all of them except session_costs.cost.
NOT_NULL: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in SCHEMAS[name].fields if not (name == SESSION_COSTS and f.name == "cost"))
    for name in EXPECTED_TABLES
}

# One touchpoint as the scorer takes it.
TOUCHPOINT = _struct(
    ("conversion_id", _S), ("session_id", _S), ("timestamp", _S), ("channel_label", _S),
    ("holder_engagement", _I), ("closer_engagement", _I), ("conversion", _I),
    ("impression_interaction", _I),
)

# The fields of a scorer response that the job reads.
RESPONSE_BODY = T.StructType([
    T.StructField("statusCode", T.StringType(), True),
    T.StructField("value", T.ArrayType(_struct(
        ("conversion_id", _S), ("session_id", _S), ("ihc", _D),
    )), True),
])

JOURNEY_COLUMNS = (
    "conv_id", "user_id", "conv_date", "conv_time", "revenue", "session_id", "channel_name",
    "event_date", "event_time", "holder_engagement", "closer_engagement",
    "impression_interaction", "cost", "session_datetime", "conv_datetime", "time_to_conv",
)

# Journey order: order id, session date, session time, session id, all as text.
JOURNEY_ORDER = ("conv_id", "event_date", "event_time", "session_id")

# Tables the job keeps for itself.
CREDIT_OFFERS = "scorer_credit_offers"
RESPONSE_INDEX = "scorer_response_index"
HOURLY_RESPONSES = "scorer_hourly_counts"
INPUT_QUARANTINE = "input_quarantine"

SCHEMAS[CREDIT_OFFERS] = _struct(
    ("conv_id", _S), ("session_id", _S), ("ihc", _D), ("received_at", T.TimestampNTZType()),
    ("response_id", T.LongType()), ("position", _I),
)
SCHEMAS[RESPONSE_INDEX] = _struct(
    ("response_id", T.LongType()), ("run_id", T.LongType()), ("batch_id", _I),
    ("received_at", T.TimestampNTZType()), ("attempts", _I), ("accepted", T.BooleanType()),
    ("reason", _S), ("status_code", _I), ("error", _S), ("entries", T.LongType()),
)
SCHEMAS[HOURLY_RESPONSES] = _struct(
    ("window_start", T.TimestampNTZType()), ("responses", T.LongType()), ("accepted", T.LongType()),
    ("rejected", T.LongType()),
)
SCHEMAS[INPUT_QUARANTINE] = _struct(("table_name", _S), ("reason", _S), ("row", _S))

# Kept by the retargeting stream: the audience, and one row per user to keep it current.
AUDIENCE = "retargeting_audience"
AUDIENCE_STATE = "retargeting_users"
_INTENT = (("user_id", _S), ("session_id", _S), ("channel_name", _S), ("intent_at", T.TimestampNTZType()), ("intents", T.LongType()))
SCHEMAS[AUDIENCE] = _struct(*_INTENT)
SCHEMAS[AUDIENCE_STATE] = _struct(*_INTENT, ("last_seen", T.TimestampNTZType()))
