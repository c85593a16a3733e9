"""Customer journeys: each order joined to every earlier session of its buyer.

A journey row pairs one order with one session of the same user whose moment
is at or before the order's. There is no look-back limit, an earlier order of
the same user does not reset it, and a session at the order's own second
belongs to it. Orders without such a session have no journey.

Inputs are conformed tables (see :mod:`touchcredit.sources.conform`).
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.timestamps import is_valid_date, parse_moment
from touchcredit.schemas import JOURNEY_COLUMNS
from touchcredit.session import materialize

log = logging.getLogger(__name__)

# Pairs of an order and a session that one join task should make for a single user.
# Users with more pairs are spread over several tasks.
HOT_USER_PAIRS = 2_000_000
# Users that can be spread. Any other user has at most one pair in 10,000.
MAX_HOT_USERS = 10_000


def session_moments(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("session_datetime", parse_moment("event_date", "event_time"))


def conversion_moments(conversions: DataFrame) -> DataFrame:
    return conversions.withColumn("conv_datetime", parse_moment("conv_date", "conv_time"))


def compose_timestamps(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per session and per order: ``kind``, ``id`` and the parsed ``ts`` (NULL if invalid)."""
    s = sessions.select(
        F.lit("session").alias("kind"), F.col("session_id").alias("id"),
        parse_moment("event_date", "event_time").alias("ts"),
    )
    c = conversions.select(
        F.lit("conversion").alias("kind"), F.col("conv_id").alias("id"),
        parse_moment("conv_date", "conv_time").alias("ts"),
    )
    return s.unionByName(c)


def attach_session_cost(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Every session with its conformed cost, NULL when it has none; orphan costs vanish."""
    return sessions.join(costs.select("session_id", "cost"), "session_id", "left")


def check_date_range(start_date: str | None, end_date: str | None) -> tuple[str, str] | None:
    """Validate an inclusive ``YYYY-MM-DD`` range.

    Returns the bounds when both are given, ``None`` when neither or only one is
    (a lone bound is ignored with a warning). Raises ``ValueError`` for a bound
    that is not a date or a start after the end, before any work is done.
    """
    if start_date is None and end_date is None:
        return None
    if start_date is None or end_date is None:
        log.warning("Date range ignored: both start_date and end_date are needed (got %s, %s)",
                    start_date, end_date)
        return None
    parsed = []
    for b in (start_date, end_date):
        try:
            parsed.append(_dt.date.fromisoformat(b))
        except (TypeError, ValueError) as e:
            raise ValueError(f"Not a YYYY-MM-DD date: {b!r}") from e
        if len(b) != 10:
            raise ValueError(f"Not a YYYY-MM-DD date: {b!r}")
    if parsed[0] > parsed[1]:
        raise ValueError(f"start_date {start_date} is after end_date {end_date}")
    return start_date, end_date


def filter_conversion_dates(conversions: DataFrame, start_date: str | None = None,
                            end_date: str | None = None) -> DataFrame:
    """Orders whose valid ``conv_date`` lies in the inclusive range; all orders without a range."""
    bounds = check_date_range(start_date, end_date)
    if bounds is None:
        return conversions
    lo, hi = bounds
    # The text comparison is pushed to the scan; the validity check drops malformed dates.
    return conversions.where(F.col("conv_date").between(lo, hi) & is_valid_date("conv_date"))


def hot_users(conversions: DataFrame, sessions: DataFrame, pairs: int = HOT_USER_PAIRS) -> DataFrame:
    """Users with more than ``pairs`` pairs of an order and a session, and how to cut both sides.

    ``_session_slices`` times ``_order_slices`` tasks make about ``pairs`` pairs
    each. The list has at most ``MAX_HOT_USERS`` rows, those with the most pairs,
    so broadcasting it is bounded. It only decides which users are spread over
    several join tasks; any list gives the same journeys, so it can be counted
    on the raw tables, which reads a single column of each.
    """
    def rows_by_user(df: DataFrame, n: str) -> DataFrame:
        return df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias(n))

    users = rows_by_user(sessions, "_sessions").join(rows_by_user(conversions, "_orders"), "user_id", "left")
    users = users.withColumn("_orders", F.coalesce("_orders", F.lit(1.0)))
    hot = (users.withColumn("_pairs", F.col("_sessions") * F.col("_orders")).where(F.col("_pairs") > pairs)
           .orderBy(F.desc("_pairs"), "user_id").limit(MAX_HOT_USERS))
    tasks = F.col("_pairs") / pairs
    # Slices of both sides hold about as many rows where possible, which copies the fewest rows.
    hot = hot.withColumn("_session_slices", F.ceil(F.least(F.greatest(
        F.sqrt(tasks * F.col("_sessions") / F.col("_orders")), F.lit(1.0)), tasks)).cast("int"))
    return hot.select("user_id", "_session_slices", F.ceil(tasks / F.col("_session_slices")).cast("int").alias("_order_slices"))


def build_journeys(conversions: DataFrame, sessions: DataFrame, costs: DataFrame | None,
                   start_date: str | None = None, end_date: str | None = None,
                   hot_user_pairs: int = HOT_USER_PAIRS,
                   hot: DataFrame | None = None, in_tasks: bool = False) -> DataFrame:
    """Journey rows with the 16 columns of :data:`touchcredit.schemas.JOURNEY_COLUMNS`.

    Cost is attached to sessions before the fan-out so the join carries one
    narrow column; without ``costs`` the rows have no ``cost``. The join is an
    equi-join on ``user_id`` with the time condition as a residual. Users with
    more than ``hot_user_pairs`` pairs of an order and a session are spread over
    several tasks. ``hot`` may supply that list (see :func:`hot_users`), for
    instance counted on the raw tables; by default it is counted on the inputs.

    With ``in_tasks`` the rows also carry ``_task`` and ``_spread``, by which
    :func:`touchcredit.operators.ordering.with_positions_in_tasks` finds the journeys that the join leaves whole in one task.
    """
    conv = conversion_moments(filter_conversion_dates(conversions, start_date, end_date))
    if bounds := check_date_range(start_date, end_date):
        sessions = sessions.where(F.col("event_date") <= bounds[1])  # later ones can't precede any of these orders
    sess = session_moments(sessions)
    if costs is not None:
        sess = attach_session_cost(sess, costs)
    joined = _journey_join(conv, sess, hot_user_pairs, hot, in_tasks=in_tasks)
    return joined.select(
        *[c for c in JOURNEY_COLUMNS if c != "time_to_conv" and (c != "cost" or costs is not None)],
        (F.timestamp_diff("SECOND", F.col("session_datetime"), F.col("conv_datetime")) / 3600.0)
        .alias("time_to_conv"),
        *(["_task", "_spread"] if in_tasks else []),
    )


def _marks(df: DataFrame, *keep: str) -> DataFrame:
    """``df`` with true in place of every value except in the columns ``keep``; NULLs stay."""
    return df.select(*[F.col(c) if c in keep else F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) for c in df.columns])


def _journey_join(conv: DataFrame, sess: DataFrame, hot_user_pairs: int, hot: DataFrame | None = None,
                  marks: bool = False, in_tasks: bool = False) -> DataFrame:
    """Equi-join on user_id with the time condition as a residual, hot users cut into a grid of tasks.

    A hot user's sessions and orders are each dealt over slices, and every slice
    of one side meets every slice of the other in a task of its own.
    """
    conv = conv.where(F.col("conv_datetime").isNotNull() & F.col("user_id").isNotNull())
    sess = sess.where(F.col("session_datetime").isNotNull() & F.col("user_id").isNotNull())
    hot = F.broadcast(hot_users(conv, sess, hot_user_pairs) if hot is None else hot)
    session_slices, order_slices = (F.coalesce(c, F.lit(1)) for c in ("_session_slices", "_order_slices"))

    def own_slice(df: DataFrame, key: str, moment: str, slices: Column) -> Column:
        return F.pmod(F.xxhash64(key if key in df.columns else moment), slices).cast("int")

    def dealt(df: DataFrame, tasks: Column) -> DataFrame:
        # All but the hot users have task 0 only; most rows are theirs.
        one = F.col("_session_slices").isNull()
        return df.join(hot, "user_id", "left").withColumn("_task", F.explode(F.when(one, F.array(F.lit(0))).otherwise(tasks)))

    sess = dealt(sess, F.transform(
        F.sequence(F.lit(0), order_slices - 1),
        lambda i: own_slice(sess, "session_id", "session_datetime", session_slices) * order_slices + i))
    conv = dealt(conv, F.transform(
        F.sequence(F.lit(0), session_slices - 1),
        lambda i: i * order_slices + own_slice(conv, "conv_id", "conv_datetime", order_slices)))
    if in_tasks:
        conv = conv.withColumn("_spread", session_slices > 1)
    grid = ("_session_slices", "_order_slices")
    conv, sess = conv.drop(*grid), sess.drop(*grid)
    if marks:
        conv, sess = _marks(conv, "user_id", "_task", "conv_datetime"), _marks(sess, "user_id", "_task", "session_datetime")
    joined = conv.join(sess, ["user_id", "_task"]).where(F.col("session_datetime") <= F.col("conv_datetime"))
    return joined if in_tasks else joined.drop("_task")


def raw_journeys(conversions: DataFrame, sessions: DataFrame,
                 hot_user_pairs: int = HOT_USER_PAIRS, marks: bool = False) -> DataFrame:
    """Journey rows over unconformed tables, repeats included, for auditing.

    With ``marks``, all values but the user and the moments are true or NULL, so that an audit of NULLs moves little data.

    Whatever columns the inputs have are kept (an order's columns win a name
    clash), so an audit can see which required columns are missing.
    """
    conv_cols = set(conversions.columns)
    conv = conversions.withColumn("conv_datetime", parse_moment("conv_date", "conv_time")) \
        if {"conv_date", "conv_time"} <= conv_cols else conversions.withColumn("conv_datetime", F.lit(None).cast("timestamp_ntz"))
    if "user_id" not in conv_cols:
        conv = conv.withColumn("user_id", F.lit(None).cast("string"))
    if "user_id" not in sessions.columns:
        sessions = sessions.withColumn("user_id", F.lit(None).cast("string"))
    sess_cols = [c for c in sessions.columns if c not in conv_cols or c == "user_id"]
    sess = sessions.select(*sess_cols)
    sess = sess.withColumn("session_datetime", parse_moment("event_date", "event_time")) \
        if {"event_date", "event_time"} <= set(sess_cols) else sess.withColumn("session_datetime", F.lit(None).cast("timestamp_ntz"))
    joined = _journey_join(conv, sess, hot_user_pairs, marks=marks)
    return joined if "user_id" in conv_cols else joined.drop("user_id")


def first_sessions(sessions: DataFrame) -> DataFrame:
    """Each user's number of sessions and the moment of the earliest valid one.

    An order has a journey if and only if its buyer's earliest session isn't later.
    """
    return session_moments(sessions).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_sessions"), F.min("session_datetime").alias("first_session"))


def conversion_revenue(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """One revenue per order that has a journey."""
    orders = conversion_moments(conversions).join(first_sessions(sessions), "user_id")
    return orders.where("first_session <= conv_datetime").select("conv_id", "revenue")


def journey_stats(journeys: DataFrame) -> DataFrame:
    """The eight summary values of a journey set, as one row.

    Counts are exact. Rows are first reduced to one per order and kept, so that
    the journeys are built once for all values. Revenue is taken once
    per order. With no journeys the counts are 0, ``channels`` is empty and the
    rest NULL.
    """
    per_order = materialize(journeys.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("revenue", ignorenulls=True).alias("_revenue"),
        F.first("user_id", ignorenulls=True).alias("_user"),
        F.collect_set("channel_name").alias("_channels"),
        F.min("event_date").alias("_lo"),
        F.max("event_date").alias("_hi"),
    ))
    orders = per_order.agg(
        F.count(F.lit(1)).alias("total_conversions"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_sessions"),
        F.sum("_revenue").alias("total_revenue"),
        F.avg("_revenue").alias("avg_revenue_per_conversion"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    users = per_order.select("_user").where(F.col("_user").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("unique_users"))
    channels = per_order.select(F.explode("_channels").alias("channel_name")).agg(
        F.array_sort(F.collect_set("channel_name")).alias("channels"))
    return orders.crossJoin(users).crossJoin(channels).select(
        "total_conversions", F.col("total_sessions").cast("long").alias("total_sessions"), "unique_users",
        F.try_divide(F.col("total_sessions").cast("double"), F.col("total_conversions"))
        .alias("avg_sessions_per_journey"),
        "channels",
        F.when(F.col("_lo").isNotNull(), F.concat(F.col("_lo"), F.lit(" to "), F.col("_hi"))).alias("date_range"),
        "total_revenue", "avg_revenue_per_conversion",
    )


def approx_journey_stats(journeys: DataFrame, lg_k: int = 16) -> DataFrame:
    """Journey statistics with distinct orders and users estimated by HyperLogLog sketches."""
    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")
    return journeys.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        estimate("conv_id").alias("approx_conversions"),
        estimate("user_id").alias("approx_users"),
    ).select(
        "total_sessions", "approx_conversions", "approx_users",
        F.try_divide(F.col("total_sessions").cast("double"), F.col("approx_conversions"))
        .alias("approx_sessions_per_journey"),
    )
