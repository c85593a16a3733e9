"""What visitors' paths tell: the sequences that lead to orders, and each channel's part in them.

:func:`conversion_paths` lists the sequences. :func:`removal_effect_attribution` gives channels
credit from all paths, with and without an order. Each journey is a path that ends in an order; a user's sessions that are in no journey
are one path that ends without. The steps of all paths (start to first channel,
channel to next channel, last channel to the end) make a Markov chain with absorbing ends.
A channel's removal effect is the part of all orders that would be lost if every step into
it ended without an order.

The journeys of a user share their beginnings, so both work on the
user's sorted sessions without building any journey: a step counts as often as
orders follow it, and an order's path is the beginning of its user's.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.journeys import conversion_moments, conversion_revenue, session_moments
from touchcredit.operators.labels import unify_channel_labels
from touchcredit.operators.ordering import CUT, journey_scan, previous_rows, with_journey_positions
from touchcredit.session import materialize

START, ORDER, NOTHING = "start", "order", "nothing"
# The chain is solved on one machine. Channels with few neighbours are taken out of it one by one, and what is left is a
# dense matrix; 5,000 channels take about 200 MB.
MAX_CHANNELS = 5_000
FEW_NEIGHBOURS = 200
FEW_LABELS = 100_000  # channel labels that are sent to all tasks


def user_timelines(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every valid session (``kind`` 0) and order (``kind`` 1) with its ``position`` among those of its user.

    The user is in ``conv_id``, the key that :func:`touchcredit.operators.ordering.journey_scan` works by.
    """
    s = session_moments(sessions).where("session_datetime IS NOT NULL").select(
        F.col("user_id").alias("conv_id"), F.col("session_datetime").alias("moment"), F.lit(0).alias("kind"),
        "event_date", "event_time", F.col("session_id").alias("id"), "channel_name",
        F.lit(None).cast("double").alias("revenue"))
    # Orders sort behind the sessions of their second, which belong to their journeys.
    o = conversion_moments(conversions).where("conv_datetime IS NOT NULL").select(
        F.col("user_id").alias("conv_id"), F.col("conv_datetime").alias("moment"), F.lit(1).alias("kind"),
        F.lit("").alias("event_date"), F.lit("").alias("event_time"), F.col("conv_id").alias("id"),
        F.lit(None).cast("string").alias("channel_name"), "revenue")
    return with_journey_positions(s.unionByName(o), ("conv_id", "moment", "kind", "event_date", "event_time", "id"))


def conversion_paths(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per sequence of channels that led to an order: ``path``, ``orders``, ``revenue``, ``sessions``, ``mean_hours``.

    Channels go by their unified names, and neighbouring sessions of one channel are one step.
    ``sessions`` counts them all; ``mean_hours`` is the mean time from an order's first session to the order.

    Orders between the same two steps of a user share a path, so they are added up before it is
    written out. A path is one value, however long: a user's steps up to the last order must fit in a row.
    """
    names = materialize(unify_channel_labels(sessions).select("channel_name", "unified_name"))
    if names.count() <= FEW_LABELS:  # else all sessions of a channel meet in one task
        names = F.broadcast(names)
    named = sessions.join(names, "channel_name").withColumn("channel_name", F.col("unified_name"))
    rows = user_timelines(named, conversions)
    visits = previous_rows(rows.where("kind = 0"), "conv_id", ["position"], F.col("channel_name"))
    visits = visits.withColumn("step", (~F.col("previous").eqNullSafe(F.col("channel_name"))).cast("long"))
    marked = visits.drop("previous").unionByName(rows.where("kind = 1").withColumn("step", F.lit(0).cast("long")))
    marked = journey_scan(marked, {
        "_steps": F.col("step"), "_visits": 1 - F.col("kind").cast("long"), "_orders": F.col("kind").cast("long")})
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("moment"))
    marked = materialize(marked.where("kind = 1 OR (step = 1 AND _orders_upto < _orders_total)").select(
        F.col("conv_id").alias("user_id"), "kind", F.col("_steps_upto").alias("step"), "channel_name", "revenue",
        F.col("_visits_upto").alias("sessions"), seconds.alias("seconds")))
    steps = marked.where("kind = 0").groupBy("user_id").agg(
        F.min("seconds").alias("start"),
        F.array_sort(F.collect_list(F.struct("step", "channel_name")))["channel_name"].alias("steps"))
    orders = marked.where("kind = 1 AND step > 0").groupBy("user_id", "step").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum("sessions").alias("sessions"),
        F.sum("seconds").alias("seconds"))
    paths = orders.join(steps, "user_id").select(
        F.slice("steps", F.lit(1), F.col("step").cast("int")).alias("path"), "orders", "revenue", "sessions",
        (F.col("seconds") - F.col("orders") * F.col("start")).alias("seconds"))
    return paths.groupBy("path").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("sessions").alias("sessions"),
        (F.sum("seconds") / F.sum("orders") / 3600).alias("mean_hours"))


def path_steps(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """How often each step occurs: ``source`` and ``target`` (NULL at the start and the ends), ``end``
    (``order`` or ``nothing`` for a path's last step) and ``steps``."""
    rows = user_timelines(sessions, conversions)
    rows = journey_scan(rows, {"_orders": F.col("kind").cast("long"), "_visits": 1 - F.col("kind").cast("long")})
    visits = rows.where("kind = 0").select(
        *CUT, "position", F.struct("channel_name", (F.col("_orders_total") - F.col("_orders_upto")).alias("orders")).alias("here"),
        (F.col("_visits_upto") == F.col("_visits_total")).alias("is_last"))
    visits = previous_rows(visits, "conv_id", ["position"], F.col("here"))

    def step(source, target, end, n):
        return F.struct(source.cast("string").alias("source"), target.cast("string").alias("target"),
                        end.cast("string").alias("end"), n.cast("long").alias("steps"))

    none = F.lit(None)
    here, before = F.col("here"), F.col("previous")
    # Behind the last order a new path begins.
    begins = before.isNull() | ((here["orders"] == 0) & (before["orders"] > 0))
    steps = F.array(
        step(F.when(~begins, before["channel_name"]), here["channel_name"], none, F.greatest(here["orders"], F.lit(1))),
        step(before["channel_name"], none, F.lit(ORDER), before["orders"] - here["orders"]),
        F.when(F.col("is_last"), step(here["channel_name"], none, F.when(here["orders"] > 0, ORDER).otherwise(NOTHING),
                                      F.greatest(here["orders"], F.lit(1)))))
    return visits.select(F.inline(steps)).where("steps > 0").groupBy("source", "target", "end").agg(
        F.sum("steps").alias("steps"))


def _may_order(moves: dict, order: dict) -> set:
    """Channels from which an order can be reached."""
    before = {}
    for i, row in moves.items():
        for j in row:
            before.setdefault(j, []).append(i)
    found = {i for i, x in order.items() if x > 0}
    todo = list(found)
    while todo:
        new = set(before.get(todo.pop(), ())) - found
        found |= new
        todo += new
    return found


def removal_effects(steps: list[tuple]) -> dict:
    """The removal effect of every channel in a chain of steps, as given by :func:`path_steps`.

    One solution serves all channels: without a channel, exactly those orders are lost whose
    paths ever reach it, and that chance times the chance of an order from there is their part.

    Most of very many channels, such as single campaigns, have few neighbours. Such a channel is taken out by joining the
    steps into it to those out of it, and its own values follow from those of its neighbours at the end.
    """
    total, moves, order, start = {}, {}, {}, {}
    for source, target, _, k in steps:
        for c in (source, target):
            if c is not None:
                moves.setdefault(c, {}), order.setdefault(c, 0.0), start.setdefault(c, 0.0)
        total[source] = total.get(source, 0) + k
    for source, target, end, k in steps:
        if source is None:
            start[target] += k / total[None]
        elif target is not None:
            moves[source][target] = moves[source].get(target, 0.0) + k / total[source]
        elif end == ORDER:
            order[source] += k / total[source]
    leads, first = _may_order(moves, order), dict(start)
    if not leads:
        return dict.fromkeys(moves, 0.0)

    near = {c: set() for c in moves}
    for i, row in moves.items():
        for j in row:
            if i != j:
                near[i].add(j)
                near[j].add(i)
    taken = []
    for c in sorted(moves, key=lambda c: len(near[c])):
        around = list(near[c])
        if len(around) > FEW_NEIGHBOURS:
            continue
        stay = 1 / (1 - moves[c].get(c, 0.0))
        into = np.array([moves[i].pop(c, 0.0) for i in around])
        out = np.array([moves[c].get(j, 0.0) for j in around])
        for i, x in zip(around, into.tolist()):
            near[i].discard(c)
            near[i].update(j for j in around if j != i)
            order[i] += x * stay * order[c]
            if x:
                for j, y in zip(around, out.tolist()):
                    if y:
                        moves[i][j] = moves[i].get(j, 0.0) + x * stay * y
        for j, y in zip(around, out.tolist()):
            start[j] += start[c] * stay * y
        taken.append((c, around, into, out, stay))
        del near[c]

    rest = list(near)
    if len(rest) > MAX_CHANNELS:
        raise ValueError(f"{len(rest)} channels with many neighbours are too many for one matrix; unify their labels first")
    at = {c: i for i, c in enumerate(rest)}
    dense = np.eye(len(rest))
    for c in rest:
        for j, x in moves[c].items():
            dense[at[c], at[j]] -= x
    inverse = np.linalg.inv(dense)  # visits from each channel to each channel
    visits = {c: dict(zip(rest, row)) for c, row in zip(rest, inverse.tolist())}
    ends = dict(zip(rest, (inverse @ np.array([order[c] for c in rest])).tolist()))
    reached = dict(zip(rest, (np.array([start[c] for c in rest]) @ inverse).tolist()))
    for c, around, into, out, stay in reversed(taken):
        among = np.array([[visits[i][j] for j in around] for i in around]).reshape(len(around), len(around))
        away, back = stay * (out @ among), stay * (among @ into)
        visits[c] = dict(zip(around, away.tolist())) | {c: stay * (1 + float(away @ into))}
        for i, x in zip(around, back.tolist()):
            visits[i][c] = x
        ends[c] = stay * (order[c] + sum(y * ends[j] for j, y in zip(around, out.tolist())))
        reached[c] = stay * (start[c] + sum(reached[i] * x for i, x in zip(around, into.tolist())))
    chance = sum(x * ends[c] for c, x in first.items())
    return {c: reached[c] / visits[c][c] * ends[c] / chance if c in leads else 0.0 for c in moves}


def removal_effect_attribution(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per channel: ``removal_effect``, and the ``orders`` and ``revenue`` of all journeys, split in its proportion.

    Any number of channels may have few neighbours in the paths. More than ``MAX_CHANNELS`` others stop the job.
    Unify their labels then, or cut off campaign names.
    """
    steps = materialize(path_steps(sessions, conversions))
    # Labels can be long, so the chain is made of numbers.
    names = materialize(steps.where("target IS NOT NULL").select(F.col("target").alias("channel_name")).distinct()
                        .withColumn("channel", F.monotonically_increasing_id()))
    numbered = steps
    for side in ("source", "target"):
        numbered = numbered.join(names.select(F.col("channel_name").alias(side), F.col("channel").alias(f"_{side}")), side, "left")
    effects = removal_effects([tuple(s) for s in numbered.select("_source", "_target", "end", "steps").collect()])
    total = sum(effects.values()) or 1.0
    rows = sessions.sparkSession.createDataFrame(
        [(c, e, e / total) for c, e in effects.items()], "channel long, removal_effect double, part double")
    orders = conversion_revenue(conversions, sessions).agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    return rows.join(names, "channel").crossJoin(F.broadcast(orders)).select(
        "channel_name", "removal_effect", (F.col("part") * F.col("n")).alias("orders"),
        (F.col("part") * F.coalesce("revenue", F.lit(0.0))).alias("revenue"))
