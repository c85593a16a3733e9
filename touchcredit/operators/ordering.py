"""Positions and running sums in journey order that stay balanced under skew.

A journey holds every session of a user up to an order, so one busy user (or
the shared ``anonymous`` visitor) can put a large share of all journey rows
into a single order. A window partitioned by order would send that whole
journey to one task. Instead:

* the journey rows are range-partitioned on the full journey order
  (order id, session date, session time, session id), so a long journey is
  spread over many consecutive partitions of bounded size, and materialised
  once with ``checkpoint()`` so that positions stay stable if a task or an
  executor is lost;
* each (order, partition) piece is a bounded group, and windows over pieces give positions and sums.
  A range bound cuts one journey at most, so the journeys that lie in several
  partitions are few. A small table of their pieces, broadcast, gives each piece its
  carry from the pieces before it, and the totals of the whole journey;
* per-partition row counts (one row per partition, broadcast) give global
  positions without bringing anything to the driver.

Where only positions within journeys are needed, :func:`with_positions_in_tasks` leaves the journeys in the tasks of
the join that made them. Only those that the join has cut, as they are very long, take the way above.

Sums never mix journeys and keep full double precision. All windows share one partitioning, so the
journey rows are shuffled once for any number of scans, and none of them is written in between.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.schemas import JOURNEY_ORDER
from touchcredit.session import materialize

PIECE = ("conv_id", "_part")
CUT = (*PIECE, "_cut")  # a piece, and whether its journey has others
HOME = ("user_id", "_task")  # by which a join has dealt out the journeys
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def partition_starts(totals: DataFrame, value: str) -> DataFrame:
    """``_part`` and ``_start``: the sum of ``value`` over all earlier partitions.

    ``totals`` has one row per partition, so the window below sorts at most as
    many rows as there are partitions, and the result is safe to broadcast.
    """
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(
        "_part", F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long").alias("_start")
    ))


def with_journey_positions(journeys: DataFrame, order: Iterable[str] = JOURNEY_ORDER) -> DataFrame:
    """Add ``position`` (1-based within the journey), ``journey_length`` and
    ``global_position`` (1-based over all rows in journey order).

    ``order`` must start with ``conv_id`` and identify each row. The result
    also carries ``_part``, the range partition of the row, and ``_cut``, whether its journey lies in
    several of them, which :func:`journey_scan` uses to keep groups bounded.
    """
    order = list(order)
    ranged = materialize(
        journeys.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ranged = ranged.select(
        *[c for c in ranged.columns if c != "_rid"],
        F.shiftright("_rid", _LOCAL_BITS).cast("int").alias("_part"),
        F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    )
    parts = materialize(ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("_lo"), F.max("conv_id").alias("_hi")))
    # Only the first and the last journey of a partition can go on in another one.
    ends = parts.select("_part", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("conv_id"))
    cut = ends.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_parts")).where("_parts > 1").select("conv_id")
    cut = F.broadcast(materialize(cut.withColumn("_cut", F.lit(True))))
    pieces = ranged.join(cut, "conv_id").groupBy(*PIECE).agg(F.count(F.lit(1)).alias("_rows"))
    by_order = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = materialize(pieces.select(
        *PIECE, F.coalesce(F.sum("_rows").over(by_order), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy("conv_id")).alias("_whole")))
    marked = ranged.join(partition_starts(parts, "n"), "_part").join(cut, "conv_id", "left")
    marked = marked.withColumn("_cut", F.coalesce("_cut", F.lit(False)))
    piece = Window.partitionBy(*CUT)
    marked = marked.select("*", F.min("_local").over(piece).alias("_first"), F.count(F.lit(1)).over(piece).alias("_rows"))
    return marked.join(F.broadcast(pieces), list(PIECE), "left").select(
        *journeys.columns, "_part", "_cut",
        (F.coalesce("_before", F.lit(0)) + F.col("_local") - F.col("_first") + 1).alias("position"),
        F.coalesce("_whole", "_rows").alias("journey_length"),
        (F.col("_start") + F.col("_local") + 1).alias("global_position"),
    )


def with_positions_in_tasks(journeys: DataFrame, order: Iterable[str] = JOURNEY_ORDER) -> DataFrame:
    """Add ``position`` and ``journey_length`` to the journeys of a join that still lie in its tasks.

    ``journeys`` carries ``HOME``. Rows that are dealt out by it are neither shuffled nor written, here and in
    :func:`journey_scan`. A column ``_spread`` marks journeys that lie in several tasks; they are put in order first.
    """
    order = list(order)
    spread = "_spread" in journeys.columns
    whole = journeys.where(~F.col("_spread")).drop("_spread") if spread else journeys
    journey = Window.partitionBy(*HOME, "conv_id")
    placed = whole.select(
        "*", F.lit(0).alias("_part"), F.lit(False).alias("_cut"),
        F.row_number().over(journey.orderBy(*order[1:])).cast("long").alias("position"),
        F.count(F.lit(1)).over(journey).alias("journey_length"))
    if not spread:
        return placed
    cut = journeys.where("_spread").drop("_spread").withColumn("_task", F.lit(0))
    return placed.unionByName(with_journey_positions(cut, order).drop("global_position"))


def journey_scan(df: DataFrame, values: dict[str, Column], running: bool = True) -> DataFrame:
    """For each named value add ``<name>_total`` (journey total) and, when
    ``running``, ``<name>_upto`` (inclusive running sum in journey order).

    ``df`` must come from :func:`with_journey_positions` or :func:`with_positions_in_tasks`.
    """
    staged = df.select("*", *[e.alias(f"_v_{n}") for n, e in values.items()])
    # Journeys in several partitions: the sums of their pieces, of which there are few.
    by_order = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = staged.where("_cut").groupBy(*PIECE).agg(*[F.sum(f"_v_{n}").alias(f"_piece_{n}") for n in values])
    pieces = F.broadcast(materialize(pieces.select(
        *PIECE, *[F.sum(f"_piece_{n}").over(Window.partitionBy("conv_id")).alias(f"_whole_{n}") for n in values],
        *[F.sum(f"_piece_{n}").over(by_order).alias(f"_carry_{n}") for n in values if running])))
    piece = Window.partitionBy(*(HOME if set(HOME) <= set(df.columns) else ()), *CUT)
    upto = piece.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.select(
        "*", *[F.sum(f"_v_{n}").over(piece).alias(f"_own_{n}") for n in values],
        *[F.sum(f"_v_{n}").over(upto).alias(f"_local_{n}") for n in values if running])
    return staged.join(pieces, list(PIECE), "left").select(
        *df.columns, *[F.coalesce(f"_whole_{n}", f"_own_{n}").alias(f"{n}_total") for n in values],
        *[(F.coalesce(f"_carry_{n}", F.lit(0)) + F.col(f"_local_{n}")).alias(f"{n}_upto") for n in values if running])


def previous_rows(df: DataFrame, key: str | list[str], order: list[str], value: Column) -> DataFrame:
    """Add ``previous``: ``value`` in the row before, among the rows with the same key; NULL for the first.

    ``df`` is range-partitioned by key and order, with the partition in ``_part``. A long group
    spreads over many of them; the last value of each is handed on to the next.
    """
    key = [key] if isinstance(key, str) else key
    piece = [*key, "_part"]
    marked = "_cut" in df.columns  # only groups in several partitions hand anything on
    tails = (df.where("_cut") if marked else df).groupBy(*piece).agg(F.max_by(value, F.struct(*order)).alias("_tail"))
    tails = tails.select(*piece, F.lag("_tail").over(Window.partitionBy(*key).orderBy("_part")).alias("_carry"))
    before = F.lag(value).over(Window.partitionBy(*piece, *(["_cut"] if marked else [])).orderBy(*order))
    return df.withColumn("previous", before).join(F.broadcast(tails) if marked else tails, piece, "left").withColumn(
        "previous", F.coalesce("previous", "_carry")).drop("_carry")


def ranged_by(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-partitioned by ``order`` and written once, with the partition in ``_part``."""
    return materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))


def _running_in_partition(weight: str) -> callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        carry = 0
        for pdf in batches:
            w = pdf[weight].astype("int64")
            pdf["_part"] = part
            pdf["_before_in_part"] = w.cumsum() - w + carry
            carry += int(w.sum())
            yield pdf
    return run


def global_offsets(df: DataFrame, order: list[str], weight: str) -> DataFrame:
    """Add ``offset``: the sum of integer ``weight`` over all rows before each
    row in ``order``. Rows are range-partitioned and scanned in place; the
    partitions are then combined through one broadcast row per partition.
    """
    schema = T.StructType(
        df.schema.fields
        + [T.StructField("_part", T.IntegerType()), T.StructField("_before_in_part", T.LongType())]
    )
    scanned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_running_in_partition(weight), schema)
    )
    starts = partition_starts(scanned.groupBy("_part").agg(F.sum(weight).alias("n")), "n")
    return scanned.join(starts, "_part").select(
        *df.columns, (F.col("_start") + F.col("_before_in_part")).alias("offset"), "_part"
    )
