"""Turning logged conversations into training text.

Chat services often log a conversation anew after every turn, so the log holds
each conversation many times, as ever longer snapshots. Only the longest is
worth training on. A rolling hash names every prefix of every conversation; a
conversation whose own hash is among the proper prefixes of others is a
snapshot of a longer one and is left out before rendering.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.batches import settle
from touchcredit.operators.ordering import PIECE, with_journey_positions

_SEEDS = (11, 12)  # two 64-bit hashes together


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``_hash0`` and ``_hash1``, which cover all turns up to the row.

    A turn is hashed with its position, so the exclusive or of the hashes
    depends on the order of the turns. A very long conversation lies in several
    pieces; each piece starts from the combined hash of those before it.
    """
    local = Window.partitionBy(*PIECE).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    for k, seed in enumerate(_SEEDS):
        own = F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        turns = turns.withColumn(f"_own{k}", own)
    pieces = turns.groupBy(*PIECE).agg(*[F.bit_xor(f"_own{k}").alias(f"_piece{k}") for k in (0, 1)])
    before = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*PIECE, *[
        F.coalesce(F.bit_xor(f"_piece{k}").over(before), F.lit(0)).alias(f"_carry{k}") for k in (0, 1)])
    hashed = turns.select("*", *[F.bit_xor(f"_own{k}").over(local).alias(f"_local{k}") for k in (0, 1)])
    return hashed.join(pieces, list(PIECE)).select(
        "conv_id", "position", "journey_length", "role", "text",
        *[F.col(f"_carry{k}").bitwiseXOR(F.col(f"_local{k}")).alias(f"_hash{k}") for k in (0, 1)])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that are no prefix of another, with ``position`` and ``n_turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored. Turns are taken in order of ``turn``, then role and text; a
    repeated row counts once. Of conversations that are equal throughout, the
    one with the least id stays. Turns without a ``conv_id`` belong to no
    conversation and are left out.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL").distinct()
    placed = with_journey_positions(rows, ["conv_id", "turn", "role", "text"])
    hashed = settle(_with_prefix_hashes(placed))
    name = ["position", "_hash0", "_hash1"]
    whole = hashed.where("position = journey_length").groupBy(*name).agg(F.min("conv_id").alias("conv_id"))
    prefixes = hashed.where("position < journey_length").select(*name).distinct()
    longest = whole.join(prefixes, name, "left_anti").select("conv_id")
    return hashed.join(longest, "conv_id", "left_semi").select(
        "conv_id", "position", F.col("journey_length").alias("n_turns"), "role", "text")


def _without_marks(text: Column, marks: tuple[str, ...]) -> Column:
    """``text`` with a backslash after the first character of each mark, so that it can't begin or end a turn.

    One that has backslashes there already gets one more, so taking one off gives the text back.
    """
    for mark in marks:
        text = F.regexp_replace(text, F.lit(re.escape(mark[0]) + r"(\\*)" + re.escape(mark[1:])),
                                F.lit(_literal(mark[0] + "\\") + "$1" + _literal(mark[1:])))
    return text


def _literal(text: str) -> str:
    """``text`` as the replacement of a regular expression."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def render(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>",
           turns_per_row: int | None = None) -> DataFrame:
    """Conversations as text: ``conv_id``, ``part``, ``n_turns`` and ``text``.

    A conversation is one row, ``part`` 0. With ``turns_per_row``, a longer one goes on in further parts, which joined
    in order give its whole text. A missing role is written as ``user``, a missing text as empty. Where a role or
    text holds ``start`` or ``end`` itself, a backslash follows the mark's first character.
    """
    role, text = (_without_marks(F.coalesce(c, F.lit(other)), (start, end)) for c, other in (("role", "user"), ("text", "")))
    piece = F.concat(F.lit(start), role, F.lit("\n"), text, F.lit(end + "\n"))
    part = F.floor((F.col("position") - 1) / turns_per_row).cast("int") if turns_per_row else F.lit(0)
    return (turns.groupBy("conv_id", part.alias("part"))
            .agg(F.first("n_turns").alias("n_turns"),
                 F.sort_array(F.collect_list(F.struct("position", piece.alias("piece")))).alias("_pieces"))
            .select("conv_id", "part", "n_turns", F.array_join("_pieces.piece", "").alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Collapse snapshots with :func:`maximal_conversations`, then :func:`render` what is left."""
    return render(maximal_conversations(turns))
