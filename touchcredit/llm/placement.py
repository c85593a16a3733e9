"""Placing documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the first slot on its list that is still
free, until the table is full. A document's hashed id names a slot, and the
slot names the shard: one look-up per document, near-equal shares, and few
documents move when a shard joins or leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_SLOTS = 4_000_000  # 12 bytes a slot: at most about 50 MB on each executor


def next_prime(n: int) -> int:
    """The least prime that is at least ``n``."""
    n = max(n, 2)
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def fill_slots(shards: Sequence[str], slots: int) -> list[int]:
    """For each of ``slots`` (a prime) the index of the shard that holds it.

    Shares differ by one slot at most. Names decide the preferences, so equal
    lists give equal tables everywhere.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("Shard names must be distinct, and there must be at least one")
    if slots < len(shards) or next_prime(slots) != slots:
        raise ValueError("The number of slots must be a prime no smaller than the number of shards")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % max(slots - 1, 1) + 1)
    table, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while table[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % slots
            table[place[i]] = i
            free -= 1
    return table


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int) -> DataFrame:
    rows = [(i, shards[s]) for i, s in enumerate(fill_slots(shards, slots))]
    return spark.createDataFrame(rows, "_slot long, shard string")


def place_on_shards(docs: DataFrame, shards: Sequence[str], slots: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``shard``, the name of the row's shard.

    ``slots`` is at least 100 per shard by default. Equal ids go to one shard; a
    row without an id is placed by its text (without either, on one fixed
    shard). Repeated rows all stay. An input column called ``shard`` is
    replaced.
    """
    slots = slots or next_prime(100 * len(shards))
    table = slot_table(docs.sparkSession, shards, slots)
    if slots <= BROADCAST_SLOTS:
        table = F.broadcast(table)
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(text_col))
    keep = [c for c in docs.columns if c.lower() != "shard"]
    # The input columns travel as one value, so that none can clash with the names used here.
    return (docs.select(F.struct(*keep).alias("_doc"), F.pmod(key, F.lit(slots)).alias("_slot"))
            .join(table, "_slot").select("_doc.*", "shard"))
