"""Enforce the declared keys and NOT NULL rules on raw exported tables.

Parquet files, unlike a database, accept rows that break a primary
key or a NOT NULL rule. Conforming sets those rows aside with a reason instead
of failing or silently keeping them:

1. a row with a NULL in a required column is set aside (``null_column``);
2. identical rows count once (NULL equals NULL here);
3. a key that still has two or more differing rows is set aside entirely
   (``conflicting_key``), since there is no way to tell which row is right.

Kept values are verbatim: nothing is trimmed, case-folded or parsed.

The kept rows cost one shuffle on the key: the smallest and largest variant of
each key are aggregated map-side first, so even a row copied a billion times
costs one entry in the shuffle, and they are equal exactly when the key has a
single distinct row. The kept rows come out hash-partitioned by key, so a
later join on that key (costs to sessions, for instance) needs no further
exchange.

A job that reads a table several times needn't move or write it for that. Keys with several rows are few
as a rule. Once they are known, all other rows are kept where they are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.schemas import (
    CONVERSIONS, KEYS, SESSION_COSTS, SESSION_SOURCES, STORED_CREDIT, SCHEMAS,
)
from touchcredit.session import materialize
from touchcredit.sources.store import conform_columns

NULL_COLUMN = "null_column"
CONFLICTING_KEY = "conflicting_key"
FEW_KEYS = 1_000_000  # keys with several rows that are sent to all tasks, about 80 MB


class Conformed(NamedTuple):
    kept: DataFrame
    quarantine: DataFrame


def _any_null(columns: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def conform(raw: DataFrame, key: tuple[str, ...], required: tuple[str, ...], keep: bool = False) -> Conformed:
    """Split ``raw`` into one verbatim row per valid key and the set-aside rows with a reason.

    With ``keep``, the keys with several rows are looked up at once, so that any number of steps can use the result.
    """
    columns = raw.columns
    rest = [c for c in columns if c not in key]
    has_null = _any_null(required)
    clean = raw.where(~has_null)
    nulls = raw.where(has_null).dropDuplicates().select(*columns, F.lit(NULL_COLUMN).alias("reason"))
    if keep:
        repeated = materialize(clean.groupBy(*key).count().where("count > 1").select(*key))
        if repeated.count() <= FEW_KEYS:
            kept, conflicts = _conform_repeated(clean, key, F.broadcast(repeated))
            return Conformed(kept, nulls.unionByName(conflicts))
    # Smallest and largest variant of each key: equal exactly when all its rows
    # are copies of one row. Both are partial aggregates with constant state, so
    # copies collapse map-side and no key's rows pile up in one task.
    if len(rest) == 1:  # a plain value is much faster to aggregate than a struct
        value, known = F.col(rest[0]), F.count(rest[0])
        same = F.min(value).eqNullSafe(F.max(value)) & ((known == 0) | (known == F.count(F.lit(1))))
        spread = clean.groupBy(*key).agg(F.struct(F.min(value).alias(rest[0])).alias("_lo"), same.alias("_same"))
    else:
        variant = F.struct(*[F.col(c) for c in rest])
        spread = clean.groupBy(*key).agg(F.min(variant).alias("_lo"), F.max(variant).alias("_hi"))
        spread = spread.select(*key, "_lo", (F.col("_lo") == F.col("_hi")).alias("_same"))
    if keep:
        spread = materialize(spread)
    kept = spread.where("_same").select(
        *key, *[F.col("_lo")[c].alias(c) for c in rest]
    ).select(*columns)
    conflicting = spread.where(~F.col("_same")).select(*key)
    conflicts = clean.dropDuplicates().join(conflicting, list(key), "left_semi")
    conflicts = conflicts.select(*columns, F.lit(CONFLICTING_KEY).alias("reason"))
    return Conformed(kept, nulls.unionByName(conflicts))


def _conform_repeated(clean: DataFrame, key: tuple[str, ...], repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept rows and the conflicts with their reason, if ``repeated`` has all keys with several rows and is small."""
    columns, key = clean.columns, list(key)
    rows = materialize(clean.join(repeated, key, "left_semi").dropDuplicates())
    conflicting = F.broadcast(rows.groupBy(*key).count().where("count > 1").select(*key))
    kept = clean.join(repeated, key, "left_anti").select(*columns).unionByName(
        rows.join(conflicting, key, "left_anti").select(*columns))
    return kept, rows.join(conflicting, key, "left_semi").select(*columns, F.lit(CONFLICTING_KEY).alias("reason"))


def _required(name: str) -> tuple[str, ...]:
    return tuple(f.name for f in SCHEMAS[name].fields)


def conform_session_sources(raw: DataFrame, keep: bool = False) -> Conformed:
    """One row per session with all eight columns present and no conflicting re-export."""
    return conform(conform_columns(raw, SESSION_SOURCES), KEYS[SESSION_SOURCES], _required(SESSION_SOURCES), keep)


def conform_conversions(raw: DataFrame, keep: bool = False) -> Conformed:
    """One row per order with all five columns present and no amended duplicate."""
    return conform(conform_columns(raw, CONVERSIONS), KEYS[CONVERSIONS], _required(CONVERSIONS), keep)


def conform_session_costs(raw: DataFrame, keep: bool = False) -> Conformed:
    """One cost row per session; a NULL cost is allowed, a restated cost is set aside."""
    return conform(conform_columns(raw, SESSION_COSTS), KEYS[SESSION_COSTS], ("session_id",), keep)


def conform_stored_credit(raw: DataFrame, keep: bool = False) -> Conformed:
    """One credit row per (order, session) pair with a non-NULL credit."""
    return conform(conform_columns(raw, STORED_CREDIT), KEYS[STORED_CREDIT], _required(STORED_CREDIT), keep)
