"""Run the reference SQL on DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = (
    "conversions", "session_costs", "session_sources", "attribution_customer_journey",
    "channel_reporting", "scorer_responses",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]


def compare(spark_df, con, sql: str, tol: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result, as messages (empty when equal)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(spark_df.columns)
    problems = []
    if [c.lower() for c in want.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} sql {list(want.columns)}")
        return problems
    want.columns = cols
    g = sorted(rows_of(got, cols), key=repr)
    w = sorted(rows_of(want, cols), key=repr)
    if len(g) != len(w):
        problems.append(f"row counts differ: spark {len(g)} sql {len(w)}")
    # Pair rows by their text columns first, then compare the numbers with a tolerance.
    def key(r):
        return tuple(x if isinstance(x, str) or x is None else "#" for x in r)
    from collections import defaultdict
    bucket = defaultdict(list)
    for r in w:
        bucket[key(r)].append(r)
    unmatched = 0
    for r in g:
        cands = bucket.get(key(r), [])
        hit = next((i for i, c in enumerate(cands) if _same(r, c, tol)), None)
        if hit is None:
            unmatched += 1
            if unmatched <= 3:
                problems.append(f"spark row not in sql: {r}; near: {cands[:1]}")
        else:
            cands.pop(hit)
    left = sum(len(v) for v in bucket.values())
    if unmatched or left:
        problems.append(f"{unmatched} spark rows unmatched, {left} sql rows unmatched")
    return problems
