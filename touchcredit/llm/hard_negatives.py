"""Mining hard negatives: rows that score nearly as high as an anchor's positives but carry another label.

Scores are exact inner products of integer components. Several candidates share one wide
number, Kronecker's way: their components are shifted to be no less than zero and placed in
separate fields, so that one product for each component of the anchor serves them all, and
no field runs over into the next. The wide numbers are doubles, which hold 53 bits exactly
and multiply fastest; components too large for that make wider Python integers.

All anchors meet all rows, in blocks: once to find the best rows of the same label, once to
find the negatives below them. Each block gives only its best few for each anchor, so no
group grows with the size of a label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from touchcredit.llm.batches import store

SCALE = 256
EXACT_BITS = 53
ANCHORS_PER_BLOCK = 2_048
ROWS_PER_BLOCK = 8_192
SCORES_AT_ONCE = 2_000_000

# Takes anchors, rows and their scores; both tables have id and label. Gives columns of results.
Finder = Callable[[pa.Table, pa.Table, np.ndarray], Iterator[dict[str, np.ndarray]]]


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each row; both hold integers (int64, or Python's own)."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    bits = (anchors.shape[1] * int(a.max()) * int(r.max())).bit_length() or 1
    fits = bits <= EXACT_BITS
    fields = EXACT_BITS // bits if fits else 8
    kind = np.float64 if fits else object
    padded = np.concatenate([r, np.zeros((-len(r) % fields, r.shape[1]), r.dtype)]).astype(kind)
    packed = sum(padded[k::fields] * (1 << bits * k) for k in range(fields))
    products = a.astype(kind) @ packed.T
    if fits:
        products = products.astype(np.int64)
    out = np.empty((len(a), len(padded)), products.dtype)
    for k in range(fields):
        out[:, k::fields] = (products >> bits * k) & ((1 << bits) - 1)
    # The sum of (a + low_a)(r + low_r) over all components.
    undo = low_r * a.sum(axis=1)[:, None] + low_a * r.sum(axis=1)[None, :] + anchors.shape[1] * low_a * low_r
    return (out[:, :len(rows)] + undo).astype(np.int64)


def best(values: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places (row, column) of the ``k`` highest allowed values in each row; of equal ones the leftmost."""
    n = values.shape[1]
    least = -1 << 62
    if abs(values).max(initial=0) >= 1 << 61 - n.bit_length():
        values, least = values.astype(object), -1 << 200
    # Value and column in one number, so that no two are equal.
    rank = np.where(allowed, values * n - np.arange(n), least)
    top = np.argpartition(rank, n - k, axis=1)[:, n - k:] if k < n else np.tile(np.arange(n), (len(values), 1))
    at = np.repeat(np.arange(len(values)), top.shape[1]), top.ravel()
    kept = allowed[at]
    return at[0][kept], at[1][kept]


def _integers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Scaled vectors, rounded down, as rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    whole = flat.astype(np.int64) if abs(flat).max(initial=0) < 1 << 24 else np.array([int(x) for x in flat], object)
    out = np.zeros((len(vectors), width), whole.dtype)
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = whole
    return out


def _meet(anchors: DataFrame, rows: DataFrame, width: int, grid: tuple[int, int], find: Finder, schema: str) -> DataFrame:
    """The results of ``find`` for each block of anchors with each block of rows."""
    across, down = grid
    cell_of = F.col("down") * across + F.col("across")
    # New names for the same columns tell the two sides apart.
    a = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], F.pmod(F.xxhash64("id"), F.lit(across)).alias("across"),
                       F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"))
    r = rows.select("*", F.pmod(F.xxhash64("id", "vector"), F.lit(down)).alias("down"),
                    F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across"))
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        x, y = _integers(left["vector"], width), _integers(right["vector"], width)
        step = max(SCORES_AT_ONCE // max(len(y), 1), 1)
        found = [pa.table(part, schema=arrow) for i in range(0, len(x) if len(y) else 0, step)
                 for part in find(left.slice(i, step), right, scores(x[i:i + step], y))]
        return pa.concat_tables(found) if found else arrow.empty_table()

    a, r = (df.withColumn("cell", cell_of).drop("across", "down").repartition(across * down, "cell").groupBy("cell")
            for df in (a, r))
    return a.cogroup(r).applyInArrow(cell, schema)


def _same_label(left: pa.Table, right: pa.Table) -> np.ndarray:
    codes = pa.chunked_array([*left["label"].chunks, *right["label"].chunks]).combine_chunks().dictionary_encode().indices
    codes = codes.to_numpy()
    return codes[:len(left), None] == codes[None, len(left):]


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Components count as multiples of 1/256, rounded down, and the score of two rows is
    their exact inner product. An anchor's positives are the ``positives`` best rows of its label;
    its negatives for one of them are the ``negatives`` best rows of other labels whose scores are
    within ``percent`` of the positive's. Equal scores go by id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors without positives and positives without negatives have no rows.

    Rows without an id, a label or a vector, and those with a null or infinite component or
    one that is no number, take no part. Repeated rows count once, and a row is no partner of
    another with its id. The shorter of two vectors counts as ending in zeros. Further columns are
    ignored. Scores must fit into 64 bits, or the job fails.
    """
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < float("inf"), F.lit(False)))
    rows = store(rows.select(rows[id_col].alias("id"), rows[label_col].alias("label"), rows[vector_col].alias("vector"),
                             F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                 .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable).distinct())
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"),
                    F.max(F.size("vector")).alias("width")).first()
    grid = -(-size.anchors // ANCHORS_PER_BLOCK) or 1, -(-size.rows // ROWS_PER_BLOCK) or 1
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    kind = rows.schema["id"].dataType.simpleString()
    low, high = percent

    def find_positives(left: pa.Table, right: pa.Table, values: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        ids = pa.chunked_array([*left["id"].chunks, *right["id"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        other = ids[:len(left), None] != ids[None, len(left):]
        i, j = best(values, _same_label(left, right) & other, positives)
        yield {"anchor_id": left["id"].take(i), "positive_id": right["id"].take(j), "positive_score": values[i, j]}

    def find_negatives(left: pa.Table, right: pa.Table, values: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        different = ~_same_label(left, right)
        wanted = left["positives"].to_pylist()
        for k in range(positives):
            rows_with = np.array([i for i, w in enumerate(wanted) if len(w) > k], np.int64)
            top = np.array([wanted[i][k]["positive_score"] for i in rows_with], np.int64)
            v = values[rows_with]
            # Bounds as whole scores, so that nothing is rounded.
            least, most = -(-low * top // 100), high * top // 100
            i, j = best(v, different[rows_with] & (v >= least[:, None]) & (v <= most[:, None]), negatives)
            yield {"anchor_id": left["id"].take(rows_with[i]), "positive_score": top[i], "negative_score": v[i, j],
                   "positive_id": pa.array([wanted[x][k]["positive_id"] for x in rows_with[i]], left["id"].type),
                   "negative_id": right["id"].take(j)}

    def first(found: DataFrame, group: list[str], name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = _meet(anchors, rows, size.width or 0, grid, find_positives,
                  f"anchor_id {kind}, positive_id {kind}, positive_score long")
    near = store(first(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
                 .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = _meet(anchors.join(near, "id"), rows, size.width or 0, grid, find_negatives,
                  f"anchor_id {kind}, positive_id {kind}, positive_score long, negative_id {kind}, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
