import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchcredit.llm import hard_negatives
from touchcredit.llm.hard_negatives import best, mine_hard_negatives, scores

ROWS = "vec_id long, embedding array<float>, label int, id string, vector string, cell int, rank int"


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 5), st.integers(1, 9), st.integers(1, 6), st.sampled_from([1, 3, 256, 1 << 22, 1 << 27]), st.integers(0, 99))
def test_packed_scores_are_exact(anchors, rows, width, size, seed):
    r = np.random.default_rng(seed)
    a, b = (r.integers(-size, size + 1, (n, width)) for n in (anchors, rows))
    assert (scores(a, b) == a @ b.T).all()
    assert (scores(a.astype(object), b.astype(object)) == a @ b.T).all()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=1, max_size=9), st.integers(1, 4), st.integers(0, 511))
def test_best_matches_sorting(values, k, mask):
    allowed = [bool(mask >> i & 1) for i in range(len(values))]
    expected = sorted((i for i in range(len(values)) if allowed[i]), key=lambda i: (-values[i], i))[:k]
    assert sorted(best(np.array([values]), np.array([allowed]), k)[1].tolist()) == sorted(expected)


def by_hand(rows, is_anchor, positives=5, negatives=3):
    """All pairs, in plain Python."""
    rows = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, la, va in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(map(int.__mul__, va, v)), i, label) for i, label, v in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == la][:positives]:
            close = [x for x in scored if x[2] != la and 50 * -s <= 100 * -x[0] <= 95 * -s][:negatives]
            out += [(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(close)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2048, 8192), (3, 17)])
def test_negatives_match_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", blocks[1])
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(120, 4)).round(1) + 0.5).tolist()  # coarse, so that scores tie
    rows = [(i, v, int(r.integers(3))) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], None), (201, None, 1), (202, [1.0, None, 1.0, 1.0], 1), (203, [float("nan")] * 4, 1),
             (204, [float("inf")] * 4, 1), (None, vectors[1], 2), (205, [2.0], 0), (210, [], 0), rows[5], rows[5], rows[10]]
    df = spark.createDataFrame([(*x, "a", "b", 1, 2) for x in rows], ROWS)
    got = sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == by_hand(rows, lambda i: i % 10 == 0) and len(got) > 50


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], ROWS)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "", "", 1, 1)], ROWS)
    assert mine_hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(one, F.lit(True)).count() == 0
