import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENT, odd_documents
from touchcredit.llm.graph import connected_components
from touchcredit.llm.near_duplicates import (
    band_hashes, frequent_runs, keep_one_of_each, near_duplicate_classes, shingles, signature, similarities, weigh,
)


def test_draws_agree_as_often_as_documents_are_similar():
    rng = np.random.default_rng(0)
    agree, expected = [], []
    for _ in range(60):
        runs = np.sort(rng.integers(0, 2**63, 120).astype(np.uint64))
        weights = rng.choice([0.4, 1.0, 1.0, 2.0], 120)
        a, b = (runs[:100], weights[:100]), (runs[15:], np.where(rng.random(105) < 0.1, 3.0, weights[15:]))
        agree.append(np.mean(signature(*a) == signature(*b)))
        expected.append(similarities(a, b)[0])
    assert np.mean(agree) == pytest.approx(np.mean(expected), abs=0.03)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    out = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert out == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_copies_and_edited_copies_share_a_class(spark):
    rng = random.Random(4)
    words = lambda: [f"w{rng.randint(0, 10**6)}" for _ in range(200)]
    rows, origin = [], []
    for k in range(15):
        base = words()
        for edits in (0, 0, 1, 2, 3):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(200)] = "new"
            rows.append(" ".join(text))
            origin.append(5 * k)
    docs = odd_documents(spark, [*rows, "Two words", "two, WORDS!"])
    out = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicate_classes(docs).collect()}
    assert [out[i] for i in range(75)] == [(o, 5) for o in origin]
    assert out[75] == out[76] == (75, 2) and out[102] == (102, 2)
    assert [out[i] for i in (100, 101, None)] == [(100, 1), (101, 1), (None, 1)]
    kept = keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, -1, *range(5, 75, 5), 75, 100, 101, 102]


def test_classes_equal_those_of_comparing_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(4):  # copies with so many edits that many resemble only some of the others
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(150)]
        for _ in range(60):
            text = list(base)
            for _ in range(rng.randint(2, 6)):
                text[rng.randrange(150)] = f"n{rng.randint(0, 10**6)}"
            texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frequent = frequent_runs(docs.select(F.col("text").cast("binary").alias("_text")))
    vectors = [(runs, weigh(runs, counts, frequent)) for runs, counts in shingles([t.encode() for t in texts])]
    least = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if least[i] != least[j] and max(similarities(vectors[i], vectors[j])) >= 0.8:
            low, high = sorted((least[i], least[j]))
            least = [low if x == high else x for x in least]
    assert len(set(least)) > 8
    out = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert [out[i] for i in range(len(texts))] == least


def test_edited_copies_of_a_text_that_holds_a_third_of_all_rows_meet_it():
    rng = np.random.default_rng(6)
    text = np.sort(rng.integers(0, 2**63, 200).astype(np.uint64))
    frequent = text, np.full(200, np.log1p(3) / np.log1p(100))

    def buckets(runs):
        return set(band_hashes(runs, weigh(runs, np.ones(len(runs)), frequent)).tolist())

    for _ in range(500):  # each keeps 180 runs and has 20 new ones, a plain similarity of 0.82
        edited = np.r_[rng.choice(text, 180, replace=False), rng.integers(0, 2**63, 20).astype(np.uint64)]
        assert buckets(np.sort(edited)) & buckets(text)


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    assert near_duplicate_classes(empty).count() == keep_one_of_each(empty).count() == 0
