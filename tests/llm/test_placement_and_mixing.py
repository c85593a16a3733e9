import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENT, documents, odd_documents
from touchcredit.llm.mixing import mix_sources, repetition_rates
from touchcredit.llm.placement import fill_slots, next_prime, place_on_shards


def test_shards_get_equal_shares_and_few_slots_move():
    names = [f"n{i}" for i in range(7)]
    table = fill_slots(names, 701)
    shares = Counter(table)
    assert set(shares) == set(range(7)) and max(shares.values()) - min(shares.values()) <= 1
    fewer = fill_slots(names[:-1], 701)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.15 * 701


def test_slot_table_rejects_bad_settings():
    assert next_prime(100) == 101 and fill_slots(["a"], 2) == [0, 0]
    for shards, slots in ((["a", "a"], 7), ([], 7), (["a", "b"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            fill_slots(shards, slots)


def test_every_row_is_placed_by_its_id(spark):
    docs = odd_documents(spark, [f"text {i}" for i in range(50)])
    placed = place_on_shards(docs, ["a", "b", "c"])
    assert sorted(placed.columns) == sorted(docs.columns)
    rows = placed.collect()
    assert len(rows) == docs.count() and {r.shard for r in rows} == {"a", "b", "c"}
    assert len({r.shard for r in rows if r.doc_id == 102}) == 1
    again = {r.doc_id: r.shard for r in place_on_shards(docs.repartition(5), ["a", "b", "c"]).collect()}
    assert all(again[r.doc_id] == r.shard for r in rows)
    assert place_on_shards(spark.createDataFrame([], DOCUMENT), ["a"]).count() == 0


def test_copies_follow_the_poisson_distribution(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'xy' AS text", "IF(id % 4 = 0, 'a', 'b') AS source")
    out = mix_sources(docs, {"a": 1, "b": 1})
    counts = Counter(Counter((r.doc_id, r.source) for r in out.collect()).values())
    a = Counter(r.doc_id for r in out.where("source = 'a'").collect())
    assert sum(a.values()) == pytest.approx(10000, rel=0.03)
    drawn = Counter(a.values())
    for k in range(1, 6):
        expected = 5000 * math.exp(-2) * 2**k / math.factorial(k)
        assert abs(drawn[k] - expected) < 5 * math.sqrt(expected), (k, counts)


def test_a_large_mean_is_reached_and_the_corpus_keeps_its_size(spark):
    docs = spark.range(1001).selectExpr("id AS doc_id", "'xy' AS text", "IF(id = 0, 'rare', 'b') AS source")
    out = mix_sources(docs, {"rare": 1, "b": 1})
    assert out.where("source = 'rare'").count() == pytest.approx(500, abs=120)
    assert [r.copy for r in out.where("doc_id = 0").orderBy("copy").limit(3).collect()] == [1, 2, 3]


def test_mixing_takes_odd_rows(spark):
    docs = odd_documents(spark, ["a b c"] * 30)
    rates = {r._source: r._mean for r in repetition_rates(docs, temperature=1.0).collect()}
    assert set(rates) == {"s", None} and all(v == pytest.approx(1) for v in rates.values())
    first, second = (sorted(map(str, mix_sources(docs, seed=3).collect())) for _ in range(2))
    assert first == second
    assert mix_sources(spark.createDataFrame([], DOCUMENT)).count() == 0
    assert {r.source for r in mix_sources(docs, {"s": 2.0}).collect()} == {"s"}
    with pytest.raises(ValueError):
        mix_sources(documents(spark, ["a"]), {"s0": -1})


def test_input_columns_may_have_any_name(spark):
    names = ["_slot", "_row", "_source", "_from", "_n", "_draws", "_cdf", "_order", "_doc", "_m"]
    docs = odd_documents(spark, ["some text", "more"]).select("doc_id", "text", "source", *[F.lit(n).alias(n) for n in names])
    for out in (mix_sources(docs), place_on_shards(docs, ["a", "b"])):
        assert out.columns[:-1] == docs.columns
        assert all([r[n] for n in names] == names for r in out.collect()) and out.count() > 0
