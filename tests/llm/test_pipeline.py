import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch_dir):
    """Made-up documents: clean ones, an edited copy, a leak, one that is too short, and nulls."""
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    clean, question = [text(120) for _ in range(20)], text(15)
    texts = [*clean, clean[0] + " end", f"{text(60)} {question} {text(60)}", "too short", None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None,) * 5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(0, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, scratch_dir)
        assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(20))
    out = corpus_pipeline.run(spark, scratch_dir)
    assert out.columns == [*docs.columns, "shard"] and {r.doc_id for r in out.collect()} <= set(range(20))
