import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENT, odd_documents
from touchcredit.llm import toxicity
from touchcredit.llm.recurrent import LETTERS, WORDS, Network, word_parts


def test_slopes_match_small_changes_of_the_weights():
    model = Network(np.ones(WORDS), np.ones(LETTERS))
    r = np.random.default_rng(0)
    model.w = {k: (v + r.normal(size=v.shape) * 0.1).astype(np.float64) for k, v in model.w.items()}
    gates = model.gates(model.vectors(word_parts(["some", "made", "up", "words"])))
    windows = np.array([[0, 1, 2, 1, 4], [3, 4, 4, 4, 4], [2, 2, 0, 3, 1]])
    d_value = np.array([0.5, -1.0, 2.0])
    slopes, d_gates = model.slopes(d_value, model.run(gates, windows, trace=True)[1])

    def loss():
        return float(d_value @ model.run(gates, windows))

    def change(array, at, by=1e-2):
        array[at] += by
        up = loss()
        array[at] -= 2 * by
        down = loss()
        array[at] += by
        return (up - down) / (2 * by)

    for name in ("units", "look", "look_bias", "weigh", "value", "bias"):
        for at in list(np.ndindex(model.w[name].shape))[::17]:
            assert slopes[name][at] == pytest.approx(change(model.w[name], at), abs=2e-3)
    word = 1  # occurs three times
    for d in (0, 1):
        for g in range(0, d_gates.shape[3], 5):
            total = sum(d_gates[t, n, d, g] for n, t in zip(*np.nonzero(windows == word)))
            assert total == pytest.approx(change(gates, (word, d, g)), abs=2e-3)


def texts(n, seed):
    """Made-up sentences; the bad ones hold some form of a made-up insult somewhere."""
    r = np.random.default_rng(seed)
    parts = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "to"]

    def word():
        return "".join(r.choice(parts, r.integers(1, 5)))

    out = []
    for i in range(n):
        words = [word() for _ in range(r.integers(5, 300))]
        if i % 3 == 0:
            words[r.integers(len(words))] = f"zorgl{word()}"
        out.append(" ".join(words))
    return out


def test_held_out_texts_and_odd_rows(spark):
    some = texts(900, 1)
    docs = odd_documents(spark, some + ["kalo mine " * 30_000 + "zorglipu", "z" * 100_000])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(100, 1), (None, 1), (5, None)],
                                   "doc_id long, toxic int").distinct()
    learn = F.col("doc_id") >= 300
    model = toxicity.train(docs, labels, learn)
    scored = toxicity.score_documents(docs, model)
    assert scored.columns == ["doc_id", "score", "predicted"] and scored.count() == docs.count()
    rows = [(r.doc_id, r.score, r.predicted) for r in scored.collect()]
    assert all(0 <= s <= 1 and p == (s >= 0.3) for _, s, p in rows)
    held_out = [(i, p) for i, _, p in rows if i is not None and i < 300 and i not in (100, 101, 102)]
    assert np.mean([p == (i % 3 == 0) for i, p in held_out]) > 0.95
    by_id = {i: p for i, _, p in rows}
    assert by_id[900] == 1 and by_id[None] == 0
    assert toxicity.score_documents(spark.createDataFrame([], DOCUMENT), model).count() == 0


def test_no_labels_give_low_scores():
    model = toxicity.fit([], [])
    assert len(set(toxicity.score(model, ["", "some text", "x " * 1000]).round(6))) == 1
    assert toxicity.score(model, [""])[0] < 0.3


def test_long_texts_are_read_in_pieces_without_loss(monkeypatch):
    some = texts(300, 2)
    model = toxicity.fit(some, [int(i % 3 == 0) for i in range(300)], looks=600)
    whole = toxicity.score(model, some)
    monkeypatch.setattr(toxicity, "PIECE", 2 * toxicity.STEP)
    assert toxicity.score(model, some) == pytest.approx(whole, abs=1e-5)
