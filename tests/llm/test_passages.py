import hashlib
import random
from collections import Counter

import pytest

from tests.llm.rows import DOCUMENT, odd_documents
from touchcredit.llm import passages
from touchcredit.llm.automaton_dedup import SuffixAutomaton, remove_repeated_passages
from touchcredit.llm.suffix_dedup import find_repeated_passages, match


def covered(texts, size):
    """Word places in windows that occur twice or more, by counting all windows."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    return [{i + k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for k in range(size)} for w in words]


def texts():
    """Made-up texts that share passages of many lengths, with copies and phrases repeated on the spot."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randint(0, 5000)}"
    shared = [[word() for _ in range(rng.randint(8, 60))] for _ in range(12)]
    out = []
    for _ in range(120):
        t = [word() for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            t += rng.choice(shared)[rng.randint(0, 5):] + [word() for _ in range(rng.randint(0, 20))]
        out.append(" ".join(t))
    return out + out[:5] + ["in " * 70, "to be or not " * 20, "x y z"]


def test_automaton_counts_sequences():
    rng = random.Random(3)
    pieces = [([rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 9))], rng.randint(1, 2)) for _ in range(12)]
    automaton = SuffixAutomaton(pieces)
    times = Counter()
    for w, n in pieces:
        for i in range(len(w)):
            for j in range(i, len(w)):
                times[tuple(w[i:j + 1])] += n
    for w, _ in pieces:
        expected = [max((k for k in range(1, i + 2) if times[tuple(w[i + 1 - k:i + 1])] > 1), default=0) for i in range(len(w))]
        assert list(automaton.repeated(w)) == expected


@pytest.mark.parametrize("limit", [5_000_000, 300])
def test_exactly_the_repeated_windows_go(spark, monkeypatch, limit):
    monkeypatch.setattr(passages, "GROUP_BYTES", limit)
    rows = texts()
    docs = odd_documents(spark, rows[:99]).union(odd_documents(spark, rows[99:]).where("doc_id < 100").selectExpr(
        "doc_id + 200 AS doc_id", "text", "lang", "source", "n_chars", "shard", "copy", "kept"))
    out = {r.doc_id: r for r in remove_repeated_passages(docs, size=12).collect()}
    for i, (t, gone) in enumerate(zip(rows, covered(rows, 12))):
        r, words = out[i if i < 99 else i + 101], t.encode().split()
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest()), t
        assert r.kept == kept.decode()
    assert out[None].n_words == 0 and out[102].n_removed == 0


def test_matches_that_are_no_neighbours_in_suffix_order():
    # Made-up pieces that share an anchor and leave each other's text at random places to its left and right.
    rng = random.Random(8)
    anchor = [f"a{i}" for i in range(passages.ANCHOR)]
    sides = [[[f"{side}{v}-{i}" for i in range(6)] for v in range(3)] for side in "lr"]
    for _ in range(200):
        pieces = set()
        for _ in range(rng.randint(2, 9)):
            left, right = ([f"x{rng.random()}" if i >= cut else w for i, w in enumerate(rng.choice(side))]
                           for side in sides for cut in [rng.randint(0, 6)])
            pieces.add((" ".join(left[::-1] + anchor + right), 6))
        rows = sorted(pieces)
        found = match([(t.encode().split(), 1, p) for t, p in rows], 12)
        assert [{k for a, b in f for k in range(a, b)} for f in found] == covered([t for t, _ in rows], 12)


@pytest.mark.parametrize("limit", [5_000_000, 300, 0])
def test_shared_passages_are_found(spark, monkeypatch, limit):
    monkeypatch.setattr(passages, "GROUP_BYTES", limit)
    phrases = [" ".join([f"before{i}"] * (i % 2) + [f"p{k}" for k in range(8)] * 3 + [f"after{i}"]) for i in range(4)]
    rows = texts()[-8:] + phrases + ["- " * 40 + "end", "start " + "- " * 30] + texts()[:80]
    found = [set() for _ in rows]
    for r in find_repeated_passages(odd_documents(spark, rows), size=12).collect():
        found[r.doc_id] |= set(range(r.start, r.end))
    assert found == covered(rows, 12)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "alone " + text[:100])], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == [60, 60, 0]
    assert [(r.doc_id, r.start, r.end) for r in find_repeated_passages(docs).collect()] == [(1, 0, 60)] * 2
    empty = spark.createDataFrame([], DOCUMENT)
    assert remove_repeated_passages(empty).count() == find_repeated_passages(empty).count() == 0


def test_a_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "w " * 1_500_000), (2, "w " * 49)], "doc_id long, text string")
    assert [tuple(r) for r in find_repeated_passages(docs).collect()] == [(1, 0, 1_500_000)]
