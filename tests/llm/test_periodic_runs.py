import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import DOCUMENT, odd_documents
from touchcredit.llm.periodic_runs import collapse_runs, find_runs, most_repeated


def runs_by_hand(words, least_words, least_rounds):
    """Every stretch that is as long as it can be for some period, then the least period of each."""
    found = {}
    for p in range(1, len(words)):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least_words, least_rounds * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=8), st.integers(1, 6), st.lists(st.integers(0, 2), max_size=5)),
                min_size=1, max_size=4))
def test_runs_match_a_search_by_hand(parts):
    texts = [block * times + tail for block, times, tail in parts]
    codes = np.array([w for t in texts for w in t], np.int64)
    ends = np.cumsum([len(t) for t in texts])
    left, right, period = find_runs(codes, np.repeat(ends, [len(t) for t in texts]), 4, 3)
    expected = [(e - len(t) + a, n, p) for t, e in zip(texts, ends) for a, n, p in runs_by_hand(t, 4, 3)]
    assert list(zip(left.tolist(), (right - left).tolist(), period.tolist())) == expected


def test_most_rounds_are_compared_exactly():
    assert most_repeated([(9, 30, 3), (2, 20, 2), (2, 10, 1), (50, 29, 3)]) == (2, 10, 1)
    assert most_repeated([(0, 3 * 10**17, 10**17), (5, 3 * 10**17 + 1, 10**17)])[0] == 5
    assert most_repeated([]) is None


def test_collapsed_texts_and_odd_rows(spark):
    phrase = "buy the lamp now "
    docs = odd_documents(spark, [f"at first {phrase * 7}or never", "no run at\tall", "x " * 23, "y " * 24,
                                 f"{'a b ' * 15}{'b c ' * 15}", "w " * 300_000])
    out = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert collapse_runs(docs).count() == docs.count()
    assert [tuple(r) for r in out[0].runs] == [(2, 28, 4)] and out[0].top == out[0].runs[0]
    assert out[0].collapsed == "at first buy the lamp now or never"
    assert out[1].collapsed == "no run at all" and out[1].runs == [] and out[1].top is None
    assert out[2].collapsed == " ".join("x" * 23) and out[3].collapsed == "y"
    assert out[4].collapsed == "a b b c" and len(out[4].runs) == 2
    assert [tuple(r) for r in out[5].runs] == [(0, 300_000, 1)] and out[5].collapsed == "w"
    assert all(out[i].collapsed == "" and out[i].runs == [] for i in (100, 101, None))
    assert collapse_runs(spark.createDataFrame([], DOCUMENT)).count() == 0
